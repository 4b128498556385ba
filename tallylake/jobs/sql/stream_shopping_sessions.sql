WITH marked AS (
    SELECT *, lag(date_achat) OVER (PARTITION BY id_client ORDER BY date_achat) AS before,
           before IS NULL OR date_achat > before + INTERVAL 30 MINUTE AS opens
    FROM dated_purchases
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id_client ORDER BY date_achat) AS session_no
    FROM marked
)
SELECT id_client, min(date_achat) AS session_start, max(date_achat) AS session_end,
       count(*) AS purchases, fsum(montant) AS revenue
FROM numbered
GROUP BY id_client, session_no
