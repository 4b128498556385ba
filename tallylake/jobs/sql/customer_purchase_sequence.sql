WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY id_client ORDER BY date_achat, id_achat NULLS LAST, montant
    ) AS purchase_no
    FROM dated_purchases
)
SELECT id_client, purchase_no, id_achat, date_achat,
       epoch(date_achat - lag(date_achat) OVER so_far) AS seconds_since_prev,
       round(sum(montant) OVER so_far, 2) AS running_revenue
FROM numbered
WINDOW so_far AS (PARTITION BY id_client ORDER BY purchase_no)
