SELECT CASE WHEN id_client IS NULL THEN 'no_id'
            WHEN id_client IN (SELECT id_client FROM lake_clients) THEN 'no_country'
            ELSE 'unknown_customer' END AS reason,
       id_client, count(*) AS purchases, $total(montant) AS revenue,
       min(date_achat) AS first_purchase, max(date_achat) AS last_purchase
FROM facts
WHERE pays IS NULL
GROUP BY id_client
