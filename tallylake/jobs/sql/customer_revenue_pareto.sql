SELECT id_client, row_number() OVER ranking AS place, revenue,
       revenue / sum(revenue) OVER () AS share,
       sum(revenue) OVER ranking / sum(revenue) OVER () AS cumulative_share
FROM (SELECT id_client, round(fsum(montant), 2) AS revenue FROM facts GROUP BY id_client)
WHERE id_client IS NOT NULL AND revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, id_client)
