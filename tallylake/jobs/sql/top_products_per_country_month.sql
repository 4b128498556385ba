SELECT pays, year_month, (row_number() OVER ranking)::INT AS place, produit, revenue, transactions
FROM revenue_cube
WHERE pays IS NOT NULL AND year_month IS NOT NULL AND produit IS NOT NULL
WINDOW ranking AS (PARTITION BY pays, year_month ORDER BY round(revenue, 2) DESC, produit)
QUALIFY place <= 3
