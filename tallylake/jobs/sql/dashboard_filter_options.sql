SELECT dimension, choice, row_number() OVER (PARTITION BY dimension ORDER BY choice)::INT AS place,
       place <= 5 AS is_default
FROM (
    SELECT 'pays' AS dimension, pays AS choice FROM facts
    UNION SELECT 'produit', produit FROM facts
)
WHERE choice IS NOT NULL
