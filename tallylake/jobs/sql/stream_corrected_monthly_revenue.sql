SELECT year_month, count(*) AS transactions, fsum(montant) AS revenue
FROM (
    SELECT *
    FROM facts
    WHERE id_achat IS NOT NULL AND date_achat IS NOT NULL AND montant IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_achat ORDER BY date_achat DESC, loaded_at DESC, montant DESC
    ) = 1
)
GROUP BY year_month
