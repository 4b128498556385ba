SELECT *
FROM plausible_achats
QUALIFY row_number() OVER (PARTITION BY id_achat ORDER BY date_achat DESC, seq DESC) = 1
