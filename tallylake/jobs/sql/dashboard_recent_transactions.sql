SELECT row_number() OVER (
           ORDER BY date_achat DESC NULLS LAST, id_achat DESC NULLS LAST, montant DESC NULLS LAST,
                    id_client DESC NULLS LAST, produit DESC NULLS LAST
       )::INT AS place, *
FROM gold_fact_purchases
QUALIFY place <= 100
