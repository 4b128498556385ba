WITH figures AS (
    SELECT collection_name, doc_id, _written_at, $number(amount) AS revenue,
           CASE collection_name
               WHEN 'agg_daily' THEN ($time(day))::DATE::VARCHAR
               WHEN 'agg_monthly' THEN doc ->> 'year_month'
               WHEN 'revenue_by_country' THEN doc ->> 'pays'
               WHEN 'stats_by_product' THEN doc ->> 'produit'
           END AS label
    FROM (SELECT *, doc ->> 'revenue' AS amount, doc ->> 'date' AS day FROM valid_docs)
), served AS (
    SELECT collection_name, label, count(*) OVER same AS documents,
           if(isfinite(revenue), revenue, NULL) AS served_revenue
    FROM figures
    WINDOW same AS (PARTITION BY collection_name, label)
    QUALIFY row_number() OVER (same ORDER BY _written_at DESC NULLS LAST, doc_id DESC) = 1
), bought AS (
    SELECT collection_name, label, count(*) AS purchases, $total(montant) AS fact_revenue
    FROM (
        SELECT unnest(['agg_daily', 'agg_monthly', 'revenue_by_country', 'stats_by_product'])
                   AS collection_name,
               unnest([date_achat::DATE::VARCHAR, strftime(date_achat, '%Y-%m'), pays, produit])
                   AS label,
               montant
        FROM current_facts
    )
    GROUP BY ALL
)
SELECT collection_name, label, coalesce(documents, 0) AS documents,
       coalesce(purchases, 0) AS purchases, served_revenue,
       coalesce(fact_revenue, 0) AS fact_revenue,
       CASE WHEN served.documents IS NULL THEN 'not_served'
            WHEN bought.purchases IS NULL THEN 'no_facts'
            WHEN abs(served_revenue - bought.fact_revenue) < 0.005 THEN 'match'
            ELSE 'differs' END AS status
FROM served FULL JOIN bought USING (collection_name, label)
WHERE label IS NOT NULL
