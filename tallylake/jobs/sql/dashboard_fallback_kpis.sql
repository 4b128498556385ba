SELECT $total(montant) AS total_revenue, count(*) AS total_transactions,
       total_revenue / greatest(count(*), 1) AS avg_order_value,
       count(DISTINCT id_client) AS unique_customers, min(date) AS first_day, max(date) AS last_day
FROM facts
