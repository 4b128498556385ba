SELECT filter_id, date, row_number() OVER (PARTITION BY filter_id ORDER BY date)::INT AS place,
       revenue
FROM dashboard_filters
JOIN gold_agg_daily ON coalesce(date >= start_date, true) AND coalesce(date <= end_date, true)
