SELECT * FROM gold_agg_daily
