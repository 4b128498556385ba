SELECT *, TIMESTAMP '2026-01-01 03:00:00' AS _written_at FROM gold_agg_daily
