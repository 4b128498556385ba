SELECT table_name, column_name, rows_in, rows_out, rows_in - rows_out AS rows_removed,
       rows_out - filled AS missing_after
FROM (
    SELECT 'clients' AS table_name, (SELECT count(*) FROM raw_clients) AS rows_in,
           count(*) AS rows_out, count(COLUMNS(*))
    FROM silver_clean_clients
    UNION ALL BY NAME
    SELECT 'achats' AS table_name, (SELECT count(*) FROM raw_achats) AS rows_in,
           count(*) AS rows_out, count(COLUMNS(*))
    FROM silver_clean_achats
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, rows_in, rows_out))))
