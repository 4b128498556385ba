WITH declared AS (
    SELECT 'clients' AS table_name,
           unnest(['id_client', 'nom', 'email', 'date_inscription', 'pays']) AS column_name
    UNION ALL SELECT 'achats', unnest(['id_achat', 'id_client', 'date_achat', 'montant', 'produit'])
), cells AS (
    SELECT 'clients' AS table_name, seq, column_name, $present(field) AS text
    FROM raw_clients
    UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (seq, delivered_on))))
    UNION ALL
    SELECT 'achats', seq, column_name, $present(field)
    FROM raw_achats
    UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (seq, delivered_on))))
)
SELECT table_name, column_name, count(seq) AS row_count, count(seq) - count(text) AS missing_values,
       count(text) FILTER (
           CASE WHEN column_name ^@ 'id_' THEN $id(text) IS NULL
                WHEN column_name ^@ 'date_' THEN $time(text) IS NULL
                WHEN column_name = 'montant' THEN $number(text) IS NULL END
       ) AS unreadable,
       count(text) FILTER (text <> $strip(text)) AS padded,
       count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
