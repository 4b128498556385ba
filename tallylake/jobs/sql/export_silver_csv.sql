SELECT 'clients' AS table_name, id_client AS record_id, * FROM silver_clean_clients
UNION ALL BY NAME
SELECT 'achats' AS table_name, id_achat AS record_id, * EXCLUDE id_achat FROM silver_clean_achats
