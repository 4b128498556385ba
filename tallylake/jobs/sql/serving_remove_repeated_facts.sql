SELECT doc_id, id_achat, doc_json, _written_at, count(*) OVER purchase AS copies
FROM served_facts
WINDOW purchase AS (PARTITION BY id_achat, CASE WHEN id_achat IS NULL THEN doc_id END)
QUALIFY row_number() OVER (purchase ORDER BY _written_at DESC NULLS LAST, doc_id DESC) = 1
