SELECT * REPLACE (if(isfinite(montant), montant, NULL) AS montant)
FROM served_facts
WHERE doc_id IN (SELECT doc_id FROM serving_remove_repeated_facts)
