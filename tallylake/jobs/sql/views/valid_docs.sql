SELECT *, CASE WHEN json_valid(doc_json) THEN $exact_ids(doc_json) END AS doc
FROM served_docs
