SELECT doc_id, doc_json, $id(a) AS id_achat, $id(c) AS id_client, $time(d) AS date_achat,
       $number(m) AS montant, doc ->> 'produit' AS produit, doc ->> 'pays' AS pays,
       $time(day) AS date, _written_at
FROM (
    SELECT *, doc ->> 'id_achat' AS a, doc ->> 'id_client' AS c, doc ->> 'date_achat' AS d,
           doc ->> 'montant' AS m, doc ->> 'date' AS day
    FROM valid_docs
    WHERE collection_name = 'fact_purchases'
)
