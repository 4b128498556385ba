WITH elements AS (
    SELECT *, generate_subscripts(data, 1)::INT AS element_no, unnest(data) AS doc
    FROM opened_responses
    WHERE endpoint = 'fact_purchase'
), texts AS (
    SELECT *, doc ->> 'id_achat' AS a, doc ->> 'id_client' AS c, doc ->> 'date_achat' AS d,
           doc ->> 'montant' AS m
    FROM elements
)
SELECT response_id, element_no, $id(a) AS id_achat, $id(c) AS id_client, $time(d) AS date_achat,
       $number(m) AS montant, doc ->> 'produit' AS produit, doc ->> 'pays' AS pays,
       latest_written_at, api_time
FROM texts
