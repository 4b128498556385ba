WITH named AS (SELECT id_client, pays, lower($strip(nom)) AS name FROM gold_dim_client),
-- DuckDB measures edits in bytes, so the names are compared character by character here.
compared AS (
    SELECT a.id_client AS one, b.id_client AS other, pays, a.name AS longer, b.name AS shorter
    FROM named a JOIN named b USING (pays)
    WHERE a.id_client <> b.id_client AND b.name <> '' AND length(a.name) - length(b.name) IN (0, 1)
      AND levenshtein(a.name, b.name) <= 4
)
SELECT DISTINCT least(one, other) AS id_client_a, greatest(one, other) AS id_client_b, pays,
       (longer <> shorter)::INT AS edits
FROM (SELECT *, unnest(range(length(longer))) AS before FROM compared)
WHERE left(longer, before) = left(shorter, before)
  AND right(longer, length(longer) - before - 1) = right(shorter, length(longer) - before - 1)
