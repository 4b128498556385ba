SELECT delivered_on, count(*) AS rows_in,
       count(montant) FILTER (
           id_achat IS NOT NULL AND id_client IS NOT NULL AND date_achat IS NOT NULL
       ) AS complete,
       count(*) FILTER (seq IN (SELECT seq FROM usable_achats)) AS non_negative,
       count(*) FILTER (seq IN (SELECT seq FROM plausible_achats)) AS within_fences,
       count(*) FILTER (seq IN (SELECT seq FROM kept_achats)) AS rows_out,
       avg((seq NOT IN (SELECT seq FROM kept_achats))::INT) AS removed_share
FROM typed_achats
GROUP BY delivered_on
