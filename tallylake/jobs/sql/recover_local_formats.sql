WITH reread AS (
    SELECT typed.*, $strip(raw.date_achat) AS time_text, $strip(raw.montant) AS amount_text,
           CASE WHEN regexp_full_match(time_text, '\d\d/\d\d/\d{4}( \d\d:\d\d:\d\d)?')
               THEN try_strptime(time_text, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y']) END AS local_time,
           CASE WHEN regexp_full_match(amount_text, '-?\d*[.,]?\d*( €| EUR)?')
               THEN try_cast(replace(split_part(amount_text, ' ', 1), ',', '.') AS DOUBLE)
           END AS local_amount
    FROM typed_achats typed JOIN raw_achats raw USING (seq)
    WHERE typed.date_achat IS NULL OR typed.montant IS NULL
)
SELECT *
FROM (
    SELECT seq, id_achat, id_client, coalesce(date_achat, local_time) AS date_achat,
           coalesce(montant, local_amount) AS montant,
           CASE WHEN montant IS NOT NULL THEN 'date_achat'
                WHEN date_achat IS NOT NULL THEN 'montant' ELSE 'both' END AS repaired
    FROM reread
)
WHERE COLUMNS(*) IS NOT NULL
