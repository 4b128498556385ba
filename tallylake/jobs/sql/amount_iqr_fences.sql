SELECT *,
       (SELECT count(*) FROM usable_achats WHERE montant NOT BETWEEN lower_fence AND upper_fence)
           AS outliers
FROM (
    SELECT count(*) AS amounts, quantile_cont(montant, 0.25) AS q1,
           quantile_cont(montant, 0.75) AS q3, q3 - q1 AS iqr,
           round(q1 - 3 * iqr, 6) AS lower_fence, round(q3 + 3 * iqr, 6) AS upper_fence
    FROM usable_achats
)
