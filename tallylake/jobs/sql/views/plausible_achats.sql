SELECT *
FROM usable_achats
WHERE isfinite(montant)
  AND montant >= (SELECT lower_fence FROM amount_iqr_fences)
  AND montant <= (SELECT upper_fence FROM amount_iqr_fences)
