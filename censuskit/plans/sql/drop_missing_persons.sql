-- Rows with all five analysis values present; NaN income counts as missing.
SELECT serialno, sporder, batch_id, agep, schl, sex, rac1p, pincp
FROM persons
WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
  AND pincp IS NOT NULL AND NOT isnan(pincp)
