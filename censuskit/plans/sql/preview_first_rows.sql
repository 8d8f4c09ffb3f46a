-- First five clean rows in key order.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
)
SELECT serialno, sporder, batch_id, agep, schl, sex, rac1p, pincp FROM clean
ORDER BY serialno, sporder, batch_id, loaded_at LIMIT 5
