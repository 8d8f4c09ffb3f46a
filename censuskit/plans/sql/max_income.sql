-- Largest clean income.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
)
SELECT CAST(max(pincp) AS DOUBLE) AS max_pincp FROM clean
