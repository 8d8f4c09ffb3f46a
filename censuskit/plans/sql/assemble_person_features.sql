-- Clean rows with their four-slot feature vector.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), vals AS (
  SELECT 'sex' AS col, CAST(CAST(sex AS DOUBLE) AS VARCHAR) AS label FROM clean
  UNION ALL SELECT 'rac1p', CAST(CAST(rac1p AS DOUBLE) AS VARCHAR) FROM clean
  UNION ALL SELECT 'schl', CAST(CAST(schl AS DOUBLE) AS VARCHAR) FROM clean
), dict AS (
  SELECT col, label, count(*) AS n,
         CAST(row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS idx
  FROM vals GROUP BY col, label
), prepared AS (
  SELECT c.serialno, c.sporder, c.batch_id,
         CAST(c.agep AS DOUBLE) AS agep, CAST(c.schl AS DOUBLE) AS schl, CAST(c.sex AS DOUBLE) AS sex,
         CAST(c.rac1p AS DOUBLE) AS rac1p, c.pincp,
         ds.idx AS sex_idx, dr.idx AS rac1p_idx, dh.idx AS schl_idx
  FROM clean c
  JOIN dict ds ON ds.col = 'sex' AND ds.label = CAST(CAST(c.sex AS DOUBLE) AS VARCHAR)
  JOIN dict dr ON dr.col = 'rac1p' AND dr.label = CAST(CAST(c.rac1p AS DOUBLE) AS VARCHAR)
  JOIN dict dh ON dh.col = 'schl' AND dh.label = CAST(CAST(c.schl AS DOUBLE) AS VARCHAR)
)
SELECT serialno, sporder, batch_id, [agep, sex_idx, rac1p_idx, schl_idx] AS features, pincp FROM prepared
