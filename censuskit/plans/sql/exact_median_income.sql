-- Lower median of clean income: the value at rank ceil(N / 2).
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), ranked AS (
  SELECT pincp, row_number() OVER (ORDER BY pincp) AS r, count(*) OVER () AS n FROM clean
)
SELECT (SELECT pincp FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)) AS median
