-- Smallest income up to which half of each state's population earns.
WITH clean AS (
  SELECT st, pincp AS x, CAST(greatest(coalesce(pwgtp, 0), 0) AS BIGINT) AS w FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), placed AS (
  SELECT st, x, w, sum(w) OVER (PARTITION BY st ORDER BY x) AS upto, sum(w) OVER (PARTITION BY st) AS total FROM clean
)
SELECT st, count(*) AS n, CAST(sum(w) AS BIGINT) AS population, min(x) FILTER (WHERE total > 0 AND 2 * upto >= total) AS median_income
FROM placed GROUP BY st
