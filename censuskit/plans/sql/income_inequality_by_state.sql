-- Weighted Gini index from all pairs of distinct incomes, and the best-paid tenth's share.
WITH clean AS (
  SELECT st, pincp AS x, CAST(greatest(coalesce(pwgtp, 0), 0) AS BIGINT) AS w FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), cells AS (
  SELECT st, x, count(*) AS n, CAST(sum(w) AS DOUBLE) AS w FROM clean GROUP BY st, x
), totals AS (
  SELECT st, CAST(sum(n) AS BIGINT) AS n, sum(w) AS w, sum(w * x) AS t FROM cells GROUP BY st
), pairs AS (
  SELECT a.st, sum(a.w * b.w * abs(a.x - b.x)) AS s FROM cells a JOIN cells b ON a.st = b.st GROUP BY a.st
), above AS (
  SELECT st, x, w, coalesce(sum(w) OVER (PARTITION BY st ORDER BY x DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS higher FROM cells
), top AS (
  SELECT a.st, sum(greatest(least(a.w, t.w / 10 - a.higher), 0) * a.x) AS s FROM above a JOIN totals t ON t.st = a.st GROUP BY a.st
)
SELECT t.st, t.n, CASE WHEN t.w > 0 THEN p.s / (2 * t.w * t.t) END AS gini, CASE WHEN t.w > 0 THEN top.s / t.t END AS top_tenth_share
FROM totals t JOIN pairs p ON p.st = t.st JOIN top ON top.st = t.st
