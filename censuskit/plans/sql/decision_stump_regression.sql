-- One-split tree of income on education (categories ordered by mean income).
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
), train AS (
  SELECT * FROM prepared WHERE CAST(('0x' || substr(md5('42:' || CAST(serialno AS VARCHAR) || ':' || CAST(sporder AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 8000
), cats AS (
  SELECT schl_idx, count(*) AS n, sum(pincp) AS s, avg(pincp) AS m FROM train GROUP BY schl_idx
), ordered AS (
  SELECT *, row_number() OVER w AS r, sum(n) OVER w AS nl, sum(s) OVER w AS sl
  FROM cats WINDOW w AS (ORDER BY m, schl_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), tot AS (SELECT sum(n) AS nt, sum(s) AS st, count(*) AS k FROM cats),
best AS (
  SELECT r AS cut, sl / nl AS left_mean, (st - sl) / (nt - nl) AS right_mean
  FROM ordered, tot WHERE r < k
  ORDER BY sl * sl / nl + (st - sl) * (st - sl) / (nt - nl) DESC, r LIMIT 1
)
SELECT o.schl_idx,
       CASE WHEN (SELECT k FROM tot) = 1 THEN o.m
            WHEN o.r <= (SELECT cut FROM best) THEN (SELECT left_mean FROM best)
            ELSE (SELECT right_mean FROM best) END AS prediction
FROM ordered o
