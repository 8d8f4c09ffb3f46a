WITH clean AS (
  SELECT st, pincp, greatest(coalesce(pwgtp, 0), 0) AS w,
         CAST('0x' || substr(md5('group:' || CAST(serialno AS VARCHAR)), 1, 8) AS BIGINT) % 80 AS g
  FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
),
states AS (
  SELECT st, count(*) AS n, sum(w) AS w, sum(w * pincp) AS t FROM clean GROUP BY st
),
left_out AS (
  SELECT s.st, s.n, s.t / nullif(s.w, 0) AS m, g.g,
         coalesce(sum(CASE WHEN c.g <> g.g THEN c.w END), 0) AS w,
         sum(CASE WHEN c.g <> g.g THEN c.w * c.pincp END) AS t
  FROM states s CROSS JOIN range(80) AS g(g) JOIN clean c ON c.st IS NOT DISTINCT FROM s.st
  GROUP BY s.st, s.n, s.t, s.w, g.g
)
SELECT st, n, any_value(m) AS avg_income,
       CASE WHEN min(w) > 0 THEN sqrt(79 / 80.0 * sum((t / nullif(w, 0) - m) ** 2)) END AS std_error,
       CASE WHEN min(w) > 0 THEN 1.645 * sqrt(79 / 80.0 * sum((t / nullif(w, 0) - m) ** 2)) END AS margin
FROM left_out GROUP BY st, n
