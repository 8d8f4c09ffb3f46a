-- Income per education level: rows, share, mean and lower median, with labels.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), labels AS (
  SELECT code, min(label) AS label FROM code_labels WHERE variable = 'SCHL' GROUP BY code
), ranked AS (
  SELECT schl, pincp, row_number() OVER (PARTITION BY schl ORDER BY pincp) AS r,
         count(*) OVER (PARTITION BY schl) AS n FROM clean
), medians AS (
  SELECT schl, pincp AS median_income FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
), stats AS (
  SELECT schl, count(*) AS n, avg(pincp) AS avg_income FROM clean GROUP BY schl
)
SELECT s.schl, l.label AS schl_label, s.n, s.n / (SELECT count(*) FROM clean) AS share,
       s.avg_income, m.median_income
FROM stats s JOIN medians m ON m.schl = s.schl LEFT JOIN labels l ON l.code = s.schl
