-- Income per sex code: rows, mean and lower median, with labels.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), labels AS (
  SELECT code, min(label) AS label FROM code_labels WHERE variable = 'SEX' GROUP BY code
), ranked AS (
  SELECT sex, pincp, row_number() OVER (PARTITION BY sex ORDER BY pincp) AS r,
         count(*) OVER (PARTITION BY sex) AS n FROM clean
), medians AS (
  SELECT sex, pincp AS median_income FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
), stats AS (
  SELECT sex, count(*) AS n, avg(pincp) AS avg_income FROM clean GROUP BY sex
)
SELECT s.sex, l.label AS sex_label, s.n, s.avg_income, m.median_income
FROM stats s JOIN medians m ON m.sex = s.sex LEFT JOIN labels l ON l.code = s.sex
