-- Income statistics per state with the state's label.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), labels AS (
  SELECT code, min(label) AS label FROM code_labels WHERE variable = 'ST' GROUP BY code
)
SELECT c.st, l.label AS state_label, count(*) AS n, avg(c.pincp) AS avg_income,
       CASE WHEN count(*) >= 2 THEN stddev_samp(c.pincp) END AS stddev_income,
       min(c.pincp) AS min_income, max(c.pincp) AS max_income
FROM clean c LEFT JOIN labels l ON l.code = c.st
GROUP BY c.st, l.label
