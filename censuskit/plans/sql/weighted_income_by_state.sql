-- Clean rows, summed person weights and weight-averaged income per state.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), labels AS (
  SELECT code, min(label) AS label FROM code_labels WHERE variable = 'ST' GROUP BY code
)
SELECT c.st, l.label AS state_label, count(*) AS n, CAST(sum(c.pwgtp) AS BIGINT) AS population,
       sum(CAST(c.pwgtp AS DOUBLE) * c.pincp) / sum(CAST(c.pwgtp AS DOUBLE)) AS weighted_avg_income
FROM clean c LEFT JOIN labels l ON l.code = c.st
GROUP BY c.st, l.label
