-- Summary statistics of age and income over the clean rows.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
)
SELECT 'agep' AS "column", count(agep) AS count, avg(CAST(agep AS DOUBLE)) AS mean,
       CASE WHEN count(agep) >= 2 THEN stddev_samp(CAST(agep AS DOUBLE)) END AS stddev,
       CAST(min(agep) AS DOUBLE) AS min, CAST(max(agep) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'pincp', count(pincp), avg(pincp), CASE WHEN count(pincp) >= 2 THEN stddev_samp(pincp) END,
       min(pincp), max(pincp) FROM clean
