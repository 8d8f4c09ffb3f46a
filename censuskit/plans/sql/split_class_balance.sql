-- Median-income class balance on each side of the keyed split.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), b AS (
  SELECT pincp, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(serialno AS VARCHAR) || ':' || CAST(sporder AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 8000 THEN 'train' ELSE 'test' END AS split FROM clean
), ranked AS (
  SELECT pincp, row_number() OVER (ORDER BY pincp) AS r, count(*) OVER () AS n FROM b WHERE split = 'train'
), t AS (SELECT pincp AS threshold FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)),
labelled AS (
  SELECT split, CAST(CASE WHEN pincp >= threshold THEN 1 ELSE 0 END AS INTEGER) AS label_bin, threshold
  FROM b, t
)
SELECT split, label_bin, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share, threshold
FROM labelled GROUP BY split, label_bin, threshold
