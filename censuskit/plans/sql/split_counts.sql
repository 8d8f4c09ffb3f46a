-- Clean rows on each side of the keyed split; an empty side shows 0.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), b AS (SELECT CAST(('0x' || substr(md5('42:' || CAST(serialno AS VARCHAR) || ':' || CAST(sporder AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 AS bucket FROM clean)
SELECT 'train' AS split, count(*) FILTER (WHERE bucket < 8000) AS n FROM b
UNION ALL
SELECT 'test', count(*) FILTER (WHERE bucket >= 8000) FROM b
