-- Keyed 0.1% sample of the clean rows by a salted md5 bucket.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), b AS (
  SELECT *, CAST(CAST(('0x' || substr(md5('sample:42:' || CAST(serialno AS VARCHAR) || ':' || CAST(sporder AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 AS INTEGER) AS bucket
  FROM clean
)
SELECT serialno, sporder, batch_id, pincp, bucket FROM b WHERE bucket < 10
