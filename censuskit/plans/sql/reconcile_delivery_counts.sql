-- Declared against landed rows per delivery, plus batches no manifest announced.
WITH per_row AS (
  SELECT batch_id, count(*) AS c FROM persons
  GROUP BY serialno, sporder, batch_id, loaded_at, resp_at, st, puma, pwgtp, agep, schl, sex, rac1p,
           pincp, wagp, wkhp, cow, mar, remark
), per_batch AS (
  SELECT batch_id, sum(c) AS landed_rows, count(*) AS distinct_rows FROM per_row GROUP BY batch_id
)
SELECT coalesce(d.batch_id, b.batch_id) AS batch_id, trim(d.file_name) AS file_name, d.declared_rows,
       CAST(coalesce(b.landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(coalesce(b.distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CASE WHEN d.batch_id IS NULL THEN 'unannounced'
            WHEN coalesce(b.landed_rows, 0) = 0 THEN 'missing'
            WHEN coalesce(b.distinct_rows, 0) = d.declared_rows THEN 'ok'
            ELSE 'mismatch' END AS status
FROM deliveries d FULL OUTER JOIN per_batch b ON b.batch_id = d.batch_id
