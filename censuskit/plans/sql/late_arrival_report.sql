-- Rows, late rows (over 45 days) and longest delay per state and response month (UTC).
WITH d AS (
  SELECT st, CAST(date_trunc('month', resp_at AT TIME ZONE 'UTC') AS DATE) AS month,
         epoch_us(loaded_at) - epoch_us(resp_at) AS delay
  FROM persons
)
SELECT st, month, count(*) AS rows,
       CAST(sum(CASE WHEN delay > 45 * 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(floor(max(delay) / 86400000000.0) AS INTEGER) AS max_delay_days,
       sum(CASE WHEN delay > 45 * 86400000000 THEN 1 ELSE 0 END) / count(*) AS late_share
FROM d GROUP BY st, month
