-- Households of current persons per state, with mean and lower median income.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY serialno, sporder ORDER BY loaded_at DESC, batch_id DESC, pincp DESC NULLS LAST, st DESC NULLS LAST) AS r
  FROM persons
), households AS (
  SELECT serialno, st, count(*) AS members, sum(pincp) FILTER (WHERE NOT isnan(pincp)) AS income
  FROM ranked WHERE r = 1 GROUP BY serialno, st HAVING count(pincp) FILTER (WHERE NOT isnan(pincp)) > 0
)
SELECT st, count(*) AS households, avg(members) AS avg_members, avg(income) AS avg_income, quantile_disc(income, 0.5) AS median_income
FROM households GROUP BY st
