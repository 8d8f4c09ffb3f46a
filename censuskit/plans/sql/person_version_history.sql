-- Versions of each person's survey values with the period in which each held.
WITH deliveries AS (
  SELECT * FROM persons QUALIFY row_number() OVER (PARTITION BY serialno, sporder, loaded_at, batch_id
    ORDER BY pincp DESC NULLS LAST, schl DESC NULLS LAST, agep DESC NULLS LAST, sex DESC NULLS LAST, rac1p DESC NULLS LAST) = 1
), compared AS (
  SELECT *, lag(ROW(agep, schl, sex, rac1p, pincp)) OVER (PARTITION BY serialno, sporder ORDER BY loaded_at, batch_id) AS before FROM deliveries
), opening AS (
  SELECT * FROM compared WHERE before IS NULL OR before IS DISTINCT FROM ROW(agep, schl, sex, rac1p, pincp)
)
SELECT serialno, sporder, CAST(row_number() OVER person AS INT) AS version, batch_id, loaded_at AS valid_from,
       lead(loaded_at) OVER person AS valid_to, agep, schl, sex, rac1p, pincp
FROM opening WINDOW person AS (PARTITION BY serialno, sporder ORDER BY loaded_at, batch_id)
