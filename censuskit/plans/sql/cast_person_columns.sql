-- The analysis columns as doubles.
SELECT serialno, sporder, batch_id, CAST(agep AS DOUBLE) AS agep, CAST(schl AS DOUBLE) AS schl,
       CAST(sex AS DOUBLE) AS sex, CAST(rac1p AS DOUBLE) AS rac1p, CAST(pincp AS DOUBLE) AS pincp
FROM persons
