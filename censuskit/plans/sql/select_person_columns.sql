-- The five analysis columns of every landed row.
SELECT agep, schl, sex, rac1p, pincp FROM persons
