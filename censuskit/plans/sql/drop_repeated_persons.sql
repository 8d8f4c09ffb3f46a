-- One copy of each distinct landed row.
SELECT DISTINCT * FROM persons
