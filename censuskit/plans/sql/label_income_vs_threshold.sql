-- Income at or above 30000 as 1, below as 0; rows without income dropped.
SELECT serialno, sporder, batch_id, pincp, CAST(CASE WHEN pincp >= 30000 THEN 1 ELSE 0 END AS INTEGER) AS label_bin
FROM persons WHERE pincp IS NOT NULL AND NOT isnan(pincp)
