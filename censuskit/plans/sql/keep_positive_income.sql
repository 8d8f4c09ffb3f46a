-- Rows with strictly positive income.
SELECT serialno, sporder, batch_id, pincp FROM persons
WHERE pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
