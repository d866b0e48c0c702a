SELECT * FROM bronze WHERE snapshot_date = DATE '2023-01-01'
