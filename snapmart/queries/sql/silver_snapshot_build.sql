SELECT * FROM silver WHERE snapshot_date = DATE '2024-12-01'
