SELECT * FROM label_store WHERE snapshot_date = DATE '2024-12-01'
