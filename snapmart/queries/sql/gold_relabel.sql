SELECT * FROM label_store WHERE year(snapshot_date) = 2023
UNION ALL
SELECT loan_id, Customer_ID, coalesce(dpd >= 60, false)::INTEGER, '60dpd_8mob', snapshot_date
FROM silver WHERE year(snapshot_date) = 2024 AND mob = 8
