SELECT * FROM label_store
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM checked_deliveries WHERE is_latest)
UNION ALL
SELECT loan_id, Customer_ID, coalesce(dpd >= 30, false)::INTEGER, '30dpd_6mob', snapshot_date
FROM derived WHERE raw.origin = 'delivery' AND mob = 6
