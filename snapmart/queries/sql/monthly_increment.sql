SELECT loan_id, Customer_ID, coalesce(dpd >= 30, false)::INTEGER AS label,
    '30dpd_6mob' AS label_def, snapshot_date
FROM derived_on_any_date
WHERE raw.origin = 'source' AND mob = 6 AND day(snapshot_date) = 1
    AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-02-15'
