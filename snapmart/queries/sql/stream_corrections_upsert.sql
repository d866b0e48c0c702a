SELECT loan_id, Customer_ID, coalesce(dpd >= 30, false)::INTEGER AS label,
    '30dpd_6mob' AS label_def, snapshot_date, correction_id
FROM corrected_silver WHERE mob = 6
