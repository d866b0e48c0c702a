SELECT loan_id, Customer_ID, coalesce(dpd >= dpd_threshold, false)::INTEGER AS label,
    dpd_threshold || 'dpd_' || mob || 'mob' AS label_def, snapshot_date
FROM silver JOIN definitions USING (mob)
