WITH known AS (
    SELECT * FROM valid_corrections
    WHERE changed_at <= TIMESTAMP '2024-06-15 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date ORDER BY changed_at DESC, correction_id DESC
    ) = 1
),
merged AS (
    SELECT * FROM silver ANTI JOIN known USING (loan_id, snapshot_date)
    UNION ALL BY NAME
    SELECT * FROM known WHERE op = 'upsert'
)
SELECT loan_id, Customer_ID, coalesce(dpd >= 30, false)::INTEGER AS label,
    '30dpd_6mob' AS label_def, snapshot_date
FROM merged WHERE mob = 6 AND snapshot_date <= DATE '2024-06-15'
