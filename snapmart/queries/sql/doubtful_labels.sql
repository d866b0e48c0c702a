SELECT loan_id, Customer_ID, snapshot_date, due_amt, overdue_amt, dpd,
    CASE
        WHEN isfinite(TRY_CAST(digits.overdue_amt AS REAL)) IS NOT TRUE THEN 'overdue_filled'
        WHEN dpd IS NULL THEN 'undefined_dpd'
        WHEN dpd BETWEEN 1 AND 29 THEN 'short_month'
    END AS reason
FROM derived WHERE raw.origin = 'source' AND mob = 6 AND reason IS NOT NULL
