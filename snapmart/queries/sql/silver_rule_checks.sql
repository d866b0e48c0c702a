WITH verdicts AS (
    SELECT snapshot_date,
        loan_id IS NULL OR Customer_ID IS NULL AS missing_id,
        loan_start_date IS NULL AS missing_start,
        mob <> date_diff('month', loan_start_date, snapshot_date) AS mob_off_calendar,
        mob > tenure AS past_tenure,
        loan_amt < 0 OR due_amt < 0 OR paid_amt < 0 OR balance < 0 AS negative_amount,
        overdue_amt > balance AS overdue_above_balance,
        dpd IS NULL AS undefined_dpd,
        count(loan_id) OVER (PARTITION BY loan_id, snapshot_date) > 1 AS repeated_key
    FROM silver
)
SELECT snapshot_date, rule_name, count(*) AS row_count, count(*) FILTER (failed) AS failed_count
FROM verdicts UNPIVOT INCLUDE NULLS (failed FOR rule_name IN (COLUMNS(* EXCLUDE snapshot_date)))
GROUP BY ALL
