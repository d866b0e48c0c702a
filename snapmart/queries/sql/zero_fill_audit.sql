WITH cells AS (
    SELECT snapshot_date, installment_num,
        unnest([
            'tenure', 'installment_num', 'loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance'
        ]) AS column_name,
        unnest([
            raw.tenure, raw.installment_num, raw.loan_amt, raw.due_amt, raw.paid_amt,
            raw.overdue_amt, raw.balance
        ]) AS written,
        unnest([tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance])
            AS value
    FROM typed_bronze
)
SELECT snapshot_date, column_name,
    count(*) FILTER (written IS NULL) AS missing_count,
    count(*) FILTER (written IS NOT NULL AND value IS NULL) AS unreadable_count,
    count(*) FILTER (value = 0) AS true_zero_count,
    count(*) FILTER (value IS NULL AND installment_num = 6) AS filled_label_rows
FROM cells GROUP BY ALL
