SELECT * EXCLUDE (raw, digits),
    concat_ws(
        ',',
        if(loan_start_date IS NULL AND raw.loan_start_date IS NOT NULL, 'loan_start_date', NULL),
        if(tenure IS NULL AND raw.tenure IS NOT NULL, 'tenure', NULL),
        if(installment_num IS NULL AND raw.installment_num IS NOT NULL, 'installment_num', NULL),
        if(loan_amt IS NULL AND raw.loan_amt IS NOT NULL, 'loan_amt', NULL),
        if(due_amt IS NULL AND raw.due_amt IS NOT NULL, 'due_amt', NULL),
        if(paid_amt IS NULL AND raw.paid_amt IS NOT NULL, 'paid_amt', NULL),
        if(overdue_amt IS NULL AND raw.overdue_amt IS NOT NULL, 'overdue_amt', NULL),
        if(balance IS NULL AND raw.balance IS NOT NULL, 'balance', NULL),
        if(snapshot_date IS NULL AND raw.snapshot_date IS NOT NULL, 'snapshot_date', NULL)
    ) AS unreadable_columns
FROM typed WHERE raw.origin = 'source'
