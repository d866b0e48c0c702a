SELECT b.loan_id, b.snapshot_date,
    b.overdue_amt::DOUBLE - (a.overdue_amt::DOUBLE + b.due_amt - b.paid_amt) AS overdue_gap,
    b.balance::DOUBLE - (a.balance::DOUBLE - b.paid_amt) AS balance_gap
FROM bucketed AS a JOIN panel AS b ON a.loan_id = b.loan_id AND a.next_date = b.snapshot_date
WHERE abs(overdue_gap) > 0.5 OR abs(balance_gap) > 0.5
