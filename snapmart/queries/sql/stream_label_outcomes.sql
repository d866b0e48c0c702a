SELECT DISTINCT l.loan_id, l.snapshot_date AS label_date, o.snapshot_date AS outcome_date, l.label,
    coalesce(o.dpd >= 30, false)::INTEGER AS outcome
FROM labelled AS l JOIN silver AS o ON o.loan_id = l.loan_id
WHERE o.installment_num = 10
    AND date_diff('month', l.snapshot_date, o.snapshot_date) BETWEEN 1 AND 6
