WITH cents AS (
    SELECT loan_id, Customer_ID, snapshot_date, mob,
        coalesce(TRY_CAST(TRY_CAST(digits.loan_amt AS DECIMAL(38, 2)) AS DECIMAL(18, 2)), 0)
            AS loan_amt,
        coalesce(TRY_CAST(TRY_CAST(digits.due_amt AS DECIMAL(38, 2)) AS DECIMAL(18, 2)), 0)
            AS due_amt,
        coalesce(TRY_CAST(TRY_CAST(digits.paid_amt AS DECIMAL(38, 2)) AS DECIMAL(18, 2)), 0)
            AS paid_amt,
        coalesce(TRY_CAST(TRY_CAST(digits.overdue_amt AS DECIMAL(38, 2)) AS DECIMAL(18, 2)), 0)
            AS overdue_amt,
        coalesce(TRY_CAST(TRY_CAST(digits.balance AS DECIMAL(38, 2)) AS DECIMAL(18, 2)), 0)
            AS balance,
        dpd AS float_dpd
    FROM derived WHERE raw.origin = 'source'
),
exact AS (
    SELECT *,
        (overdue_amt::DECIMAL(38, 2) * 100)::HUGEINT AS owed,
        nullif((due_amt::DECIMAL(38, 2) * 100)::HUGEINT, 0) AS due,
        owed // due + (owed % due <> 0 AND sign(owed) = sign(due))::INTEGER AS quotient,
        coalesce(TRY_CAST(quotient AS INTEGER), 0) AS installments_missed,
        CASE
            WHEN installments_missed > 0
                AND installments_missed <= date_diff('month', DATE '0001-01-01', snapshot_date)
            THEN (snapshot_date - to_months(installments_missed))::DATE
        END AS first_missed_date
    FROM cents
)
SELECT * EXCLUDE (float_dpd, owed, due, quotient),
    CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INTEGER AS dpd,
    float_dpd
FROM exact
