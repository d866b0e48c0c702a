SELECT loan_id, snapshot_date, Customer_ID, dpd,
    count(*) OVER borrower AS customer_loans,
    sum(balance::DOUBLE) OVER borrower AS customer_balance,
    max(dpd) OVER (
        borrower ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS other_max_dpd,
    coalesce(other_max_dpd >= 30, false) AND coalesce(dpd < 30, true) AS cross_default
FROM panel
WINDOW borrower AS (PARTITION BY snapshot_date, Customer_ID, if(Customer_ID IS NULL, loan_id, ''))
