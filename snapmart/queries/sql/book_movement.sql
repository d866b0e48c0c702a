WITH pairs AS (
    SELECT coalesce(b.snapshot_date, a.next_date) AS snapshot_date,
        a.balance::DOUBLE AS opening, b.balance::DOUBLE AS closing
    FROM bucketed AS a
    FULL JOIN panel AS b ON a.loan_id = b.loan_id AND a.next_date = b.snapshot_date
)
SELECT snapshot_date,
    count(closing) FILTER (opening IS NULL) AS entered_count,
    count(opening) FILTER (closing IS NULL) AS left_count,
    count(closing - opening) AS stayed_count,
    coalesce(sum(opening), 0) AS opening_balance,
    coalesce(sum(closing) FILTER (opening IS NULL), 0) AS entered_balance,
    coalesce(sum(opening) FILTER (closing IS NULL), 0) AS left_balance,
    coalesce(sum(closing - opening), 0) AS stayed_change,
    coalesce(sum(closing), 0) AS closing_balance
FROM spine LEFT JOIN pairs USING (snapshot_date)
WHERE snapshot_date > DATE '2023-01-01'
GROUP BY snapshot_date
