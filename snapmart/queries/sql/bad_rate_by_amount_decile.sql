WITH ranked AS (
    SELECT loan_amt, label,
        (1 + 10 * (rank() OVER (ORDER BY loan_amt) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM labelled WHERE loan_amt > 0
)
SELECT decile, min(loan_amt) AS min_amt, max(loan_amt) AS max_amt, count(*) AS label_count,
    count(*) FILTER (label = 1) AS bad_count, avg(label) AS bad_rate
FROM ranked GROUP BY decile
