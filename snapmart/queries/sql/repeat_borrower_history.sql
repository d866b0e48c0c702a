WITH starts AS (
    SELECT DISTINCT Customer_ID, loan_start_date FROM labelled
),
histories AS (
    SELECT s.Customer_ID, s.loan_start_date, count(h.label) AS prior_labels,
        count(*) FILTER (h.label = 1) AS prior_bad,
        max(h.snapshot_date) FILTER (h.label = 1) AS last_bad_date
    FROM starts AS s
    LEFT JOIN label_store AS h
        ON h.Customer_ID = s.Customer_ID AND h.snapshot_date < s.loan_start_date
    GROUP BY ALL
)
SELECT loan_id, Customer_ID, loan_start_date, snapshot_date, label, prior_labels, prior_bad,
    last_bad_date
FROM labelled JOIN histories USING (Customer_ID, loan_start_date)
