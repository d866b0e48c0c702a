WITH months AS (
    SELECT snapshot_date, count(label) AS label_count, count(*) FILTER (label = 1) AS bad_count
    FROM spine LEFT JOIN label_store USING (snapshot_date) GROUP BY ALL
)
SELECT *,
    bad_count / nullif(label_count, 0) AS bad_rate,
    sum(bad_count) OVER earlier / nullif(sum(label_count) OVER earlier, 0) AS prior_rate,
    CASE
        WHEN prior_rate NOT IN (0, 1)
        THEN (bad_rate - prior_rate) / sqrt(prior_rate * (1 - prior_rate) / label_count)
    END AS z_score
FROM months
WINDOW earlier AS (ORDER BY snapshot_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
