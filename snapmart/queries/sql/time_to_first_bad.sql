WITH exits AS (
    SELECT coalesce(min(mob) FILTER (dpd >= 30), max(mob)) AS mob,
        coalesce(max(dpd) >= 30, false) AS went_bad
    FROM panel WHERE mob >= 0 AND loan_start_date >= DATE '2023-01-01' GROUP BY loan_id
),
life_table AS (
    SELECT mob, (sum(count(*)) OVER (ORDER BY mob DESC))::BIGINT AS at_risk,
        count(*) FILTER (went_bad) AS event_count, count(*) FILTER (NOT went_bad) AS censored_count
    FROM exits GROUP BY mob
)
SELECT *, product(1 - event_count / at_risk) OVER (ORDER BY mob) AS survival FROM life_table
