WITH RECURSIVE loans AS (
    SELECT loan_id, max(coalesce(dpd >= 30, false)::INTEGER) FILTER (mob = 6) AS own_label
    FROM silver WHERE loan_id IS NOT NULL GROUP BY loan_id
),
links AS (
    SELECT DISTINCT unnest([loan_id, refinanced_from]) AS one,
        unnest([refinanced_from, loan_id]) AS other
    FROM silver WHERE loan_id IS NOT NULL AND refinanced_from IN (SELECT loan_id FROM loans)
),
reachable(loan_id, kin) AS (
    SELECT loan_id, loan_id FROM loans
    UNION
    SELECT loan_id, other FROM reachable JOIN links ON kin = one
)
SELECT r.loan_id, min(kin) AS family_id, count(*) AS family_size,
    max(l.own_label) FILTER (kin = r.loan_id) AS own_label, max(l.own_label) AS family_label
FROM reachable AS r JOIN loans AS l ON l.loan_id = kin
GROUP BY r.loan_id
