WITH rates AS (
    SELECT *,
        (
            SELECT avg(coalesce(dpd >= d.dpd_threshold, false)::INTEGER)
            FROM cohort WHERE cohort.mob = d.mob
        ) AS bad_rate,
        (
            SELECT avg(coalesce(dpd >= d.dpd_threshold, false)::INTEGER)
            FROM cohort WHERE cohort.mob = 10
        ) AS final_rate
    FROM capture AS d
),
scored AS (
    SELECT dpd_threshold, mob, bad_rate, hit_rate, capture_rate,
        least(coalesce(bad_rate / nullif(final_rate, 0), 0), 1) AS maturity,
        if(true_pos > 0, 2 * true_pos / (2 * true_pos + false_pos + false_neg), 0) AS agreement,
        maturity >= 0.9 AND agreement >= 0.75 AS sound
    FROM rates
)
SELECT *,
    row_number() OVER (
        ORDER BY if(sound, 1, least(maturity / 0.9, agreement / 0.75)) DESC, mob, agreement DESC,
            dpd_threshold
    )::INTEGER AS rank_no,
    rank_no = 1 AND agreement > 0 AS recommended
FROM scored
