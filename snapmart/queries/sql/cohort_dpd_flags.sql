SELECT *, coalesce(dpd >= 30, false)::INTEGER AS dpd_flag FROM cohort
