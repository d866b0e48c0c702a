SELECT * EXCLUDE (branch_code, late_fee, has_late_fee, is_latest) FROM delivered
