SELECT * FROM corrected_silver
