SELECT * EXCLUDE (is_misprint) FROM judged_closes WHERE is_misprint
