SELECT * EXCLUDE (fetched_at) FROM accepted_quotes
