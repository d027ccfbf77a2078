"""Column expressions for strict JSON, numbers, UTC time and headline text."""
