"""Column expressions for JSON fields, surrogate keys, addresses, calendar attributes and measures."""
