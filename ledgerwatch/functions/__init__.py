"""Column expressions for timestamps, exact decimal amounts and JSON fields."""
