"""Column expressions for dates, amounts and text."""
