"""Column expressions for cleaning feed values and formatting labels."""
