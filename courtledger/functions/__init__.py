"""Column expressions for parsing individual cell values."""
