"""Column expressions for dates and times, exact money arithmetic and CSV parsing."""
