"""Column expressions: they work row by row, or as aggregates, and never start a job."""
