"""Column expressions for payload parsing, exact arithmetic, dates and masking."""
