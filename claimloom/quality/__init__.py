"""Data quality checks, the quality gate, and data profiling of the incoming feeds."""
