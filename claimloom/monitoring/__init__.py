"""Reports on runs, freshness and row counts."""
