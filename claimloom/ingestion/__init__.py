"""File ingestion and export: the landing zone, raw table loads and feed exports."""
