"""Row-level security and column masking, applied per role at read time."""
