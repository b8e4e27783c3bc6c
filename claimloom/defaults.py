"""Default dates. Jobs take these as arguments so that runs are reproducible."""

from datetime import date, datetime

from claimloom.functions.periods import Calendar

# The two-year reporting period.
CALENDAR = Calendar(date(2024, 1, 1), date(2025, 12, 31))

# Cutoff for the initial load of incremental jobs and for model training data.
CUTOFF = datetime(2025, 7, 1)

# Timestamps written to rows by transformation runs and file ingestion, respectively.
RUN_TIME = datetime(2026, 1, 16, 9)
INGEST_TIME = datetime(2026, 1, 23, 2)
