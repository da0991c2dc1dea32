"""Dates and run IDs that the predefined queries pass to the jobs.

The values are fixed so that query results are reproducible.
"""

from datetime import date, datetime

from barolake.operators.costs import ReportingPeriods
from barolake.runs import Run

PRIMARY_STORE = "cloud"
MIRROR_STORE = "local"

# Expected date range of the raw store, the one-week ingestion window, and the day after it ends.
HISTORY_DAYS = (date(2025, 10, 20), date(2025, 12, 3))
LOAD_START = datetime(2025, 12, 1)
LOAD_END = datetime(2025, 12, 7, 23, 59, 59)
TODAY = date(2025, 12, 8)

BACKFILL_RUN = Run("backfill-1", datetime(2025, 12, 8, 2))
STAGING_RUN = Run("stage-1", datetime(2025, 12, 8, 3))

# Arrival-date cutoffs that split saved records and incoming files into successive batches.
RECORD_LOAD_CUTOFFS = (date(2025, 11, 18), date(2025, 11, 27))
FILE_LOAD_CUTOFFS = (date(2025, 12, 5), date(2025, 12, 6))

# Files modified before this date arrive before the second staging run, the rest before the third.
RESTAGING_CUTOFF = date(2025, 12, 6)

# Records ingested on or after this date are merged incrementally into the stored daily report.
REPORT_BUILT_ON = date(2025, 11, 27)

BILLING_PERIODS = ReportingPeriods(
    development_start=date(2025, 10, 1),
    development_end=date(2025, 12, 14),
    running_start=date(2025, 12, 15),
    today=date(2026, 1, 10),
)

VALIDATE_FROM = date(2025, 11, 13)
TEST_FROM = date(2025, 11, 20)
FOLD_STARTS = (date(2025, 11, 10), date(2025, 11, 17), date(2025, 11, 24))
