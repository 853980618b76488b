"""Default dates and timestamps for the predefined queries.

Scheduled jobs get the time from their caller or the system clock. The queries pin it for reproducible results.
"""

from datetime import UTC, date, datetime

REPORTING_TIME = datetime(2026, 4, 1, tzinfo=UTC)
BACKLOG_LOAD_TIME = datetime(2026, 4, 5, tzinfo=UTC)
DELIVERY_START = datetime(2026, 3, 1, tzinfo=UTC)

# Each replayed run reads the raw rows loaded up to its cutoff time. None means no cutoff.
INCREMENTAL_RUNS = (
    datetime(2026, 3, 1, 21, tzinfo=UTC),
    datetime(2026, 3, 15, 21, tzinfo=UTC),
    None,
)
SNAPSHOT_RUNS = (
    datetime(2026, 3, 1, 21, 30, tzinfo=UTC),
    datetime(2026, 3, 15, 21, 30, tzinfo=UTC),
    None,
)
PUBLICATION_RUNS = INCREMENTAL_RUNS[1:]

# Batch ID of the initial bulk load into the raw tables.
INITIAL_BATCH = "20260215_2340"

# An off-schedule batch and a date, used to simulate deleting a batch or a day from the raw tables.
WITHDRAWN_BATCH = "20260313_1107"
WITHDRAWN_DAY = date(2026, 3, 20)

# Original upload location of the objects in the landing_lines table.
LANDING_ORIGIN = "s3://example-landing"

# First and last signup dates whose first week is fully covered by the transaction history.
OBSERVED_SIGNUPS = (date(2026, 2, 8), date(2026, 3, 23))

# Train/test split cutoffs: models are trained on earlier data and evaluated on the rest.
SIGNUP_TEST_START = datetime(2026, 3, 10, tzinfo=UTC)
TRANSACTION_TEST_START = datetime(2026, 3, 16, tzinfo=UTC)
