"""Fixed run parameters for the named queries, so their results are repeatable.

A production caller passes its own run id and clock; the named queries use
these values so that every run of a query gives the same rows.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Run id and load time of the single-batch loads.
RUN_ID = "6f1c2a9e-4b7d-4e15-9a3c-2d8e5f7b1a04"
RUN_TIME = dt.datetime(2026, 7, 1, 6, 0, 0, tzinfo=UTC)

# Order date looked up by the date lookup.
ORDER_DAY = "2025-11-28"

# Point in time for rebuilding current state from history.
HISTORY_AS_OF = dt.datetime(2025, 11, 15, 12, 0, 0, tzinfo=UTC)

# Point in time for reading the snapshot.
SNAPSHOT_AS_OF = dt.datetime(2025, 11, 20, 0, 0, 0, tzinfo=UTC)

# Load days read from history, inclusive.
HISTORY_FIRST_DAY = dt.date(2025, 11, 1)
HISTORY_LAST_DAY = dt.date(2025, 11, 7)

# Snapshot refresh time: after every stored snapshot.
SNAPSHOT_TIME = dt.datetime(2026, 1, 4, 0, 0, 0, tzinfo=UTC)

# Last load day of the target of the load-time incremental model.
INCREMENTAL_CUTOFF_DAY = dt.date(2025, 11, 30)

# Runs of the keyless incremental model.
INCREMENTAL_APPEND_RUNS = 3

# Load time of the first of the monthly runs; each later one is a day after the one before.
FIRST_MONTHLY_RUN = dt.datetime(2026, 7, 2, 6, 0, 0, tzinfo=UTC)

# Day from which exports carry the Channel column.
CHANNEL_FROM_DAY = dt.date(2026, 3, 1)
