"""Run settings shared by the jobs."""

from __future__ import annotations

import datetime as dt

# Processing date used when a job is not given one: the day after the snapshot exports
# end (observations and the feed run to the end of January 2024). Live runs pass as_of.
SNAPSHOT_AS_OF = dt.date(2024, 2, 1)

SEED = 42
TEST_FRACTION = 0.2
NEIGHBOURS = 5
