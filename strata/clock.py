"""Run clock: the times a daily run stamps on what it writes.

A daily run loads landed files at 06:00 UTC, refines them, then publishes
gold at 08:00 UTC of the same day, after the load.  Jobs take a clock so
that reruns and backfills are reproducible; nothing reads the wall clock.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

LOAD_HOUR = 6
PUBLISH_HOUR = 8

# The day the jobs run for when no clock is given.
DEFAULT_RUN_DAY = dt.date(2026, 12, 1)


@dataclasses.dataclass(frozen=True)
class RunClock:
    day: dt.date
    load_time: dt.datetime
    run_time: dt.datetime

    @classmethod
    def for_day(cls, day: dt.date) -> "RunClock":
        base = dt.datetime(day.year, day.month, day.day)
        return cls(day, base + dt.timedelta(hours=LOAD_HOUR), base + dt.timedelta(hours=PUBLISH_HOUR))


DEFAULT_CLOCK = RunClock.for_day(DEFAULT_RUN_DAY)


def ntz_literal(t: dt.datetime):
    """A ``timestamp_ntz`` literal holding exactly the wall-clock time ``t``.

    Built from text, so neither the Python process nor the session time
    zone shifts it.
    """
    from pyspark.sql import functions as F

    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
