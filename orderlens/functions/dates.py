"""Time differences with calendar semantics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(earlier: Column, later: Column) -> Column:
    """Second boundaries crossed from ``earlier`` to ``later``.

    Both values are truncated to the second first, so 10:00:00.900 to
    10:05:01.100 counts 301 seconds.
    """
    return F.timestamp_diff("SECOND", F.date_trunc("second", earlier).cast("timestamp_ntz"),
                            F.date_trunc("second", later).cast("timestamp_ntz"))


def calendar_days_between(earlier: Column, later: Column) -> Column:
    """Calendar-date difference: 23:59 to 00:01 the next day is one day."""
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("bigint")


def wall_clock(when: dt.date) -> Column:
    """A date or time as a timestamp without zone.  It is written as text, since
    a Python datetime would be read in the zone the Python process runs in."""
    return F.lit(when.isoformat(sep=" ") if isinstance(when, dt.datetime) else when.isoformat()).cast("timestamp_ntz")
