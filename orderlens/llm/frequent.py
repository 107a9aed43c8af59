"""Joins on a key that a few values may dominate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No more than this many keys can each hold over 1/FREQUENT of all rows.
FREQUENT = 10_000


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, count: str) -> DataFrame:
    """Inner-join ``rows`` to ``keyed``, which has one row per ``key`` and in ``count`` the rows that hold it.

    Keys with more than 1/FREQUENT of the counted rows are broadcast; there are
    at most FREQUENT of them.  The others meet in a shuffle, where no key can
    fill a task.  Pass a stored ``keyed``: it is read several times.
    """
    limit = (keyed.agg(F.sum(count)).first()[0] or 0) / FREQUENT
    often = F.broadcast(keyed.where(F.col(count) > limit))
    seldom = rows.join(often.select(key), key, "left_anti").join(keyed.where(F.col(count) <= limit), key)
    return rows.join(often, key).unionByName(seldom)
