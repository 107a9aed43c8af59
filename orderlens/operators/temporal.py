"""Joins of skewed facts against tables keyed by item: point in time, interval and plain.

A popular item is on a large share of all lines, and more so as the business
grows.  No fixed number of parts fits that, so adaptive execution cuts such an
item's shuffled lines by their measured size and sends its few versions to each
cut.  It only does so where no later step relies on how the join left its rows.
Every join here therefore also matches on a hash of the key: the rows then
count as arranged by that hash, and a later grouping by item sums up before it
shuffles.  The key equality stays a top-level condition and a time range is
checked on the pairs it gives, so no cartesian product is formed; Spark
broadcasts the other side where it measures it as small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_skewed(facts: DataFrame, other: DataFrame, key: str, other_key: str, how: str = "left",
                also: Column | None = None) -> DataFrame:
    """Join facts to the rows of their ``key``, which may be on any share of them; the other key goes.

    Joined once per shuffle: a second such join of the same facts shuffles them again.
    So does one to a table that such a join made, as rows can only be cut where both sides
    are shuffled for the join; the name in the hash keeps Spark from leaving that table in place.
    """
    hashed = lambda column: F.xxhash64(F.lit(other_key), column)
    cond = (facts[key] == other[other_key]) & (hashed(facts[key]) == hashed(other[other_key]))
    joined = facts.join(other, cond if also is None else cond & also, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(other_key)


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, ts: Column,
               valid_from: str = "valid_from_utc", valid_to: str = "valid_to_utc") -> DataFrame:
    """Left-join each fact to the version of its ``key`` in force at ``ts``:
    ``valid_from <= ts`` and (``ts < valid_to`` or ``valid_to`` is NULL).

    ``versions`` must name its key column ``__v_key``; facts without a
    matching version keep NULLs.
    """
    in_force = (F.col(valid_from) <= ts) & (F.col(valid_to).isNull() | (ts < F.col(valid_to)))
    return join_skewed(facts, versions, key, "__v_key", also=in_force)


def join_intervals(facts: DataFrame, intervals: DataFrame, key: str, day: Column,
                   start: str, end: str) -> DataFrame:
    """Left-join each fact to every interval of its ``key`` with
    ``start <= day < end``.  A NULL end never matches; overlapping intervals
    repeat the fact.  ``intervals`` must name its key column ``__i_key``.
    """
    return join_skewed(facts, intervals, key, "__i_key", also=(F.col(start) <= day) & (day < F.col(end)))


def stretches(*changes: DataFrame) -> DataFrame:
    """Per key, the stretches of time between one change and the next.

    ``changes`` hold a key and a time each.  Returns ``__key``, ``__since`` and
    ``__until`` (NULL after the last change).  Whatever applies to a key stays
    the same within a stretch, so it can be looked up once per stretch instead
    of once per fact.
    """
    times = reduce(DataFrame.union, changes).toDF("__key", "__since").dropna().distinct()
    return times.withColumn("__until", F.lead("__since").over(Window.partitionBy("__key").orderBy("__since")))
