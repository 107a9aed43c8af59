"""Type-2 (versioned) history from a change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import wall_clock


def scd2_versions(df: DataFrame, key: str, ts: str, tiebreak: str,
                  first_valid_from: dt.datetime = dt.datetime(1900, 1, 1)) -> DataFrame:
    """Number the snapshots of each ``key`` by ``(ts, tiebreak)`` and give each a
    half-open validity interval ``[valid_from_utc, valid_to_utc)``.

    Version 1 is valid from ``first_valid_from`` so facts that precede an item's
    first snapshot still find it; the last version has a NULL end and is current.
    Snapshots sharing one instant give the earlier an empty interval.
    Consecutive identical versions are not merged.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts), F.col(tiebreak))
    return (df
            .withColumn("item_version_number", F.row_number().over(w).cast("bigint"))
            .withColumn("valid_to_utc", F.lead(ts).over(w))
            .withColumn("valid_from_utc",
                        F.when(F.col("item_version_number") == 1,
                               wall_clock(first_valid_from))
                        .otherwise(F.col(ts)))
            .withColumn("is_current", F.col("valid_to_utc").isNull()))
