"""Keep one row per key by an explicit ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    A row-number window filtered to 1; Catalyst turns this into a group limit
    that runs before the shuffle as well as after it, so each key's copies are
    reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = "__keep_first_rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
