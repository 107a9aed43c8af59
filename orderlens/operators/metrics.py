"""Aggregate building blocks shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_label(col: str = "item_category") -> Column:
    """Group label of a category: NULL becomes 'Unknown'; other labels compare exactly."""
    return F.coalesce(F.col(col), F.lit("Unknown"))


def units() -> Column:
    return F.sum("item_count")


def units_where(cond: Column) -> Column:
    """Units of rows meeting ``cond``; 0 (not NULL) when rows exist but none match."""
    return F.sum(F.when(cond, F.col("item_count")).otherwise(F.lit(0)))


def distinct_purchases() -> Column:
    return F.countDistinct("purchase_key")


def distinct_customers() -> Column:
    """Distinct non-NULL customers."""
    return F.countDistinct("customer_key")


def rows_where(cond: Column) -> Column:
    return F.count_if(cond)


def demand() -> list[Column]:
    """Units, distinct purchases and distinct customers."""
    return [units().alias("units"), distinct_purchases().alias("purchases"),
            distinct_customers().alias("customers")]
