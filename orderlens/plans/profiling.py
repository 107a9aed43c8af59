"""Profiling of the raw tables: counts on read, malformed JSON, conflicting
item-log copies and overlapping promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.jsontext import is_valid_json, parse_json_text
from orderlens.plans.staging import first_price_rank
from orderlens.sources.raw import RawTables


def _profile(df: DataFrame, source: str, key: str, json_col: str | None) -> DataFrame:
    """Counts of one raw table.  Exact repeats are counted by grouping on all
    columns (NULLs group together), so a NULL field does not hide a repeat."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    repeats = copies.select(F.sum(F.col("__copies") - 1)).scalar()
    if json_col:
        text = F.col(json_col)
        json_counts = [F.count_if(text.isNull()).alias("null_json_rows"),
                       F.count_if(text.isNotNull() & ~is_valid_json(text)).alias("unparseable_json_rows")]
    else:
        json_counts = [F.lit(None).cast("bigint").alias("null_json_rows"),
                       F.lit(None).cast("bigint").alias("unparseable_json_rows")]
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_keys"),
                    F.count_if(F.col(key).isNull()).alias("null_keys"), *json_counts)
    return counts.withColumn("repeated_rows", repeats).select(
        F.lit(source).alias("source"), "rows", F.lit(key).alias("key_column"), "distinct_keys", "null_keys",
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.lit(json_col).cast("string").alias("json_column"), "null_json_rows", "unparseable_json_rows")


def raw_source_profile(raw: RawTables) -> DataFrame:
    """Rows, keys, repeats, missing keys and unparseable JSON per raw table."""
    return (_profile(raw.purchase_logs, "purchase_logs", "purchase_key", "item_basket_description")
            .unionByName(_profile(raw.item_logs, "item_logs", "log_item_id", "payload"))
            .unionByName(_profile(raw.promos, "promos", "item_key", None)))


def malformed_json_quarantine(raw: RawTables) -> DataFrame:
    """Raw rows whose JSON text is NULL or does not parse, one row per copy.
    Staging keeps these rows; this is the side table for review."""
    def bad(df: DataFrame, source: str, key: str, text: str) -> DataFrame:
        t = F.col(text)
        return (df.where(t.isNull() | ~is_valid_json(t))
                .select(F.lit(source).alias("source"), F.col(key).alias("row_key"), t.alias("raw_text"),
                        F.when(t.isNull(), "null").otherwise("unparseable").alias("reason")))
    return (bad(raw.purchase_logs, "purchase_logs", "purchase_key", "item_basket_description")
            .unionByName(bad(raw.item_logs, "item_logs", "log_item_id", "payload")))


def item_log_conflicts(item_logs: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Log ids delivered more than once: copies, distinct payloads (NULL counts
    as one value), copies with a positive first price, and the kept price."""
    parsed = parse_json_text(F.col("payload"))
    per_id = (item_logs.groupBy("log_item_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.countDistinct("payload") + F.max(F.col("payload").isNull().cast("int"))).alias("distinct_payloads"),
        F.count_if(first_price_rank(parsed) == 0).alias("positive_copies"))
        .where(F.col("copies") > 1))
    kept = stg_items.select("log_item_id", F.col("product_base_price").alias("kept_price"))
    return (per_id.join(kept, "log_item_id", "left")
            .select("log_item_id", "copies", F.col("distinct_payloads").cast("bigint").alias("distinct_payloads"),
                    "positive_copies", "kept_price"))


def promo_overlaps(stg_promos: DataFrame) -> DataFrame:
    """Days on which an item has two or more promotion rows in force
    (``start <= day < end``; a NULL end is never in force; repeats count)."""
    days = stg_promos.where(F.col("promo_end_date") > F.col("promo_start_date")).select(
        "item_key", F.explode(F.sequence("promo_start_date", F.date_sub("promo_end_date", 1))).alias("promo_day"))
    return (days.groupBy("item_key", "promo_day").agg(F.count(F.lit(1)).alias("promotions_in_force"))
            .where(F.col("promotions_in_force") >= 2))
