"""Staging: typed, deduplicated rows of the three raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.jsontext import is_valid_json, parse_json_text
from orderlens.operators.dedup import keep_first

STG_PURCHASE_COLUMNS = [
    "purchase_key", "customer_key", "time_order_received_utc", "delivery_distance_line_meters",
    "service_fee", "courier_base_fee", "total_basket_value", "item_basket_description_raw",
    "is_valid_basket_json",
]


def stage_purchases(purchase_logs: DataFrame) -> DataFrame:
    """One row per purchase key, all dates.

    The latest ``time_order_received_utc`` is the truth; a tie goes to the
    greater basket text, a NULL text ranking above any text.  Exact repeats
    collapse.  Copies tied on both are ranked by their remaining columns
    (greatest first, NULL highest) so the kept copy never depends on row order.  The basket text is kept unchanged with a JSON validity flag; no
    row is dropped for bad JSON or NULL fields.
    """
    latest = keep_first(purchase_logs, ["purchase_key"],
                        [F.col("time_order_received_utc").desc(),
                         F.col("item_basket_description").desc_nulls_first(),
                         *[F.col(c).desc_nulls_first() for c in (
                             "customer_key", "total_basket_value", "service_fee", "courier_base_fee",
                             "delivery_distance_line_meters")]])
    return latest.select(
        "purchase_key", "customer_key", "time_order_received_utc",
        "delivery_distance_line_meters", "service_fee", "courier_base_fee", "total_basket_value",
        F.col("item_basket_description").alias("item_basket_description_raw"),
        is_valid_json(F.col("item_basket_description")).alias("is_valid_basket_json"))


def first_price_rank(parsed_payload) -> F.Column:
    """Copy preference of an item snapshot: a positive first-listed price (0),
    a missing one (1), then zero or negative (2)."""
    first = F.try_variant_get(parsed_payload, "$.price_attributes[0].product_base_price", "decimal(10,2)")
    return F.when(first > 0, 0).when(first.isNull(), 1).otherwise(2)


def stage_item_logs(item_logs: DataFrame) -> DataFrame:
    """One row per log id with the item attributes pulled out of the payload.

    Conflicting copies of a log id are resolved by :func:`first_price_rank`,
    then the later log time, then the greater payload text.  Names are the
    greatest value per language (``en`` preferred, then ``de``); price, VAT and
    currency are each the largest over all price entries, independently.
    Missing fields and unparseable payloads give NULLs; the row stays.
    """
    parsed = item_logs.withColumn("__payload", parse_json_text(F.col("payload")))
    kept = keep_first(parsed, ["log_item_id"],
                      [first_price_rank(F.col("__payload")),
                       F.col("time_log_created_utc").desc(),
                       F.col("payload").desc_nulls_first(),
                       F.col("item_key").desc_nulls_first()])
    return item_snapshot_columns(kept)


def item_snapshot_columns(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The staged columns of item snapshots whose payload is parsed into
    ``__payload`` (one output row per input row), plus the ``keep`` columns."""
    kept = parsed
    v = F.col("__payload")
    names = F.try_variant_get(v, "$.name", "array<struct<lang:string,value:string>>")
    prices = F.try_variant_get(
        v, "$.price_attributes",
        "array<struct<currency:string,product_base_price:decimal(10,2),vat_rate_in_percent:decimal(5,2)>>")

    def name_in(lang: str) -> F.Column:
        return F.array_max(F.transform(F.filter(names, lambda n: n["lang"] == lang), lambda n: n["value"]))

    return kept.select(
        "log_item_id",
        F.coalesce(F.try_variant_get(v, "$.item_key", "string"), F.col("item_key")).alias("item_key"),
        "time_log_created_utc",
        F.try_variant_get(v, "$.time_item_created_in_source_utc", "string")
        .try_cast("timestamp_ntz").alias("time_item_created_in_source_utc"),
        F.coalesce(name_in("en"), name_in("de")).alias("item_name"),
        name_in("en").alias("item_name_en"),
        name_in("de").alias("item_name_de"),
        F.try_variant_get(v, "$.brand_name", "string").alias("brand_name"),
        F.try_variant_get(v, "$.item_category", "string").alias("item_category"),
        F.try_variant_get(v, "$.number_of_units", "decimal(10,0)").cast("bigint").alias("number_of_units"),
        F.try_variant_get(v, "$.weight_in_grams", "decimal(10,2)").alias("weight_in_grams"),
        F.array_max(F.transform(prices, lambda p: p["product_base_price"])).alias("product_base_price"),
        F.trim(F.array_max(F.transform(prices, lambda p: p["currency"]))).alias("currency"),
        F.array_max(F.transform(prices, lambda p: p["vat_rate_in_percent"])).alias("vat_rate_percentage"),
        F.col("payload").alias("payload_raw"), *keep)


def stage_promos(promos: DataFrame) -> DataFrame:
    """Typed promotions, one row per input row (repeats stay), type trimmed of
    spaces.  The start date is inclusive, the end date exclusive."""
    return promos.select(
        "item_key", "promo_start_date", "promo_end_date",
        F.trim(F.col("promo_type")).alias("promo_type"),
        F.col("discount_in_percentage").alias("discount_percentage"))
