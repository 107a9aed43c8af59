"""Intermediate relations: basket lines, item history, enriched lines and
classified purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import Params
from orderlens.functions.dates import wall_clock
from orderlens.functions.jsontext import json_signature, parse_json_text
from orderlens.functions.keys import packed_key, surrogate_key, unpacked_key
from orderlens.operators.basket import merged_basket_entries
from orderlens.operators.history import scd2_versions
from orderlens.operators.sequence import by_account, flag_rapid_repeats, number_customer_purchases
from orderlens.operators.temporal import join_as_of, join_intervals, join_skewed, stretches

MATCH_COLUMNS = ["customer_key", "total_basket_value", "service_fee", "courier_base_fee",
                 "delivery_distance_line_meters", "__basket_signature"]


def purchase_items(stg_purchases: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per purchase and item key from the parsed basket.

    ``carry`` names purchase columns to keep on every line; the item fact uses
    it to inherit the purchase flags without joining back on the purchase key.
    """
    entries = stg_purchases.select(
        "purchase_key", "customer_key", "time_order_received_utc", *carry,
        F.explode(merged_basket_entries(parse_json_text(F.col("item_basket_description_raw")))).alias("e"))
    return entries.select(
        surrogate_key(F.col("purchase_key"), F.col("e.item_key")).alias("purchase_item_key"),
        "purchase_key", "customer_key", "time_order_received_utc",
        F.col("e.basket_position").alias("basket_position"),
        F.col("e.item_key").alias("item_key"),
        F.col("e.item_count").alias("item_count"), *carry)


def item_versions(stg_items: DataFrame) -> DataFrame:
    """Type-2 history of item snapshots with a version key."""
    versions = scd2_versions(stg_items, "item_key", "time_log_created_utc", "log_item_id")
    return versions.select(
        surrogate_key(F.col("item_key"),
                      F.date_format("time_log_created_utc", "yyyy-MM-dd HH:mm:ss.SSS"),
                      F.col("log_item_id")).alias("item_version_key"),
        "log_item_id", "item_key", "item_version_number", "valid_from_utc", "valid_to_utc",
        "is_current", "item_name", "item_name_en", "item_name_de", "brand_name", "item_category",
        "number_of_units", "weight_in_grams", "product_base_price", "currency", "vat_rate_percentage")


ENRICHED_COLUMNS = [
    "purchase_item_key", "purchase_key", "customer_key", "time_order_received_utc", "basket_position",
    "item_key", "item_count", "item_version_key", "item_name", "brand_name", "item_category",
    "number_of_units", "weight_in_grams", "unit_base_price", "currency", "vat_rate_percentage",
    "is_on_promotion", "promo_type", "discount_percentage", "line_value_before_discount",
    "calculated_line_value_after_discount",
]


def item_terms(versions: DataFrame, promos: DataFrame) -> DataFrame:
    """What applies to each item from ``__since`` until before ``__until``: its
    version and its promotion.  Overlapping promotions give a row each."""
    v = versions.select(
        F.col("item_key").alias("__v_key"), "valid_from_utc", "valid_to_utc", "item_version_key",
        "item_name", "brand_name", "item_category", "number_of_units", "weight_in_grams",
        F.col("product_base_price").alias("unit_base_price"), "currency", "vat_rate_percentage")
    p = promos.select(F.col("item_key").alias("__i_key"), "promo_start_date", "promo_end_date",
                      "promo_type", "discount_percentage")
    changes = stretches(v.select("__v_key", "valid_from_utc"), v.select("__v_key", "valid_to_utc"),
                        *[p.select("__i_key", F.col(day).cast("timestamp_ntz")) for day in ("promo_start_date", "promo_end_date")])
    terms = join_as_of(changes, v, "__key", F.col("__since"))
    return (join_intervals(terms, p, "__key", F.to_date("__since"), "promo_start_date", "promo_end_date")
            .drop("valid_from_utc", "valid_to_utc", "promo_end_date"))


def enrich_purchase_items(items: DataFrame, versions: DataFrame, promos: DataFrame,
                          params: Params = Params()) -> DataFrame:
    """Attach the item version and every promotion in force at purchase time,
    and price the line exactly (rounded half away from zero to 4 places).

    Versions and promotions are brought together per item first, so that the
    lines, by far the larger side, are shuffled and joined once.  They travel with
    packed keys and without their own, which follows from the others.
    """
    ts, keys = F.col("time_order_received_utc"), ("purchase_key", "customer_key")
    lines = join_skewed(items.withColumns({k: packed_key(F.col(k)) for k in keys}), item_terms(versions, promos), "item_key", "__key",
                        also=(F.col("__since") <= ts) & (F.col("__until").isNull() | (ts < F.col("__until"))))
    lines = lines.withColumns({k: unpacked_key(F.col(k)) for k in keys})
    before = F.col("unit_base_price") * F.col("item_count").cast("decimal(20,0)")
    keep = F.lit(1) - F.coalesce(F.col("discount_percentage"), F.lit(0).cast("decimal(5,2)")) / F.lit(100)
    carried = [c for c in items.columns if c not in ENRICHED_COLUMNS]
    return lines.select(
        surrogate_key(F.col("purchase_key"), F.col("item_key")).alias("purchase_item_key"),
        *ENRICHED_COLUMNS[1:13], "unit_base_price", "currency", "vat_rate_percentage",
        F.col("promo_start_date").isNotNull().alias("is_on_promotion"),
        "promo_type", "discount_percentage",
        F.round(before, 4).cast("decimal(18,4)").alias("line_value_before_discount"),
        F.round(before * keep, 4).cast("decimal(18,4)").alias("calculated_line_value_after_discount"),
        *carried)


CLASSIFIED_COLUMNS = [
    "purchase_key", "customer_key", "time_order_received_utc", "delivery_distance_line_meters",
    "service_fee", "courier_base_fee", "total_basket_value", "item_basket_description_raw",
    "previous_matching_purchase_key", "previous_matching_purchase_time_utc",
    "seconds_since_matching_purchase", "rapid_repeat_sequence_number", "rapid_repeat_group_size",
    "is_in_rapid_repeat_group", "is_rapid_repeat_candidate", "customer_purchase_number_in_period",
    "previous_customer_purchase_time_utc", "is_first_observed_purchase_in_period",
    "is_repeat_purchase_in_period", "days_since_previous_purchase",
]


def in_period(df: DataFrame, ts: str, params: Params, inside: bool = True) -> DataFrame:
    """Rows with ``start <= ts < end`` (half-open analysis period), or all others."""
    within = (F.col(ts) >= wall_clock(params.period_start)) & (F.col(ts) < wall_clock(params.period_end))
    return df.where(within if inside else ~F.coalesce(within, F.lit(False)))


def classify_purchases(stg_purchases: DataFrame, params: Params = Params(),
                       gap_seconds: int | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Period purchases with rapid-repeat flags and each customer's sequence;
    ``also`` names further columns of :func:`flag_rapid_repeats` to keep.

    The period filter runs after staging (so superseded versions never leak in)
    and before the windows (so sequences restart at the period start).
    """
    gap = params.repeat_gap_seconds if gap_seconds is None else gap_seconds
    ts, key = "time_order_received_utc", "purchase_key"

    def scan(rows: DataFrame, by_day: bool) -> DataFrame:
        numbered = number_customer_purchases(rows, "customer_key", ts, key, by_day)
        return flag_rapid_repeats(numbered, MATCH_COLUMNS, ts, key, gap, by_day).select(*CLASSIFIED_COLUMNS, *also)

    # Rows are shuffled and sorted with the basket's digest, and so without its text where that is not asked for.
    rows = with_signature(in_period(stg_purchases, ts, params)).withColumn("customer_key", packed_key(F.col("customer_key")))
    return by_account(rows, "customer_key", ts, scan).withColumn("customer_key", unpacked_key(F.col("customer_key")))


def with_signature(purchases: DataFrame) -> DataFrame:
    """Purchases with the digest by which :data:`MATCH_COLUMNS` compares their baskets."""
    return purchases.withColumn("__basket_signature", F.unhex(json_signature(parse_json_text(F.col("item_basket_description_raw")))))
