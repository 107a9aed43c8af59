"""Marts: the purchase fact, the purchase-item fact and the item dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FCT_PURCHASES_COLUMNS = [
    "purchase_key", "customer_key", "time_order_received_utc", "order_date", "order_month",
    "customer_purchase_number_in_period", "previous_customer_purchase_time_utc",
    "is_first_observed_purchase_in_period", "is_repeat_purchase_in_period",
    "days_since_previous_purchase", "delivery_distance_line_meters", "delivery_distance_line_km",
    "merchandise_revenue", "service_fee_revenue", "gross_order_revenue", "courier_cost",
    "revenue_less_courier_cost", "service_fee_to_basket_ratio", "courier_cost_to_basket_ratio",
    "is_in_rapid_repeat_group", "is_rapid_repeat_candidate", "seconds_since_matching_purchase",
    "rapid_repeat_sequence_number", "rapid_repeat_group_size",
]

PURCHASE_FLAG_COLUMNS = [
    "customer_purchase_number_in_period", "previous_customer_purchase_time_utc",
    "is_first_observed_purchase_in_period", "is_repeat_purchase_in_period",
    "days_since_previous_purchase", "is_in_rapid_repeat_group", "is_rapid_repeat_candidate",
    "seconds_since_matching_purchase", "rapid_repeat_sequence_number", "rapid_repeat_group_size",
]

FCT_PURCHASE_ITEMS_COLUMNS = [
    "purchase_item_key", "purchase_key", "customer_key", "time_order_received_utc", "order_date",
    "order_month", "customer_purchase_number_in_period", "previous_customer_purchase_time_utc",
    "is_first_observed_purchase_in_period", "is_repeat_purchase_in_period",
    "days_since_previous_purchase", "basket_position", "item_key", "item_version_key", "item_name",
    "brand_name", "item_category", "item_count", "number_of_units", "weight_in_grams",
    "unit_base_price", "currency", "vat_rate_percentage", "is_on_promotion", "promo_type",
    "discount_percentage", "line_value_before_discount", "calculated_line_value_after_discount",
    "has_price", "is_in_rapid_repeat_group", "is_rapid_repeat_candidate",
    "seconds_since_matching_purchase", "rapid_repeat_sequence_number", "rapid_repeat_group_size",
]

DIM_ITEM_VERSIONS_COLUMNS = [
    "item_version_key", "item_key", "item_version_number", "valid_from_utc", "valid_to_utc",
    "is_current", "item_name", "brand_name", "item_category", "number_of_units", "weight_in_grams",
    "product_base_price", "currency", "vat_rate_percentage",
]


def order_dates(ts: F.Column) -> list[F.Column]:
    return [F.to_date(ts).alias("order_date"), F.trunc(F.to_date(ts), "month").alias("order_month")]


def purchases_fact(classified: DataFrame) -> DataFrame:
    """Purchase fact: dates, customer sequence, order economics and repeat flags.

    Arithmetic is exact decimal; the fee-to-basket ratios round half away from
    zero to 4 places and are NULL for a zero or NULL basket.
    """
    basket = F.col("total_basket_value")
    return classified.select(
        "purchase_key", "customer_key", "time_order_received_utc",
        *order_dates(F.col("time_order_received_utc")),
        "customer_purchase_number_in_period", "previous_customer_purchase_time_utc",
        "is_first_observed_purchase_in_period", "is_repeat_purchase_in_period",
        "days_since_previous_purchase", "delivery_distance_line_meters",
        (F.col("delivery_distance_line_meters") / F.lit(1000)).cast("decimal(18,6)")
        .alias("delivery_distance_line_km"),
        basket.alias("merchandise_revenue"),
        F.col("service_fee").alias("service_fee_revenue"),
        (basket + F.col("service_fee")).cast("decimal(15,4)").alias("gross_order_revenue"),
        F.col("courier_base_fee").alias("courier_cost"),
        (basket + F.col("service_fee") - F.col("courier_base_fee")).cast("decimal(16,4)")
        .alias("revenue_less_courier_cost"),
        F.round(F.try_divide(F.col("service_fee"), F.nullif(basket, F.lit(0))), 4).cast("decimal(18,4)")
        .alias("service_fee_to_basket_ratio"),
        F.round(F.try_divide(F.col("courier_base_fee"), F.nullif(basket, F.lit(0))), 4).cast("decimal(18,4)")
        .alias("courier_cost_to_basket_ratio"),
        "is_in_rapid_repeat_group", "is_rapid_repeat_candidate", "seconds_since_matching_purchase",
        "rapid_repeat_sequence_number", "rapid_repeat_group_size")


def purchase_items_fact(classified_lines: DataFrame) -> DataFrame:
    """Purchase-item fact from enriched lines of period purchases that carry
    their purchase's sequence and repeat flags; adds the order dates and
    ``has_price`` (a NULL-only test: zero or negative prices count as priced)."""
    computed = {
        "order_date": F.to_date("time_order_received_utc"),
        "order_month": F.trunc(F.to_date("time_order_received_utc"), "month"),
        "has_price": F.col("unit_base_price").isNotNull(),
    }
    return classified_lines.select(*[computed[c].alias(c) if c in computed else F.col(c)
                                     for c in FCT_PURCHASE_ITEMS_COLUMNS])


def item_versions_dim(versions: DataFrame) -> DataFrame:
    """Item-version dimension: the history without log ids and per-language names."""
    return versions.select(*DIM_ITEM_VERSIONS_COLUMNS)


def current_items(dim: DataFrame) -> DataFrame:
    """The current row of each item's history."""
    return dim.where(F.col("is_current") & F.col("item_key").isNotNull())
