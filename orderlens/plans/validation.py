"""Cross-checks of the reports and of the purchase history outside the period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import Params
from orderlens.functions.dates import wall_clock
from orderlens.functions.numeric import percent
from orderlens.plans.reports import quarter_rows, with_current_labels, category_growth

STABLE_CATEGORY_GROWTH_COLUMNS = [
    "item_category", "q1_units", "q4_units", "q1_purchases", "q4_purchases", "q1_customers",
    "q4_customers", "q1_promo_units", "q4_promo_units", "units_absolute_change", "units_change_pct",
    "q1_promo_unit_share_pct", "q4_promo_unit_share_pct",
]


def stable_category_growth(items: DataFrame, current: DataFrame, params: Params = Params()) -> DataFrame:
    """The Q1/Q4 category comparison on current categories, reduced to the
    columns used as a cross-check."""
    return (category_growth(items, current, params).select(*STABLE_CATEGORY_GROWTH_COLUMNS)
            .orderBy(F.col("q4_units").desc_nulls_first(), "item_category"))


def stable_product_growth(items: DataFrame, current: DataFrame, params: Params = Params()) -> DataFrame:
    """Q1 and Q4 units per item under its current labels; a missing quarter is 0."""
    rows = quarter_rows(items, params)
    per_item = rows.groupBy("item_key").agg(
        F.sum(F.when(F.col("__quarter") == params.early_quarter, F.col("item_count")).otherwise(0))
        .cast("bigint").alias("q1_units"),
        F.sum(F.when(F.col("__quarter") == params.late_quarter, F.col("item_count")).otherwise(0))
        .cast("bigint").alias("q4_units"))
    out = with_current_labels(per_item, current, params, item_name="item_name", current_item_category="item_category")
    return (out.select("item_key", "item_name", "current_item_category", "q1_units", "q4_units",
                       (F.col("q4_units") - F.col("q1_units")).alias("units_absolute_change"))
            .orderBy(F.abs("units_absolute_change").desc(), F.col("item_key").asc_nulls_first()))


def before_period(stg_purchases: DataFrame, params: Params) -> DataFrame:
    return stg_purchases.where(F.col("time_order_received_utc")
                               < wall_clock(params.period_start))


def prior_history_split(purchases: DataFrame, items: DataFrame, stg_purchases: DataFrame,
                        params: Params = Params()) -> DataFrame:
    """First-observed customers split by whether the staged log shows them
    before the period, with the promotion share of their first baskets."""
    seen = before_period(stg_purchases, params).where(F.col("customer_key").isNotNull()) \
        .select("customer_key").distinct().withColumn("__seen", F.lit(True))
    promo_first = (items.where(F.col("is_first_observed_purchase_in_period") & F.col("is_on_promotion"))
                   .select("purchase_key").distinct().withColumn("__promo", F.lit(True)))
    firsts = (purchases.where(F.col("is_first_observed_purchase_in_period"))
              .select("purchase_key", "customer_key")
              .join(seen, "customer_key", "left")
              .join(promo_first, "purchase_key", "left"))
    status = F.when(F.col("__seen"), "observed_in_available_2022_history") \
        .otherwise("not_observed_in_available_2022_history")
    customers = F.count(F.lit(1))
    with_promo = F.count_if(F.coalesce(F.col("__promo"), F.lit(False)))
    return (firsts.groupBy(status.alias("prior_history_status")).agg(
        customers.alias("customers"),
        with_promo.alias("customers_with_promo_first_2023_purchase"),
        percent(with_promo, customers).alias("promo_share_pct"))
        .orderBy("prior_history_status"))


def prior_history_extent(stg_purchases: DataFrame, params: Params = Params()) -> DataFrame:
    """Purchases, customers and time span of staged history before the period."""
    return before_period(stg_purchases, params).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("customer_key").alias("customers"),
        F.min("time_order_received_utc").alias("first_timestamp"),
        F.max("time_order_received_utc").alias("last_timestamp"))
