"""The 22 analysis reports over the marts.

Inputs are the purchase fact ``purchases``, the purchase-item fact ``items``
and ``current``, the current rows of the item dimension.  Every report is a
grouped aggregate with map-side partial aggregation.  Labels of items are
attached after aggregating; only the comparison by current category needs them
on every line, and spreads a popular item's lines for it.
Ratios are exact and rounded half away from zero; see
:mod:`orderlens.functions.numeric`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import Params
from orderlens.functions.numeric import as_decimal, mean, percent, ratio, rounded
from orderlens.operators.basket import basket_sets, item_basket_counts, keep_items, pair_counts
from orderlens.operators.cohort import customer_summary, returned_within
from orderlens.operators.compare import change_pct, pivot_periods
from orderlens.operators.temporal import join_skewed
from orderlens.operators.metrics import (
    category_label,
    demand,
    distinct_customers,
    distinct_purchases,
    rows_where,
    units,
    units_where,
)



def _labels(current: DataFrame, **renames: str) -> DataFrame:
    """Current name/category per item key, renamed."""
    cols = [F.col("item_key").alias("__label_key")]
    cols += [F.col(src).alias(dst) for dst, src in renames.items()]
    return current.select(*cols)


def with_current_labels(df: DataFrame, current: DataFrame, params: Params, key: str = "item_key",
                 **renames: str) -> DataFrame:
    lab = _labels(current, **renames)
    return df.join(lab, df[key] == lab["__label_key"], "left").drop("__label_key")


# --- overviews ----------------------------------------------------------------

def purchase_overview(purchases: DataFrame) -> DataFrame:
    """One-row summary of the period's purchases."""
    return purchases.agg(
        F.count(F.lit(1)).alias("purchases"),
        distinct_customers().alias("customers"),
        rounded(F.sum("merchandise_revenue"), 2).alias("merchandise_revenue"),
        rounded(F.sum("service_fee_revenue"), 2).alias("service_fee_revenue"),
        rounded(F.sum("gross_order_revenue"), 2).alias("gross_order_revenue"),
        rounded(F.sum("courier_cost"), 2).alias("courier_cost"),
        mean(F.sum("merchandise_revenue"), F.count("merchandise_revenue")).alias("avg_basket_value"),
        mean(F.sum("delivery_distance_line_km"), F.count("delivery_distance_line_km"))
        .alias("avg_delivery_distance_km"),
        rows_where(F.col("is_first_observed_purchase_in_period")).alias("first_observed_purchases"),
        rows_where(F.col("is_repeat_purchase_in_period")).alias("repeat_purchases"),
        rows_where(F.col("is_rapid_repeat_candidate")).alias("rapid_repeat_candidates"),
        percent(rows_where(F.col("is_rapid_repeat_candidate")), F.count(F.lit(1))).alias("rapid_repeat_candidate_share_pct"))


def item_overview(items: DataFrame) -> DataFrame:
    """One-row summary of the period's purchase items."""
    return items.agg(
        F.count(F.lit(1)).alias("purchase_item_rows"),
        units().alias("units"),
        F.countDistinct("item_key").alias("distinct_items"),
        F.countDistinct("item_category").alias("distinct_categories"),
        distinct_purchases().alias("purchases"),
        units_where(F.col("is_on_promotion")).alias("promo_units"),
        percent(units_where(F.col("is_on_promotion")), units()).alias("promo_unit_share_pct"),
        rows_where(F.col("has_price")).alias("rows_with_price"),
        percent(rows_where(F.col("has_price")), F.count(F.lit(1))).alias("price_row_coverage_pct"))


def monthly_overview(purchases: DataFrame) -> DataFrame:
    """Business overview per order month."""
    return (purchases.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("purchases"),
        distinct_customers().alias("active_customers"),
        rows_where(F.col("is_first_observed_purchase_in_period")).alias("first_observed_purchases"),
        rounded(F.sum("merchandise_revenue"), 2).alias("merchandise_revenue"),
        rounded(F.sum("service_fee_revenue"), 2).alias("service_fee_revenue"),
        rounded(F.sum("courier_cost"), 2).alias("courier_cost"),
        mean(F.sum("merchandise_revenue"), F.count("merchandise_revenue")).alias("avg_basket_value"),
        mean(F.sum("delivery_distance_line_km"), F.count("delivery_distance_line_km"))
        .alias("avg_delivery_distance_km"),
        rows_where(F.col("is_rapid_repeat_candidate")).alias("rapid_repeat_candidates"),
        percent(rows_where(F.col("is_rapid_repeat_candidate")), F.count(F.lit(1))).alias("rapid_repeat_candidate_share_pct"))
        .orderBy("order_month"))


# --- categories and products ----------------------------------------------------

def category_summary(items: DataFrame) -> DataFrame:
    """Annual demand per category as of purchase time."""
    return (items.groupBy(category_label().alias("item_category")).agg(
        *demand(),
        ratio(units(), as_decimal(distinct_purchases())).alias("units_per_purchase"),
        units_where(F.col("is_on_promotion")).alias("promo_units"),
        percent(units_where(F.col("is_on_promotion")), units()).alias("promo_unit_share_pct"),
        percent(rows_where(F.col("has_price")), F.count(F.lit(1))).alias("price_row_coverage_pct"))
        .orderBy(F.col("units").desc_nulls_first(), "item_category"))


def quarter_rows(items: DataFrame, params: Params) -> DataFrame:
    """Rows of the two compared quarters.  The same test on ``order_month``
    (the first day of the order date's month, so in the same quarter) lets a
    fact stored partitioned by month skip the other months' files."""
    quarters = (params.early_quarter, params.late_quarter)
    q = F.quarter("order_date")
    return (items.where(F.quarter("order_month").isin(*quarters) & q.isin(*quarters))
            .withColumn("__quarter", q))


def _quarters(params: Params) -> list[tuple[int, str]]:
    return [(params.early_quarter, "q1"), (params.late_quarter, "q4")]


CATEGORY_GROWTH_COLUMNS = [
    "item_category", "q1_units", "q4_units", "q1_purchases", "q4_purchases", "q1_customers",
    "q4_customers", "q1_promo_units", "q4_promo_units", "units_absolute_change", "units_change_pct",
    "purchases_absolute_change", "purchases_change_pct", "customers_absolute_change",
    "customers_change_pct", "q1_units_per_purchase", "q4_units_per_purchase",
    "q1_promo_unit_share_pct", "q4_promo_unit_share_pct",
]


def category_growth(items: DataFrame, current: DataFrame, params: Params = Params()) -> DataFrame:
    """Q1 against Q4 demand per *current* category label."""
    rows = join_skewed(quarter_rows(items, params), _labels(current, __current_category="item_category"),
                       "item_key", "__label_key")
    per_quarter = (rows.groupBy(F.coalesce(F.col("__current_category"), F.lit("Unknown")).alias("item_category"),
                                "__quarter")
                   .agg(*demand(), units_where(F.col("is_on_promotion")).alias("promo_units")))
    wide = pivot_periods(per_quarter, ["item_category"], "__quarter",
                         ["units", "purchases", "customers", "promo_units"], _quarters(params))
    out = wide
    for m in ("units", "purchases", "customers"):
        out = (out.withColumn(f"{m}_absolute_change", F.col(f"q4_{m}") - F.col(f"q1_{m}"))
               .withColumn(f"{m}_change_pct", change_pct(F.col(f"q1_{m}"), F.col(f"q4_{m}"))))
    for q in ("q1", "q4"):
        out = (out.withColumn(f"{q}_units_per_purchase",
                              ratio(F.col(f"{q}_units"), as_decimal(F.col(f"{q}_purchases"))))
               .withColumn(f"{q}_promo_unit_share_pct",
                           percent(F.col(f"{q}_promo_units"), F.col(f"{q}_units"))))
    return out.select(*CATEGORY_GROWTH_COLUMNS).orderBy(F.col("q4_units").desc_nulls_first(), "item_category")


def star_products(items: DataFrame, current: DataFrame, params: Params = Params()) -> DataFrame:
    """Annual demand per item with its current name and category; no limit."""
    per_item = items.groupBy("item_key").agg(
        *demand(),
        ratio(units(), as_decimal(distinct_purchases())).alias("units_per_purchase"),
        units_where(F.col("is_on_promotion")).alias("promo_units"),
        percent(units_where(F.col("is_on_promotion")), units()).alias("promo_unit_share_pct"),
        percent(rows_where(F.col("has_price")), F.count(F.lit(1))).alias("price_row_coverage_pct"))
    out = with_current_labels(per_item, current, params, current_item_name="item_name",
                       current_item_category="item_category")
    return (out.select("item_key", "current_item_name", "current_item_category", "units", "purchases",
                       "customers", "units_per_purchase", "promo_units", "promo_unit_share_pct",
                       "price_row_coverage_pct")
            .orderBy(F.col("units").desc_nulls_first(), "item_key"))


def product_growth_drivers(items: DataFrame, params: Params = Params()) -> DataFrame:
    """The item and historical-category pairs whose units moved most from Q1 to Q4."""
    rows = quarter_rows(items, params)
    keys = [category_label().alias("historical_item_category"), F.col("item_key")]
    per_quarter = rows.groupBy(*keys, "__quarter").agg(*demand(), F.max("item_name").alias("item_name"))
    wide = (per_quarter.groupBy("historical_item_category", "item_key")
            .agg(F.max("item_name").alias("item_name"),
                 *[F.max(F.when(F.col("__quarter") == v, F.col(m))).alias(f"{p}_{m}")
                   for v, p in _quarters(params) for m in ("units", "purchases", "customers")]))
    change = F.coalesce(F.col("q4_units"), F.lit(0)) - F.coalesce(F.col("q1_units"), F.lit(0))
    out = (wide.withColumn("units_absolute_change", change.cast("bigint"))
           .withColumn("units_change_pct", percent(F.col("units_absolute_change"), F.col("q1_units"))))
    return (out.select("historical_item_category", "item_key", "item_name", "q1_units", "q4_units",
                       "q1_purchases", "q4_purchases", "q1_customers", "q4_customers",
                       "units_absolute_change", "units_change_pct")
            .orderBy(F.abs("units_absolute_change").desc(), "historical_item_category",
                     F.col("item_key").asc_nulls_first())
            .limit(params.growth_driver_limit))


# --- baskets --------------------------------------------------------------------

def _pair_metrics(items: DataFrame, purchases: DataFrame, params: Params) -> DataFrame:
    """Frequent pairs with counts, support, confidences and lift.

    Each basket's item set is built once; item counts and pair counts are
    both derived from it with partial aggregation.  An item in fewer baskets
    than a pair must have cannot be in one, so it leaves before pairing.
    """
    baskets = basket_sets(items)
    n_items = item_basket_counts(baskets)
    frequent = n_items.where(F.col("item_purchases") >= params.min_pair_purchases)
    pairs = pair_counts(keep_items(baskets, frequent)).where(F.col("pair_purchases") >= params.min_pair_purchases)
    total = purchases.select(F.count(F.lit(1))).scalar()
    a = n_items.select(F.col("item_key").alias("item_a_key"), F.col("item_purchases").alias("item_a_purchases"))
    b = n_items.select(F.col("item_key").alias("item_b_key"), F.col("item_purchases").alias("item_b_purchases"))
    out = pairs.join(a, "item_a_key").join(b, "item_b_key").withColumn("__n", total)
    n_ab, n = as_decimal(F.col("pair_purchases")), as_decimal(F.col("__n"))
    n_a, n_b = as_decimal(F.col("item_a_purchases")), as_decimal(F.col("item_b_purchases"))
    return (out
            .withColumn("support_pct", ratio(n_ab, n, 3, factor=100))
            .withColumn("confidence_a_to_b_pct", ratio(n_ab, n_a, 2, factor=100))
            .withColumn("confidence_b_to_a_pct", ratio(n_ab, n_b, 2, factor=100))
            .withColumn("lift", ratio(n_ab * n, n_a * n_b, 3)))


def _top_pairs(df: DataFrame, params: Params) -> DataFrame:
    return (df.orderBy(F.col("pair_purchases").desc(), F.col("lift").desc(), "item_a_key", "item_b_key")
            .limit(params.top_limit))


def product_pairs(items: DataFrame, purchases: DataFrame, current: DataFrame,
                  params: Params = Params()) -> DataFrame:
    """The most frequent item pairs with support, confidences and lift."""
    top = _top_pairs(_pair_metrics(items, purchases, params), params)
    out = with_current_labels(top, current, params, "item_a_key", item_a_name="item_name",
                       item_a_category="item_category")
    out = with_current_labels(out, current, params, "item_b_key", item_b_name="item_name",
                       item_b_category="item_category")
    return (out.select("item_a_key", "item_a_name", "item_a_category", "item_b_key", "item_b_name",
                       "item_b_category", "pair_purchases", "item_a_purchases", "item_b_purchases",
                       "support_pct", "confidence_a_to_b_pct", "confidence_b_to_a_pct", "lift")
            .orderBy(F.col("pair_purchases").desc(), F.col("lift").desc(), "item_a_key", "item_b_key"))


def product_pairs_clean(items: DataFrame, purchases: DataFrame, current: DataFrame,
                        params: Params = Params()) -> DataFrame:
    """As :func:`product_pairs` with rapid-repeat candidates removed from the
    baskets, the item counts and the purchase total."""
    top = _top_pairs(_pair_metrics(items.where(~F.col("is_rapid_repeat_candidate")), purchases.where(~F.col("is_rapid_repeat_candidate")), params), params)
    out = with_current_labels(top, current, params, "item_a_key", item_a_name="item_name")
    out = with_current_labels(out, current, params, "item_b_key", item_b_name="item_name")
    return (out.select("item_a_key", "item_a_name", "item_b_key", "item_b_name", "pair_purchases",
                       "support_pct", "lift")
            .orderBy(F.col("pair_purchases").desc(), F.col("lift").desc(), "item_a_key", "item_b_key"))


def item_pair_counts(items: DataFrame) -> DataFrame:
    """Every co-purchased pair of distinct items with its count; no threshold."""
    baskets = basket_sets(items)
    n_items = item_basket_counts(baskets)
    a = n_items.select(F.col("item_key").alias("item_a_key"), F.col("item_purchases").alias("item_a_purchases"))
    b = n_items.select(F.col("item_key").alias("item_b_key"), F.col("item_purchases").alias("item_b_purchases"))
    return (pair_counts(baskets).join(a, "item_a_key").join(b, "item_b_key")
            .select("item_a_key", "item_b_key", "pair_purchases", "item_a_purchases", "item_b_purchases"))


# --- time profiles --------------------------------------------------------------

def category_monthly(items: DataFrame) -> DataFrame:
    """Demand per month and category as of purchase time."""
    return (items.groupBy("order_month", category_label().alias("item_category")).agg(
        *demand(), units_where(F.col("is_on_promotion")).alias("promo_units"),
        percent(units_where(F.col("is_on_promotion")), units()).alias("promo_unit_share_pct"))
        .orderBy("order_month", F.col("units").desc_nulls_first(), "item_category"))


def category_by_weekday(items: DataFrame) -> DataFrame:
    """Demand per ISO weekday (Monday = 1) and category."""
    return (items.groupBy((F.weekday("order_date") + 1).cast("int").alias("weekday_number"),
                          F.dayname("order_date").alias("weekday_name"),
                          category_label().alias("item_category"))
            .agg(*demand())
            .orderBy("weekday_number", F.col("units").desc_nulls_first(), "item_category"))


def category_by_hour(items: DataFrame) -> DataFrame:
    """Demand per wall-clock UTC hour and category; empty cells are absent."""
    return (items.groupBy(F.hour("time_order_received_utc").cast("int").alias("order_hour"),
                          category_label().alias("item_category"))
            .agg(*demand())
            .orderBy("order_hour", F.col("units").desc_nulls_first(), "item_category"))


# --- first-purchase promotion cohorts ------------------------------------------

def _first_baskets(items: DataFrame) -> DataFrame:
    """Per customer whose first purchase has item rows: any promoted and any
    non-promoted row in that first basket."""
    return (items.where(F.col("is_first_observed_purchase_in_period") & F.col("customer_key").isNotNull())
            .groupBy("customer_key")
            .agg(F.max(F.col("is_on_promotion").cast("int")).cast("boolean").alias("first_has_promo"),
                 F.max((~F.col("is_on_promotion")).cast("int")).cast("boolean").alias("first_has_nonpromo")))


def customer_purchase_summary(purchases: DataFrame, params: Params = Params()) -> DataFrame:
    """Per customer: first purchase, second purchase date, count and 30-day return."""
    return customer_summary(purchases, params.return_cutoff, params.return_window_days).select(
        "customer_key", "first_purchase_key", "first_purchase_date", "second_purchase_date",
        "total_purchases_in_2023", "eligible_30d", "returned_within_30d", "days_to_second_purchase")


def _cohort(purchases: DataFrame, items: DataFrame, params: Params) -> DataFrame:
    summary = customer_summary(purchases, params.return_cutoff, params.return_window_days)
    return summary.join(_first_baskets(items), "customer_key", "inner")


def first_promo_summary(purchases: DataFrame, items: DataFrame, params: Params = Params()) -> DataFrame:
    """Return behaviour of customers with and without a promotion in their first basket."""
    cohort = _cohort(purchases, items, params).withColumn(
        "first_purchase_segment",
        F.when(F.col("first_has_promo"), "promo_on_first_purchase").otherwise("no_promo_on_first_purchase"))
    customers = F.count(F.lit(1))
    eligible = rows_where(F.col("eligible_30d"))
    returned = rows_where(F.col("returned_within_30d"))
    by_year_end = rows_where(F.col("second_purchase_date").isNotNull())
    return (cohort.groupBy("first_purchase_segment").agg(
        customers.alias("customers"),
        eligible.alias("eligible_30d_customers"),
        returned.alias("returned_within_30d_customers"),
        percent(returned, eligible).alias("return_30d_rate_pct"),
        by_year_end.alias("returned_by_year_end_customers"),
        percent(by_year_end, customers).alias("returned_by_year_end_pct"),
        mean(F.sum("total_purchases_in_2023"), customers).alias("avg_total_purchases_in_2023"),
        mean(F.sum("days_to_second_purchase"), F.count("days_to_second_purchase"))
        .alias("avg_days_to_second_purchase"))
        .orderBy("first_purchase_segment"))


def first_promo_monthly(purchases: DataFrame, items: DataFrame, params: Params = Params()) -> DataFrame:
    """Per first-purchase month: cohort size, promotion share and 30-day return."""
    cohort = _cohort(purchases, items, params)
    customers = F.count(F.lit(1))
    with_promo = rows_where(F.col("first_has_promo"))
    eligible = rows_where(F.col("eligible_30d"))
    returned = rows_where(F.col("returned_within_30d"))
    return (cohort.groupBy(F.trunc("first_purchase_date", "month").alias("first_purchase_month")).agg(
        customers.alias("first_observed_customers"),
        with_promo.alias("first_observed_with_promo"),
        percent(with_promo, customers).alias("first_purchase_promo_share_pct"),
        eligible.alias("eligible_30d_customers"),
        returned.alias("returned_within_30d"),
        percent(returned, eligible).alias("return_30d_rate_pct"))
        .orderBy("first_purchase_month"))


def _first_promo_rows(purchases: DataFrame, items: DataFrame, params: Params) -> DataFrame:
    """Promoted rows of first baskets, with the customer's second purchase date."""
    second = customer_summary(purchases, params.return_cutoff, params.return_window_days) \
        .select("customer_key", "second_purchase_date")
    rows = items.where(F.col("is_first_observed_purchase_in_period") & F.col("is_on_promotion")
                       & F.col("customer_key").isNotNull())
    rows = rows.join(second, "customer_key", "left")
    eligible = F.col("order_date") <= F.lit(params.return_cutoff)
    return (rows.withColumn("__eligible_customer", F.when(eligible, F.col("customer_key")))
            .withColumn("__returned_customer",
                        F.when(eligible & returned_within(F.col("order_date"), F.col("second_purchase_date"),
                                                          params.return_window_days), F.col("customer_key"))))


def first_promo_products(purchases: DataFrame, items: DataFrame, current: DataFrame,
                         params: Params = Params()) -> DataFrame:
    """Promoted items in first baskets bought by enough customers, with 30-day return."""
    rows = _first_promo_rows(purchases, items, params)
    per_item = (rows.groupBy("item_key").agg(
        distinct_customers().alias("first_observed_customers_buying_promo_item"),
        units().alias("promo_units_on_first_purchases"),
        F.countDistinct("__eligible_customer").alias("eligible_30d_customers"),
        F.countDistinct("__returned_customer").alias("returned_within_30d_customers"))
        .where(F.col("first_observed_customers_buying_promo_item") >= params.min_promo_customers)
        .withColumn("return_30d_rate_pct",
                    percent(F.col("returned_within_30d_customers"), F.col("eligible_30d_customers"))))
    out = with_current_labels(per_item, current, params, current_item_name="item_name",
                       current_item_category="item_category")
    return (out.select("item_key", "current_item_name", "current_item_category",
                       "first_observed_customers_buying_promo_item", "promo_units_on_first_purchases",
                       "eligible_30d_customers", "returned_within_30d_customers", "return_30d_rate_pct")
            .orderBy(F.col("first_observed_customers_buying_promo_item").desc(), "item_key"))


def first_promo_types(purchases: DataFrame, items: DataFrame, params: Params = Params()) -> DataFrame:
    """Promotion types in first baskets: customers, units and 30-day return counts."""
    rows = _first_promo_rows(purchases, items, params)
    return (rows.groupBy(F.coalesce(F.col("promo_type"), F.lit("Unknown")).alias("promo_type")).agg(
        distinct_customers().alias("first_observed_customers"),
        units().alias("promo_units_on_first_purchases"),
        F.countDistinct("__eligible_customer").alias("eligible_30d_customers"),
        F.countDistinct("__returned_customer").alias("returned_within_30d_customers"))
        .orderBy(F.col("first_observed_customers").desc(), "promo_type"))


def promo_first_followup(items: DataFrame) -> DataFrame:
    """What customers whose first basket had a promotion buy afterwards; no row
    when there is no such customer."""
    first = F.col("is_first_observed_purchase_in_period")
    later = ~first
    per_customer = (items.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.max((first & F.col("is_on_promotion")).cast("int")).alias("first_promo"),
        F.max((first & ~F.col("is_on_promotion")).cast("int")).alias("first_nonpromo"),
        F.max(later.cast("int")).alias("has_later"),
        F.max((later & ~F.col("is_on_promotion")).cast("int")).alias("later_nonpromo"),
        units().alias("units_all"),
        units_where(F.col("is_on_promotion")).alias("promo_units_all"),
        F.sum(F.when(later, F.col("item_count"))).alias("units_after"),
        F.sum(F.when(later & F.col("is_on_promotion"), F.col("item_count")).when(later, F.lit(0))).alias("promo_units_after")))
    cohort = per_customer.where(F.col("first_promo") == 1)
    repeaters = F.col("has_later") == 1
    out = cohort.agg(
        F.count(F.lit(1)).alias("promo_first_customers"),
        rows_where(F.col("first_nonpromo") == 1).alias("mixed_first_basket_customers"),
        rows_where(repeaters).alias("repeat_customers"),
        rows_where(repeaters & (F.col("later_nonpromo") == 1)).alias("repeat_customers_buying_nonpromo"),
        rows_where(repeaters & (F.col("later_nonpromo") == 0)).alias("repeat_customers_only_promo_after_first"),
        percent(F.sum("promo_units_all"), F.sum("units_all")).alias("promo_unit_share_all_2023_pct"),
        percent(F.sum("promo_units_after"), F.sum("units_after")).alias("promo_unit_share_after_first_pct"))
    return out.where(F.col("promo_first_customers") > 0)


# --- sensitivity to rapid repeats ---------------------------------------------

def sensitivity_overall(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Headline metrics with and without rapid-repeat candidates, in one
    conditional pass over each fact (the item totals enter as a scalar
    subquery, not a join)."""
    clean = ~F.col("is_rapid_repeat_candidate")

    def merch(cond: Column | None) -> Column:
        return F.col("merchandise_revenue") if cond is None else F.when(cond, F.col("merchandise_revenue"))

    p = purchases.agg(
        F.count(F.lit(1)).alias("all_purchases"), rows_where(clean).alias("clean_purchases"),
        distinct_customers().alias("all_customers"),
        F.countDistinct(F.when(clean, F.col("customer_key"))).alias("clean_customers"),
        F.sum(merch(None)).alias("all_revenue"), F.sum(merch(clean)).alias("clean_revenue"),
        F.count(merch(None)).alias("all_revenue_n"), F.count(merch(clean)).alias("clean_revenue_n"))
    i = items.select(F.struct(units().alias("all_units"),
                              F.sum(F.when(clean, F.col("item_count"))).alias("clean_units"))).scalar()
    both = p.withColumn("all_units", i["all_units"]).withColumn("clean_units", i["clean_units"])

    def scenario(label: str, prefix: str) -> Column:
        return F.struct(
            F.lit(label).alias("scenario"),
            F.col(f"{prefix}_purchases").alias("purchases"),
            F.col(f"{prefix}_customers").alias("customers"),
            rounded(F.col(f"{prefix}_revenue"), 2).alias("merchandise_revenue"),
            mean(F.col(f"{prefix}_revenue"), F.col(f"{prefix}_revenue_n")).alias("avg_basket_value"),
            F.col(f"{prefix}_units").alias("units"))

    return (both.select(F.inline(F.array(scenario("all_purchases", "all"),
                                         scenario("exclude_rapid_repeat_candidates", "clean"))))
            .orderBy("scenario"))


def _split_by_candidate(keys: list[Column], items: DataFrame, extra: list[Column] = ()) -> DataFrame:
    clean = ~F.col("is_rapid_repeat_candidate")
    return (items.groupBy(*keys).agg(
        *extra,
        units().alias("all_units"),
        F.sum(F.when(clean, F.col("item_count"))).alias("clean_units"),
        distinct_purchases().alias("all_purchases"),
        F.countDistinct(F.when(clean, F.col("purchase_key"))).alias("clean_purchases"),
        rows_where(clean).alias("__clean_rows"))
        .where(F.col("__clean_rows") > 0)
        .withColumn("candidate_units", F.col("all_units") - F.col("clean_units"))
        .withColumn("candidate_purchases", F.col("all_purchases") - F.col("clean_purchases"))
        .withColumn("candidate_unit_share_pct", percent(F.col("candidate_units"), F.col("all_units"))))


def sensitivity_category(items: DataFrame) -> DataFrame:
    """Per category: units and purchases in all, clean and candidate rows."""
    out = _split_by_candidate([category_label().alias("item_category")], items)
    return (out.select("item_category", "all_units", "clean_units", "candidate_units",
                       "candidate_unit_share_pct", "all_purchases", "clean_purchases", "candidate_purchases")
            .orderBy(F.col("all_units").desc_nulls_first(), "item_category"))


def sensitivity_product(items: DataFrame, params: Params = Params()) -> DataFrame:
    """The best-selling items with units split into clean and candidate rows."""
    out = _split_by_candidate([F.col("item_key")], items, [F.max("item_name").alias("item_name")])
    return (out.select("item_key", "item_name", "all_units", "clean_units", "candidate_units",
                       "candidate_unit_share_pct")
            .orderBy(F.col("all_units").desc_nulls_last(), F.col("item_key").asc_nulls_first())
            .limit(params.top_limit))


# --- price coverage -------------------------------------------------------------

def price_coverage_category(items: DataFrame) -> DataFrame:
    """Share of rows and of units that carry a unit price, per category."""
    priced = F.col("has_price")
    return (items.groupBy(category_label().alias("item_category")).agg(
        F.count(F.lit(1)).alias("purchase_item_rows"),
        rows_where(priced).alias("rows_with_price"),
        percent(rows_where(priced), F.count(F.lit(1))).alias("price_row_coverage_pct"),
        units().alias("units"),
        units_where(priced).alias("units_with_price"),
        percent(units_where(priced), units()).alias("price_unit_coverage_pct"))
        .orderBy(F.col("units").desc_nulls_first(), "item_category"))


def price_coverage_products(items: DataFrame, params: Params = Params()) -> DataFrame:
    """Priced share of rows for the best-selling items."""
    priced = F.col("has_price")
    return (items.groupBy("item_key").agg(
        F.max("item_name").alias("item_name"),
        units().alias("units"),
        F.count(F.lit(1)).alias("purchase_item_rows"),
        rows_where(priced).alias("rows_with_price"),
        percent(rows_where(priced), F.count(F.lit(1))).alias("price_row_coverage_pct"))
        .orderBy(F.col("units").desc_nulls_last(), F.col("item_key").asc_nulls_first())
        .limit(params.top_limit))
