"""The declared data checks of the relations, as violating rows and as a
per-check summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import Params
from orderlens.functions.jsontext import parse_json_text
from orderlens.functions.keys import packed_key, unpacked_key
from orderlens.operators import quality
from orderlens.plans.relations import Relations

# Required (not-null) columns per relation.  ``payload_json`` and
# ``item_basket_json`` are the parsed JSON of the staged text columns.
NOT_NULL = {
    "stg_item_logs": ["log_item_id", "item_key", "time_log_created_utc", "payload_json"],
    "stg_promos": ["item_key", "promo_start_date", "promo_end_date", "promo_type", "discount_percentage"],
    "stg_purchase_logs": ["purchase_key", "customer_key", "time_order_received_utc", "total_basket_value",
                          "item_basket_json"],
    "int_purchase_items": ["purchase_item_key", "purchase_key", "item_key", "item_count"],
    "int_item_versions": ["item_version_key", "item_key", "valid_from_utc", "is_current"],
    "int_purchase_items_enriched": ["purchase_item_key", "item_version_key", "item_count"],
    "int_purchases_classified": ["purchase_key", "customer_key", "time_order_received_utc",
                                 "is_in_rapid_repeat_group", "is_rapid_repeat_candidate",
                                 "rapid_repeat_sequence_number", "rapid_repeat_group_size",
                                 "customer_purchase_number_in_period", "is_first_observed_purchase_in_period",
                                 "is_repeat_purchase_in_period"],
    "fct_purchases": ["purchase_key", "customer_key", "time_order_received_utc", "order_date", "order_month",
                      "customer_purchase_number_in_period", "is_first_observed_purchase_in_period",
                      "is_repeat_purchase_in_period", "delivery_distance_line_meters",
                      "delivery_distance_line_km", "merchandise_revenue", "service_fee_revenue",
                      "gross_order_revenue", "courier_cost", "revenue_less_courier_cost",
                      "is_in_rapid_repeat_group", "is_rapid_repeat_candidate", "rapid_repeat_sequence_number",
                      "rapid_repeat_group_size"],
    "fct_purchase_items": ["purchase_item_key", "purchase_key", "customer_key", "time_order_received_utc",
                           "order_date", "order_month", "customer_purchase_number_in_period",
                           "is_first_observed_purchase_in_period", "is_repeat_purchase_in_period",
                           "basket_position", "item_key", "item_count", "is_on_promotion", "has_price",
                           "is_in_rapid_repeat_group", "is_rapid_repeat_candidate",
                           "rapid_repeat_sequence_number", "rapid_repeat_group_size"],
    "dim_item_versions": ["item_version_key", "item_key", "item_version_number", "valid_from_utc", "is_current"],
}

# Columns declared unique, per relation.
UNIQUE = [
    ("stg_item_logs", "log_item_id"),
    ("stg_purchase_logs", "purchase_key"),
    ("int_purchase_items", "purchase_item_key"),
    ("int_item_versions", "item_version_key"),
    ("int_purchase_items_enriched", "purchase_item_key"),
    ("int_purchases_classified", "purchase_key"),
    ("fct_purchases", "purchase_key"),
    ("fct_purchase_items", "purchase_item_key"),
    ("dim_item_versions", "item_version_key"),
]

BOOLEAN = [True, False]

# Accepted values: boolean flags must be true/false; the currency must be 'EUR'.
ACCEPTED_VALUES = [
    ("int_item_versions", "currency", ["EUR"]),
    ("int_purchases_classified", "is_in_rapid_repeat_group", BOOLEAN),
    ("int_purchases_classified", "is_rapid_repeat_candidate", BOOLEAN),
    ("int_purchases_classified", "is_first_observed_purchase_in_period", BOOLEAN),
    ("int_purchases_classified", "is_repeat_purchase_in_period", BOOLEAN),
    ("fct_purchases", "is_first_observed_purchase_in_period", BOOLEAN),
    ("fct_purchases", "is_repeat_purchase_in_period", BOOLEAN),
    ("fct_purchases", "is_in_rapid_repeat_group", BOOLEAN),
    ("fct_purchases", "is_rapid_repeat_candidate", BOOLEAN),
    ("fct_purchase_items", "is_first_observed_purchase_in_period", BOOLEAN),
    ("fct_purchase_items", "is_repeat_purchase_in_period", BOOLEAN),
    ("fct_purchase_items", "is_on_promotion", BOOLEAN),
    ("fct_purchase_items", "has_price", BOOLEAN),
    ("fct_purchase_items", "is_in_rapid_repeat_group", BOOLEAN),
    ("fct_purchase_items", "is_rapid_repeat_candidate", BOOLEAN),
    ("dim_item_versions", "is_current", BOOLEAN),
]

# (child relation, child column, parent relation, parent column)
RELATIONSHIPS = [
    ("int_purchase_items", "purchase_key", "stg_purchase_logs", "purchase_key"),
    ("int_purchase_items", "item_key", "int_item_versions", "item_key"),
    ("int_purchase_items_enriched", "purchase_item_key", "int_purchase_items", "purchase_item_key"),
    ("fct_purchase_items", "purchase_key", "fct_purchases", "purchase_key"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _parsed_marker(text: str):
    """Non-NULL exactly when the text parses as JSON (the parsed value itself
    is not needed to test for NULL)."""
    return F.when(parse_json_text(F.col(text)).isNotNull(), F.lit(True))


def _checked(rel: Relations, name: str) -> DataFrame:
    """A relation with the parsed-JSON columns its checks refer to."""
    df = rel.relation(name)
    if name == "stg_item_logs":
        return df.withColumn("payload_json", _parsed_marker("payload_raw"))
    if name == "stg_purchase_logs":
        return df.withColumn("item_basket_json", _parsed_marker("item_basket_description_raw"))
    return df


def check_not_null(rel: Relations) -> DataFrame:
    return _union([quality.null_rows(_checked(rel, name), name, cols) for name, cols in NOT_NULL.items()])


def check_unique(rel: Relations) -> DataFrame:
    return _union([quality.duplicate_keys(rel.relation(name), name, col) for name, col in UNIQUE])


def _accepted_by_relation() -> dict[str, dict[str, list]]:
    accepted: dict[str, dict[str, list]] = {}
    for name, column, values in ACCEPTED_VALUES:
        accepted.setdefault(name, {})[column] = values
    return accepted


def check_accepted_values(rel: Relations) -> DataFrame:
    return _union([quality.unexpected_values(rel.relation(name), name, columns)
                   for name, columns in _accepted_by_relation().items()])


def check_relationships(rel: Relations) -> DataFrame:
    return _union([quality.orphans(rel.relation(c), c, col, rel.relation(p), field)
                   for c, col, p, field in RELATIONSHIPS])


def check_period_bounds(rel: Relations) -> DataFrame:
    p = rel.params
    return (quality.outside_period(rel.fct_purchases, "fct_purchases", "purchase_key", "order_date",
                                   p.period_start, p.period_end)
            .unionByName(quality.outside_period(rel.fct_purchase_items, "fct_purchase_items",
                                                "purchase_item_key", "order_date", p.period_start, p.period_end)))


def check_positive_prices(rel: Relations) -> DataFrame:
    return (rel.stg_item_logs.where(quality.non_positive("product_base_price"))
            .select("log_item_id", "item_key", "time_log_created_utc", "product_base_price"))


def check_reconciliation(rel: Relations) -> DataFrame:
    """Purchases whose basket value differs from the summed discounted lines by
    more than the tolerance.  Purchases without lines, or with a NULL sum or
    NULL basket value, pass."""
    key = packed_key(F.col("purchase_key")).alias("__key")
    lines = (rel.fct_purchase_items.groupBy(key)
             .agg(F.sum("calculated_line_value_after_discount").alias("calculated_basket_value")))
    joined = (rel.fct_purchases.select(key, "merchandise_revenue").join(lines, "__key")
              .withColumn("purchase_key", unpacked_key(F.col("__key"))))
    diff = (F.col("merchandise_revenue") - F.col("calculated_basket_value")).cast("decimal(29,4)")
    return (joined.withColumn("difference", diff)
            .where(F.abs("difference") > F.lit(rel.params.reconciliation_tolerance))
            .select("purchase_key", "merchandise_revenue",
                    F.col("calculated_basket_value").cast("decimal(28,4)").alias("calculated_basket_value"),
                    "difference"))


def _summary_rows(df: DataFrame, relation: str, check_type: str, column: str | None) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit(check_type).alias("check_type"),
        F.lit(column).cast("string").alias("column_name"), "failures")


def _key_checks(rel: Relations) -> list[DataFrame]:
    """Uniqueness and relationship failures, from one frame per kind of key."""
    found = []
    for kind in dict.fromkeys([column for _, column in UNIQUE] + [field for *_, field in RELATIONSHIPS]):
        unique = [u for u in UNIQUE if u[1] == kind]
        related = [r for r in RELATIONSHIPS if r[3] == kind]
        columns = dict.fromkeys(unique + [r[:2] for r in related] + [r[2:] for r in related])
        found.append(quality.key_failures([(rel.relation(n), n, c) for n, c in columns], unique, related))
    return found


def check_summary(rel: Relations) -> DataFrame:
    """Failure count of every declared check, one row per check.

    Not-null and accepted-values checks are counted in one aggregate pass per
    relation, uniqueness and relationships in one per kind of key; the other
    checks count offending rows.
    """
    parts = [quality.null_counts(_checked(rel, name), name, cols)
             .select("relation", F.lit("not_null").alias("check_type"), "column_name", "failures")
             for name, cols in NOT_NULL.items()]
    parts += _key_checks(rel)
    parts += [quality.unexpected_value_counts(rel.relation(n), n, cols)
              .select("relation", F.lit("accepted_values").alias("check_type"), "column_name", "failures")
              for n, cols in _accepted_by_relation().items()]
    bounds = check_period_bounds(rel)
    parts += [_summary_rows(bounds.where(F.col("relation") == n), n, "period_bounds", "order_date")
              for n in ("fct_purchases", "fct_purchase_items")]
    parts.append(_summary_rows(check_positive_prices(rel), "stg_item_logs", "positive_prices",
                               "product_base_price"))
    parts.append(_summary_rows(check_reconciliation(rel), "fct_purchases", "reconciliation", None))
    return _union(parts)
