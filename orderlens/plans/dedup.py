"""The facts without rapid-repeat candidates, for analyses that take them as copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.sequence import by_account, number_customer_purchases
from orderlens.plans import marts
from orderlens.plans.batches import stored
from orderlens.plans.intermediate import classify_purchases
from orderlens.plans.relations import Relations

SEQUENCE_COLUMNS = marts.PURCHASE_FLAG_COLUMNS[:5]


def build_deduplicated_facts(rel: Relations, folder: str) -> DataFrame:
    """Store both facts without candidates under ``folder``, and the removed purchases.

    Customers' sequences are numbered anew over the purchases that stay; all
    other columns keep their values, so a run's size still counts the purchases
    that a row stands for.  ``removed`` names, for each purchase left out, the
    kept purchase it repeats.  Returns the purchase fact with ``item_rows``, its
    number of rows in the item fact.
    """
    first = "rapid_repeat_first_purchase_key"
    purchases = stored(classify_purchases(rel.stg_purchase_logs, rel.params, also=(first,)), f"{folder}/classified")
    candidate = F.col("is_rapid_repeat_candidate")
    removed = purchases.where(candidate)
    stored(marts.purchases_fact(removed).join(removed.select("purchase_key", F.col(first).alias("kept_purchase_key")), "purchase_key"),
           f"{folder}/removed")
    customer, ts = "customer_key", "time_order_received_utc"
    kept = by_account(purchases.where(~candidate).drop(first, *SEQUENCE_COLUMNS), customer, ts,
                      lambda rows, by_day: number_customer_purchases(rows, customer, ts, "purchase_key", by_day))
    kept = rel.replace(int_purchases_classified=stored(kept, f"{folder}/kept"))
    items = stored(kept.fct_purchase_items, f"{folder}/fct_purchase_items")
    rows = items.groupBy(F.col("purchase_key").alias("of")).agg(F.count(F.lit(1)).alias("item_rows"))
    fact = kept.fct_purchases
    return stored(fact.join(rows, fact["purchase_key"] == rows["of"], "left")
                  .select(*marts.FCT_PURCHASES_COLUMNS, F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows")),
                  f"{folder}/fct_purchases")
