"""Basket arrays: exploding JSON baskets and counting item pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.temporal import join_skewed


ENTRY_TYPE = "struct<item_key:string,basket_position:bigint,item_count:bigint>"


def add_counts(a: Column, b: Column) -> Column:
    """Sum of two counts that ignores NULLs (NULL only when both are NULL)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def merged_basket_entries(parsed: Column) -> Column:
    """Array of ``struct(item_key, basket_position, item_count)``, one per
    distinct item key of a parsed JSON basket.

    Repeated entries of a key merge: the smallest 0-based position and the sum
    of the counts (NULL when every count is NULL).  The entries are sorted by
    (key, position) and folded once, so equal keys are adjacent and each
    basket is read a single time; the merge runs inside the row, so no shuffle
    is needed.  Keys compare exactly and NULL keys merge with each other.
    NULL, non-array and empty baskets give no entries.
    """
    raw = F.try_variant_get(parsed, "$", "array<variant>")
    entries = F.transform(raw, lambda e, i: F.struct(
        F.try_variant_get(e, "$.item_key", "string").alias("item_key"),
        i.cast("bigint").alias("basket_position"),
        F.try_variant_get(e, "$.item_count", "decimal(10,0)").cast("bigint").alias("item_count")))

    def step(acc: Column, e: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        same = (F.size(acc) > 0) & last["item_key"].eqNullSafe(e["item_key"])
        merged = F.struct(last["item_key"].alias("item_key"),
                          last["basket_position"].alias("basket_position"),
                          add_counts(last["item_count"], e["item_count"]).alias("item_count"))
        return F.when(same, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(merged))) \
            .otherwise(F.concat(acc, F.array(e)))

    return F.aggregate(F.array_sort(entries), F.array().cast(f"array<{ENTRY_TYPE}>"), step)


def basket_sets(basket_items: DataFrame, basket: str = "purchase_key", item: str = "item_key") -> DataFrame:
    """Distinct basket compositions with the number of baskets having each.

    Each basket's sorted distinct non-NULL items are gathered first (a basket
    is one purchase, so the group is bounded by basket size; ``collect_set``
    deduplicates map-side), then identical compositions -- repeated orders,
    copies, popular small baskets -- are counted once, with partial
    aggregation absorbing a very common composition before the shuffle.
    """
    per_basket = (basket_items.where(F.col(item).isNotNull()).groupBy(basket)
                  .agg(F.array_sort(F.collect_set(item)).alias("items")))
    return per_basket.groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))


def item_basket_counts(compositions: DataFrame) -> DataFrame:
    """Baskets holding each item, from :func:`basket_sets`."""
    return (compositions.select(F.explode("items").alias("item_key"), "baskets").groupBy("item_key")
            .agg(F.sum("baskets").alias("item_purchases")))


def keep_items(compositions: DataFrame, items: DataFrame) -> DataFrame:
    """Compositions without the items missing from ``items``; those left with
    fewer than two are dropped.  Compositions that become equal stay apart."""
    parts = compositions.select("items", "baskets", F.explode("items").alias("item"))
    kept = join_skewed(parts, items.select(F.col("item_key").alias("__kept")), "item", "__kept", "left_semi")
    return (kept.groupBy("items", "baskets").agg(F.array_sort(F.collect_list("item")).alias("left"))
            .where(F.size("left") > 1).select(F.col("left").alias("items"), "baskets"))


def pair_counts(compositions: DataFrame) -> DataFrame:
    """Baskets per unordered pair of distinct items (``item_a < item_b``),
    from :func:`basket_sets`.

    Pairs are generated once per distinct composition (so at most
    k·(k-1)/2 for a composition of k items) and weighted by its basket count;
    partial aggregation combines frequent pairs map-side.
    """
    pairs = compositions.select(F.explode(F.flatten(F.transform(
        "items", lambda a, i: F.transform(
            F.slice("items", i + 2, F.greatest(F.size("items") - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("item_a_key"), b.alias("item_b_key")))))).alias("p"), "baskets")
    return (pairs.groupBy(F.col("p.item_a_key").alias("item_a_key"), F.col("p.item_b_key").alias("item_b_key"))
            .agg(F.sum("baskets").alias("pair_purchases")))
