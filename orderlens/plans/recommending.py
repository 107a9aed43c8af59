"""Items that customers may want next, learned from what similar customers buy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import Params
from orderlens.operators.temporal import join_skewed
from orderlens.plans.intermediate import in_period, purchase_items
from orderlens.session import checkpoint_dir

# Customers, and items, that are compared in one task.
BLOCK = 20_000


def known_pairs(stg_purchases: DataFrame, params: Params = Params()) -> DataFrame:
    """Every customer with each item they bought in the period up to the return cutoff."""
    known = in_period(stg_purchases, "time_order_received_utc", params).where(
        F.to_date("time_order_received_utc") <= F.lit(params.return_cutoff))
    return purchase_items(known).select("customer_key", "item_key").dropna().distinct()


def _totals(names: list[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in names]


def _independent(items: DataFrame, names: list[str]) -> DataFrame:
    """Turn the columns into orthonormal ones that span the same space.

    Only their products with each other reach the driver, one number per pair
    of columns.  Columns that depend on others become zero.
    """
    products = items.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in names for b in names]).first()
    values, vectors = np.linalg.eigh(np.array(products, float).reshape(len(names), -1))
    kept = values > 1e-9 * max(values.max(), 1e-9)
    mix = vectors * np.where(kept, 1 / np.sqrt(np.where(kept, values, 1)), 0)
    return items.select("item_key", *[
        sum(F.col(a) * F.lit(float(m)) for a, m in zip(names, column)).alias(b) for b, column in zip(names, mix.T)])


def customer_tastes(pairs: DataFrame, items: DataFrame, names: list[str]) -> DataFrame:
    """Each customer's sum over the items they bought, and those items in ``bought``."""
    lines = join_skewed(pairs, items.withColumnRenamed("item_key", "__v_key"), "item_key", "__v_key")
    return lines.groupBy("customer_key").agg(*_totals(names), F.collect_list("item_key").alias("bought"))


def item_traits(pairs: DataFrame, traits: int = 4, passes: int = 2) -> DataFrame:
    """A few numbers per item that are alike for items with the same buyers.

    They are the leading singular vectors of the table of customers and items,
    found by passing sums from items to their buyers and back.  Each pass reads
    the pairs once and shuffles one row per customer and item.
    """
    names = [f"trait_{i}" for i in range(traits)]
    sign = lambda i: F.when(F.getbit(F.xxhash64("customer_key"), F.lit(i)) == 1, 1.0).otherwise(-1.0)
    items = pairs.groupBy("item_key").agg(*[F.sum(sign(i)).alias(c) for i, c in enumerate(names)])
    for _ in range(passes):
        buyers = customer_tastes(pairs, _independent(items, names), names)
        items = buyers.select(F.explode("bought").alias("item_key"), *names).groupBy("item_key").agg(*_totals(names)).checkpoint()
    return _independent(items, names)


def item_recommendations(pairs: DataFrame, most: int = 10, traits: int = 4) -> DataFrame:
    """The ``most`` items that suit each customer best among those they have not bought.

    ``traits`` should be about the number of tastes that set customers apart;
    more of them follow chance purchases.

    Every customer is compared with every item, a block of customers and a
    block of items at a time, so that all remaining items are suggested where
    fewer than ``most`` are left.  Equal scores go by item key.
    """
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.checkpoint()
    items = item_traits(pairs, traits).checkpoint()
    names = items.columns[1:]
    customers = customer_tastes(pairs, items, names).checkpoint()
    parts, blocks = (max(1, -(-df.count() // BLOCK)) for df in (customers, items))
    number = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = (customers.select("*", number("customer_key", parts).alias("part"), each(blocks).alias("block"))
            .withColumn("bought", F.filter("bought", lambda item: number(item, blocks) == F.col("block"))))
    right = items.select("*", number("item_key", blocks).alias("block"), each(parts).alias("part"))

    def best(customers: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item_key")
        keys, traits = items["item_key"].combine_chunks(), np.column_stack([items[c].to_numpy() for c in names])
        rows, columns, scores = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)]
        step = max(1, 4_000_000 // max(1, len(keys)))
        for start in range(0, len(customers) if len(keys) else 0, step):
            some = customers.slice(start, step)
            # Rounded, so that the order of summing does not decide between equal items.
            score = np.round(np.column_stack([some[c].to_numpy() for c in names]) @ traits.T, 9)
            bought = some["bought"].combine_chunks()
            score[pc.list_parent_indices(bought), pc.index_in(pc.list_flatten(bought), keys)] = -np.inf
            last = max(0, len(keys) - most)
            row, column = np.nonzero((score >= np.partition(score, last, axis=1)[:, last, None]) & (score > -np.inf))
            order = np.lexsort((column, -score[row, column], row))
            row, column = row[order], column[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < most
            rows.append(row[first] + start), columns.append(column[first]), scores.append(score[row[first], column[first]])
        return pa.table({"customer_key": customers["customer_key"].take(pa.array(np.concatenate(rows))),
                         "item_key": keys.take(pa.array(np.concatenate(columns))), "score": np.concatenate(scores)})

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        best, "customer_key string, item_key string, score double")
    rank = F.row_number().over(Window.partitionBy("customer_key").orderBy(F.desc("score"), "item_key"))
    return (found.withColumn("suggestion_rank", rank).where(F.col("suggestion_rank") <= most)
            .select("customer_key", "suggestion_rank", "item_key", "score"))
