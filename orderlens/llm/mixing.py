"""Mixing sources to target weights by minimum-cost flow.

Rows are totalled by membership pattern (the set of sources a row belongs to).
A flow sends each pattern's words to the sources' quotas; using the same words
again costs more each time, so repeats happen only where a quota needs them.
Documents are then selected in seeded order to meet each pattern's flow.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# A row above this part of its pattern is placed singly; a pattern has fewer of them than this.
LARGE_PARTS = 64
# Seeded order is totalled by bucket first, so that only one bucket's rows are ordered singly.
BUCKETS = 1 << 16


def capped_shares(sizes: dict, weights: dict, most: float) -> dict:
    """Share the total size by weight, none above ``most`` times its own size;
    what exceeds that is shared again among the others."""
    open_, target, left = {s for s in sizes if weights[s] > 0}, dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return target | {s: unit * weights[s] for s in open_}
        for s in full:
            target[s] = float(most * sizes[s])
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def cheapest_flow(patterns: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple, int]:
    """Words to take of each pattern, repeats counted, so that the quotas are
    met as far as they can be with the fewest repeats.

    The network has a node per pattern and per source; a pattern has one arc
    per repetition, each holding all its words and costing more than the last.
    """
    arcs: list[list] = []  # to, capacity left, cost
    out: dict = {}

    def arc(a, b, room, cost):
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([y, r, c])

    for p, size in patterns.items():
        for time in range(repeats):
            arc("from", ("pattern", p), size, time)
        for s in p:
            arc(("pattern", p), ("source", s), size * repeats, 0)
    for s, quota in quotas.items():
        arc(("source", s), "to", round(quota), 0)
    while True:
        cost, by, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            a = queue.popleft()
            for i in out.get(a, ()):
                b, room, c = arcs[i]
                if room > 0 and cost[a] + c < cost.get(b, float("inf")):
                    cost[b], by[b] = cost[a] + c, (a, i)
                    queue.append(b)
        if "to" not in by:
            break
        path, at = [], "to"
        while at != "from":
            at, i = by[at]
            path.append(i)
        push = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= push
            arcs[i ^ 1][1] += push
    # The way back of an arc holds what flows along it.
    return {p: sum(arcs[i][1] for i in out[("pattern", p)] if arcs[i][0] == "from") for p in patterns}


def choose(sizes: list[int], low: float, high: float, want: float) -> list[int]:
    """Indexes of rows whose sizes sum to nearly ``want``, between ``low`` and
    ``high`` if any choice does."""
    unit = max(1, sum(sizes) // 4096)
    steps = [round(s / unit) for s in sizes]
    reach = [1]  # bit n: the rows so far can sum to n units
    for s in steps:
        reach.append(reach[-1] | reach[-1] << s)
    sums = [n for n in range(reach[-1].bit_length()) if reach[-1] >> n & 1]
    best = min(sums, key=lambda n: (max(low - n * unit, n * unit - high, 0), abs(n * unit - want), n))
    chosen = []
    for i in reversed(range(len(steps))):
        if not reach[i] >> best & 1:
            chosen.append(i)
            best -= steps[i]
    return chosen


def mix(docs: DataFrame, sources: str, weights, repeats: int = 3, seed: int = 17,
        text: str = "text", key: str = "doc_id") -> DataFrame:
    """Decide how often each row is taken.

    ``sources`` is an SQL expression for the array of sources a row belongs to;
    ``weights`` maps the list of sources (by code point, null last) to theirs.
    Size is the number of words; a null text has none.  The targets share the
    whole size by weight, none above ``repeats`` times its source's size.

    Returns ``key``, ``sources``, ``size``, ``source_size`` and ``target`` (of
    the row's sources together) and ``copies`` (0 to ``repeats``).  The same
    rows and seed give the same copies; repeated keys are decided alike within
    the selection order.  Only totals per pattern and fewer than LARGE_PARTS
    rows of each reach the driver, so its work grows with the patterns alone.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = docs.selectExpr(
        f"`{key}` AS key", f"to_json(array_sort(array_distinct({sources}))) AS pattern",
        f"CAST(coalesce(regexp_count(`{text}`, r'{WORD}'), 0) AS bigint) AS size").checkpoint()
    totals = {r.pattern: r.size for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    members = {p: tuple(json.loads(p)) for p in totals}
    names = sorted({s for m in members.values() for s in m}, key=lambda s: (s is None, s or ""))
    size_of = {s: sum(n for p, n in totals.items() if s in members[p]) for s in names}
    targets = capped_shares(size_of, dict(zip(names, weights(names))), repeats)
    flow = cheapest_flow({members[p]: n for p, n in totals.items()}, targets, repeats)

    large: dict[str, list] = {}
    limits = spark.createDataFrame([(p, n) for p, n in totals.items()], "of string, total bigint")
    is_large = F.col("key").isNotNull() & (F.col("size") * LARGE_PARTS > F.col("total"))
    for r in sized.join(limits, sized["pattern"] == limits["of"]).where(is_large).collect():
        large.setdefault(r.pattern, []).append((r.key, r.size))
    rows, picked = [], []
    for p, total in totals.items():
        whole, rest = divmod(flow[members[p]], total) if total else (0, 0)
        own = sorted(large.get(p, []))
        small = total - sum(n for _, n in own)
        taken = choose([n for _, n in own], rest - small, rest, rest * (1 - small / total)) if own and rest else []
        picked += [(p, own[i][0]) for i in taken]
        rows.append((p, total, whole, rest - sum(own[i][1] for i in taken),
                     sum(size_of[s] for s in members[p]), sum(targets[s] for s in members[p])))
    plan = spark.createDataFrame(rows, "of string, total bigint, whole bigint, rest bigint, source_size bigint, target double")
    extra = spark.createDataFrame(picked, f"from_pattern string, chosen {docs.schema[key].dataType.simpleString()}").distinct()

    order = F.xxhash64(F.lit(seed), "key")
    planned = (sized.join(F.broadcast(plan), sized["pattern"] == plan["of"])
               .withColumn("large", is_large).withColumn("order", order)
               .withColumn("bucket", F.pmod("order", F.lit(BUCKETS))))
    upto = Window.partitionBy("pattern").orderBy("bucket")
    buckets = (planned.where(~F.col("large")).groupBy("pattern", "bucket")
               .agg(F.sum("size").alias("held"), F.first("rest").alias("rest"))
               .withColumn("ahead", F.sum("held").over(upto) - F.col("held")))
    edge = (buckets.where("ahead <= rest AND ahead + held > rest")
            .select(F.col("pattern").alias("edge_of"), F.col("bucket").alias("edge"), "ahead"))
    # One bucket of each pattern is ordered row by row; the rows before it are taken, those after it not.
    planned = planned.join(F.broadcast(edge), planned["pattern"] == edge["edge_of"], "left")
    inside = Window.partitionBy("pattern", "bucket").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    at_edge = ~F.col("large") & F.col("edge").eqNullSafe(F.col("bucket"))
    near = planned.where(at_edge).withColumn(
        "once", F.sum("size").over(inside) + F.col("ahead") - F.col("size") / 2 <= F.col("rest"))
    far = planned.where(~at_edge).join(
        F.broadcast(extra), (F.col("pattern") == F.col("from_pattern")) & (F.col("key") == F.col("chosen")), "left")
    far = far.withColumn("once", F.when(F.col("large"), F.col("chosen").isNotNull()).otherwise(
        (F.col("rest") > 0) & (F.col("edge").isNull() | (F.col("bucket") < F.col("edge")))))
    columns = [F.col("key").alias(key), F.from_json("pattern", "array<string>").alias("sources"), "size",
               "source_size", "target", (F.col("whole") + F.col("once").cast("bigint")).alias("copies")]
    return near.select(columns).unionByName(far.select(columns))


def take_mix(docs: DataFrame, sources: str, weights, repeats: int = 3, seed: int = 17,
             text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; rows without a key are left out."""
    copies = (mix(docs, sources, weights, repeats, seed, text, key).groupBy(F.col(key).alias("taken_key"))
              .agg(F.max("copies").cast("int").alias("copies")).where("copies > 0"))
    repeated = F.explode(F.array_repeat(F.struct(*[docs[c] for c in docs.columns]), copies["copies"]))
    return docs.join(copies, docs[key] == copies["taken_key"]).select(repeated.alias("row")).select("row.*")
