"""Approximate nearest neighbours with a forest of random-projection trees.

Trees split the vectors at hyperplanes between random pairs of them.  A query
takes leaves of all trees from one shared priority queue, the least far side
first, until what is left lies beyond a measured reach; the vectors in those
leaves are then ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

# Vectors the hyperplanes are drawn from, and queries whose neighbours set the reach.
SAMPLE = 16_384
TRIALS = 256
# Wanted vectors per leaf; and most rows and queries ranked in one group.
LEAF_ROWS = 1_024
GROUP_ROWS = 4_096


class Forest(NamedTuple):
    """Full binary trees: a plane and its limit per inner node, numbered by level from 1."""

    planes: np.ndarray  # trees x nodes x dimensions
    limits: np.ndarray  # trees x nodes
    depth: int

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """How far each vector is beyond every plane: vectors x trees x nodes."""
        return np.tensordot(vectors, self.planes, (1, 2)) - self.limits

    def leaves(self, margins: np.ndarray) -> np.ndarray:
        """The leaf each vector falls in: vectors x trees."""
        node = np.ones(margins.shape[:2], np.int64)
        for _ in range(self.depth):
            node = 2 * node + (np.take_along_axis(margins, node[..., None], 2)[..., 0] > 0)
        return node - (1 << self.depth)

    def priority(self, margins: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """The least margin by which queries are on a leaf's side of the planes above it."""
        found, node = np.full(leaves.shape, np.inf), leaves + (1 << self.depth)
        while node.size and node.flat[0] > 1:
            side, node = node & 1, node >> 1
            margin = np.take_along_axis(margins, node[..., None], 2)[..., 0]
            found = np.minimum(found, np.where(side == 1, margin, -margin))
        return found

    def sure_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Like ``leaves``, but -1 where rounding could decide: vectors x trees."""
        found = [np.empty((0, len(self.planes)), np.int64)]
        for at in range(0, len(vectors), 256):
            part = vectors[at:at + 256]
            margins, slack = self.margins(part), 1e-9 * (1 + np.linalg.norm(part, axis=1))[:, None, None]
            low, high = self.leaves(margins - slack), self.leaves(margins + slack)
            found.append(np.where(low == high, low, -1))
        return np.concatenate(found)

    def search(self, margins: np.ndarray, reach: float, counts: np.ndarray, least: int) -> list[tuple[int, int]]:
        """(tree, leaf) of one query, by falling priority, down to ``reach`` and on until the
        leaves of one tree have ``least`` vectors by ``counts`` (trees x leaves)."""
        values, found, last = margins.tolist(), [], 1 << self.depth
        held = [0] * len(values)
        queue = [(-np.inf, tree, 1) for tree in range(len(values))]
        while queue and (-queue[0][0] >= reach or max(held) < least):
            far, tree, node = heappop(queue)
            if node >= last:
                found.append((tree, node - last))
                held[tree] += counts[tree, node - last]
            else:
                margin = values[tree][node]
                heappush(queue, (max(far, -margin), tree, 2 * node + 1))
                heappush(queue, (max(far, margin), tree, 2 * node))
        return found


def grow(sample: np.ndarray, rows: int, trees: int, seed: int) -> Forest:
    """Split a sample at the median between random pairs until leaves would hold LEAF_ROWS of all rows."""
    depth = max(0, min(int(np.ceil(np.log2(max(rows, 1) / LEAF_ROWS))), int(np.log2(max(len(sample), 16) / 16))))
    rng = np.random.default_rng(seed)
    planes = np.zeros((trees, 1 << depth, sample.shape[1]))
    limits = np.zeros((trees, 1 << depth))
    for tree in range(trees):
        held = {1: np.arange(len(sample))}
        for node in range(1, 1 << depth):
            own = held.pop(node)
            pair = sample[rng.choice(own, 2)] if len(own) else rng.normal(size=(2, sample.shape[1]))
            plane = pair[0] - pair[1]
            if not plane.any():  # the same vector twice
                plane = rng.normal(size=sample.shape[1])
            planes[tree, node] = plane / np.linalg.norm(plane)
            side = sample[own] @ planes[tree, node]
            limits[tree, node] = np.median(side) if len(own) else 0.0
            above = side > limits[tree, node]
            held[2 * node], held[2 * node + 1] = own[~above], own[above]
    return Forest(planes, limits, depth)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _best(queries: tuple, rows: tuple, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Per query (ids, vectors), the ids, exact scores and row numbers of its nearest
    among rows (lists of ids that share a vector, vectors)."""
    for start in range(0, len(queries[0]), 256):
        rough = queries[1][start:start + 256] @ rows[1].T
        for i, own in enumerate(queries[0][start:start + 256]):
            near = np.arange(rough.shape[1])
            if len(near) > most + 1:  # the query's own vector may be among them
                edge = np.partition(rough[i], -most - 1)[-most - 1]
                near = np.flatnonzero(rough[i] >= edge - 1e-9 * (1 + abs(edge)))
            # Summed row by row, so that equal vectors score exactly alike wherever they are.
            exact = (rows[1][near] * queries[1][start + i]).sum(axis=1)
            counts = np.array([len(rows[0][n]) for n in near])
            ids = np.concatenate([rows[0][n] for n in near]) if len(near) else np.empty(0, np.int64)
            exact, near = np.repeat(exact, counts), np.repeat(near, counts)
            order = np.lexsort((ids, -exact))
            order = order[ids[order] != own][:most]
            yield ids[order], exact[order], near[order], start + i


def nearest(vectors: DataFrame, queries: str, most: int = 20, trees: int = 3, recall: float = 0.97, seed: int = 11,
            vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``most`` rows with the largest inner product for every row that meets the SQL condition ``queries``.

    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part; rows without a key neither.  A query is
    not its own neighbour.  Returns ``query_id``, ``rank`` (from 1), ``key`` and
    ``score``, ties to the smaller key.  Every row is indexed.  The hyperplanes
    come from SAMPLE vectors.  The reach is set so that leaves within it hold
    ``recall`` of the true neighbours of TRIALS queries, found by comparing
    those with every row.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    usable = ("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
              " AND exists(vector, x -> x <> 0)")
    rows = (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
            .select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                    F.coalesce(F.expr(queries), F.lit(False)).alias("asks")).where(usable).checkpoint())
    schema = f"query_id bigint, `{key}` bigint, score double"
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], schema).selectExpr("query_id", "1 AS rank", f"`{key}`", "score")
    width, total = width["width"], width["count"]
    rows = rows.where(F.size("vector") == width)
    # Equal vectors are indexed once, with as many of their ids as an answer can hold.
    first = Window.partitionBy("vector").orderBy("id")
    held = (rows.select("id", "vector").withColumn("n", F.row_number().over(first)).where(F.col("n") <= most + 1)
            .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))

    chance = lambda n: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, n / total)
    drawn = rows.where(chance(SAMPLE)).orderBy("id").select("id", "vector").collect()
    sample = np.array([r.vector for r in drawn]).reshape(-1, width)
    grown = grow(sample, total, trees, seed)
    forest = spark.sparkContext.broadcast(grown)
    known = spark.sparkContext.broadcast((np.array([r.id for r in drawn], np.int64), sample, grown.sure_leaves(sample)))
    asking = rows.where("asks")
    some = asking.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(TRIALS).collect()
    trial = (np.array([r.id for r in some]), np.array([r.vector for r in some]).reshape(-1, width))

    def try_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact neighbours of the trial queries, and the priority of the best leaf that holds them."""
        margins = forest.value.margins(trial[1])
        for batch in batches:
            own = _matrix(batch.column("vector"), width)
            leaves = forest.value.leaves(forest.value.margins(own))
            for ids, score, near, i in _best(trial, (batch.column("ids").to_pylist(), own), most):
                at = forest.value.priority(np.repeat(margins[i:i + 1], len(near), 0), leaves[near]).max(axis=1, initial=-np.inf)
                yield pa.record_batch({"query_id": pa.array([trial[0][i]] * len(ids), pa.int64()), "id": pa.array(ids, pa.int64()),
                                       "score": pa.array(score), "at": pa.array(at)})

    held = held.checkpoint()
    top = lambda df: (df.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= most))
    true = top(held.mapInArrow(try_all, "query_id bigint, id bigint, score double, at double"))
    reach = true.agg(F.percentile("at", 1 - recall)).first()[0]
    reach = -np.inf if reach is None else reach

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.value.leaves(forest.value.margins(_matrix(batch.column("vector"), width)))
            yield batch.append_column("leaves", pa.array(leaves.tolist(), pa.list_(pa.int64())))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, leaves = known.value
        size = 1 << forest.value.depth
        counts = np.stack([np.bincount(own[own >= 0], minlength=size) for own in leaves.T])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own = _matrix(part.column("vector"), width)
                found = [forest.value.search(m, reach, counts, most + 1) for m in forest.value.margins(own)]
                # What is farther than enough sampled vectors of the same leaves is no answer.
                floor = np.full(len(own), -np.inf)
                for i, (query, scores) in enumerate(zip(part.column("id").to_numpy(), own @ vectors.T)):
                    searched = np.zeros((trees, size + 1), bool)  # the last column is for -1
                    searched[tuple(np.array(found[i]).T)] = True
                    scores = scores[searched[np.arange(trees), leaves].any(axis=1) & (ids != query)]
                    if len(scores) >= most:
                        edge = np.partition(scores, -most)[-most]
                        floor[i] = edge - 1e-9 * (1 + abs(edge))
                yield part.append_column("floor", pa.array(floor)).append_column("asked", pa.array(
                    [[{"tree": t, "leaf": n} for t, n in f] for f in found],
                    pa.list_(pa.struct([("tree", pa.int32()), ("leaf", pa.int64())]))))

    placed = (held.mapInArrow(place, "vector array<double>, ids array<bigint>, leaves array<bigint>")
              .select("vector", "ids", F.posexplode("leaves").alias("tree", "leaf")))
    answers = asking.select("id", "vector").mapInArrow(
        ask, "id bigint, vector array<double>, floor double, asked array<struct<tree: int, leaf: bigint>>").checkpoint()
    asked = answers.select("id", "vector", "floor", F.explode("asked").alias("a")).select("id", "vector", "floor", "a.tree", "a.leaf")
    # A full leaf is ranked in parts: some of its rows with some of its queries.
    parts = lambda df, name: df.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias(name))
    cuts = F.broadcast(parts(placed, "row_parts").join(parts(asked, "query_parts"), ["tree", "leaf"]).checkpoint())
    deal = lambda by, n: F.pmod(F.xxhash64(by), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    placed = placed.join(cuts, ["tree", "leaf"]).select(
        "tree", "leaf", deal(F.col("ids")[0], "row_parts").alias("r"), every("query_parts").alias("q"), "ids", "vector")
    asked = asked.join(cuts, ["tree", "leaf"]).select(
        "tree", "leaf", every("row_parts").alias("r"), deal(F.col("id"), "query_parts").alias("q"), "id", "vector", "floor")

    def rank(rows: pa.Table, asking: pa.Table) -> pa.Table:
        queries, floor, found = asking.column("id").to_numpy(), asking.column("floor").to_numpy(), []
        for ids, score, _, i in _best((queries, _matrix(asking.column("vector"), width)),
                                      (rows.column("ids").to_pylist(), _matrix(rows.column("vector"), width)), most):
            n = int((score >= floor[i]).sum())  # scores fall
            found.append((np.full(n, queries[i]), ids[:n], score[:n]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["tree", "leaf", "r", "q"]
    found = (placed.groupBy(keys).cogroup(asked.groupBy(keys))
             .applyInArrow(rank, "query_id bigint, id bigint, score double"))
    return top(found.distinct()).select("query_id", "rank", F.col("id").alias(key), "score")
