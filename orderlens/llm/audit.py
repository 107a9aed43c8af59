"""How text filters overlap: what each removes at every place in every order.

Five filters judge a text; the last one rejects copies of a text with a smaller
id.  Documents arrive as a stream.  Keyed state holds the smallest id seen per
text, so a smaller id that comes later takes back what was counted for the
earlier holder.  Counts per combination of failed filters are all that is kept
of the documents, and every order's figures follow from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlens.llm.ragged import slices, split_words

from orderlens.streaming.changelog import ChangeLog

# One letter and one bit per filter, in this order.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
# Bits above the filters': labelled good, labelled toxic.
GOOD, TOXIC = 32, 64


def failed_filters(texts: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each text fails: under 100 words (A),
    under 80 different words in 100 (B), over 10 characters of A-Z in 100 (C),
    or any of ``#$%&*|`` (D)."""
    words, rows = split_words(texts)
    n_words = np.diff(rows.starts)
    owner = np.repeat(np.arange(len(texts)), n_words)
    used = np.sort(owner * len(words) + rows.values)  # a number per text and word
    different = used[np.diff(used, prepend=-1) != 0] // max(1, len(words))
    capitals = pc.count_substring_regex(texts, "[A-Z]").to_numpy().astype(np.int64)
    fails = (n_words < 100, 100 * np.bincount(different, minlength=len(texts)) < 80 * n_words,
             100 * capitals > 10 * pc.utf8_length(texts).to_numpy(),
             pc.match_substring_regex(texts, "[#$%&*|]").to_numpy(zero_copy_only=False))
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = batch.column("text")
        digests = [blake2b(t, digest_size=16).digest() for t in texts.cast(pa.binary()).to_pylist()]
        yield (batch.select(["doc", "part"]).append_column("fails", pa.array(failed_filters(texts), pa.int32()))
               .append_column("digest", pa.array(digests, pa.binary())))


def open_rows(rows: pd.DataFrame) -> pd.Series:
    """Whether a row has the smallest id of its text among the rows given."""
    return rows["doc"] == rows.groupby("digest")["doc"].transform("min")


def tally(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    return rows.groupby(by, as_index=False)["n"].sum()


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies within a batch before the shuffle, so that a text on many rows becomes a few.

    Rows with their text's smallest id stay open.  The others are settled: no
    row that is still to come changes what they fail.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        known = batch.column("doc").is_valid().to_numpy(zero_copy_only=False)
        rows = batch.set_column(batch.schema.get_field_index("doc"), "doc", pc.fill_null(batch.column("doc"), 0)).to_pandas()
        rows["settled"], rows["n"] = True, 1
        rows.loc[known, "settled"] = ~open_rows(rows[known])
        rows.loc[known & rows["settled"], "cell"] |= COPY
        rows.loc[rows["settled"], "doc"] = 0
        rows.loc[rows["settled"], "digest"] = rows["digest"].iloc[0]  # they travel with any text of the batch
        merged = tally(rows, ["digest", "settled", "doc", "part", "cell"])
        yield pa.RecordBatch.from_pandas(merged, preserve_index=False)


def absorb(held: pd.DataFrame, new: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Add rows to the open ones held; returns those open now, and the changes of the counts."""
    rows = pd.concat([held.assign(held=True), new[~new["settled"]].assign(held=False)], ignore_index=True)
    still = open_rows(rows)
    late = rows[~still]
    changes = pd.concat([new[new["settled"]], rows[still & ~rows["held"]], late.assign(cell=late["cell"] | COPY),
                         late[late["held"]].assign(n=-late["n"])])  # an earlier holder turns out to be a copy
    return tally(rows[still], ["digest", "doc", "part", "cell"]), tally(changes, ["part", "cell"])


def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counts per part and cell that new rows of a bucket of texts cause."""
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else pd.DataFrame(
        {"digest": [], "doc": np.empty(0, np.int64), "part": [], "cell": np.empty(0, np.int32), "n": np.empty(0, np.int64)})
    for frame in frames:
        held, changes = absorb(held, frame.drop(columns="bucket"))
        yield changes
    table = pa.Table.from_pandas(held, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))


def count_cells(stream: DataFrame, labels: DataFrame, folder: str, buckets: int, text: str = "text",
                key: str = "doc_id", part: str = "lang") -> DataFrame:
    """Read all there is of a stream of documents; returns how many have each ``cell`` per ``part``.

    A cell adds the bits of the failed filters and of the labels ``quality`` = 1
    and ``toxic`` = 1.  Null texts are empty, and a null part is the empty
    string.  Rows that share a key do not make each other copies, and a row
    without a key neither is a copy nor makes one.  ``folder`` holds progress,
    state and counts: a later call with it goes on where this one stopped.
    The state of all texts is dealt to ``buckets``, each read and written once
    per micro-batch that has texts for it; a few thousand texts suit a bucket.
    """
    spark = stream.sparkSession
    marks = (labels.groupBy(labels["doc_id"].alias("marked"))
             .agg(F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0) + F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("marks")))
    texts = stream.select(stream[key].cast("bigint").alias("doc"), F.coalesce(stream[part], F.lit("")).alias("part"),
                          F.coalesce(stream[text], F.lit("")).alias("text"))
    judged = texts.mapInArrow(judge, "doc bigint, part string, fails int, digest binary")
    cells = (judged.join(marks, judged["doc"] == marks["marked"], "left")
             .select("digest", "doc", "part", (F.col("fails") + F.coalesce("marks", F.lit(0))).alias("cell"))
             .mapInArrow(combine, "digest binary, settled boolean, doc bigint, part string, cell int, n bigint"))
    changes = (cells.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))).groupBy("bucket")
               .applyInPandasWithState(update, "part string, cell int, n bigint", "held binary", "update",
                                       GroupStateTimeout.NoTimeout))
    log = ChangeLog(spark, f"{folder}/log")

    def keep(batch: DataFrame, number: int) -> None:
        log.write({"changes": batch.groupBy("part", "cell").agg(F.sum("n").alias("n"))}, number)

    (changes.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return (log.read("changes", "part string, cell int, n bigint").groupBy("part", "cell")
            .agg(F.sum("n").alias("n")).where("n <> 0"))


def interactions(cells: DataFrame) -> DataFrame:
    """Figures of every filter at every step of every order, from the counts per part and cell."""
    orders = ",".join(map("".join, permutations(FILTERS)))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("cell", "n")).alias("cells"))  # 128 cells at most
    steps = (parts.select("part", "cells", F.explode(F.split(F.lit(orders), ",")).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")))
    bits = lambda letters: f"aggregate(sequence(1, length({letters})), 0, (b, i) -> b | shiftleft(1, ascii(substring({letters}, i, 1)) - {ord('A')}))"
    steps = (steps.withColumn("earlier", F.expr("substring(filter_order, 1, step - 1)"))
             .withColumn("own", F.expr("shiftleft(1, ascii(substring(filter_order, step, 1)) - 65)"))
             .withColumn("before", F.when(F.col("step") == 1, 0).otherwise(F.expr(bits("earlier")))))
    count = lambda condition, n="c.n": F.expr(f"aggregate(cells, 0L, (s, c) -> s + IF({condition}, {n}, 0L))")
    removed = "c.cell & before = 0 AND c.cell & own <> 0"
    orders_first = f"c.n * (120 div bit_count(c.cell & {2 ** len(FILTERS) - 1}))"
    return steps.select(
        "part", "filter_order", "step", count("c.cell & (before | own) = 0").alias("kept"), count(removed).alias("removed"),
        count("c.cell & before <> 0 AND c.cell & own <> 0").alias("redundant"),
        count(f"c.cell & {2 ** len(FILTERS) - 1} = own").alias("unique_fails"),
        count(f"{removed} AND c.cell & {GOOD} <> 0").alias("good_lost"),
        count(f"{removed} AND c.cell & {TOXIC} <> 0").alias("toxic_lost"),
        # Of all orders, a failed filter comes first among those a text fails in one out of their number.
        count("c.cell & own <> 0", orders_first).alias("shapley"))
