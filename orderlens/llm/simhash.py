"""SimHash fingerprints of word shingles, and groups of texts whose fingerprints are close.

Two 64-bit fingerprints that differ in at most d bits share at least 8 - d of
their 8 byte positions.  An inverted index therefore lists fingerprints by the
bytes at 8 - d positions together, once for every choice of positions: a list
holds at most 256**d different fingerprints, however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.graph import components, local_components
from orderlens.llm.ragged import slices
from orderlens.session import checkpoint_dir

SEED = 42
POSITIONS = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """The bits set in over half the hashes of the text's shingles, as a signed number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Fewer words than a shingle form one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(first[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in spans), ">u8", n)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-n // 65536)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``print`` (a long) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.record_batch({"key": batch.column("key"), "print": pa.array(prints, pa.int64())})

    return docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text").mapInArrow(compute, "key bigint, print bigint")


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between different fingerprints, enough to connect all that differ
    in at most ``distance`` bits.  ``prints`` holds each fingerprint once."""
    masks = [sum(255 << 8 * p for p in range(POSITIONS) if p not in free)
             for free in combinations(range(POSITIONS), distance)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select("print", F.posexplode(F.array(*map(F.lit, masks))).alias("list", "mask"))
    postings = postings.select(F.col("list").cast("tinyint").alias("list"),
                               F.col("print").bitwiseAND(F.col("mask")).alias("bytes"), "print")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("list", "bytes", "print")])
            rest = rows if rest is None else np.concatenate((rest, rows), axis=1)
            if rest.shape[1]:  # the last list may go on in the next batch
                last = np.flatnonzero((rest[:2] != rest[:2, -1:]).any(axis=0)).max(initial=-1) + 1
                yield _link_lists(rest[:, :last], distance)
                rest = rest[:, last:]
        if rest is not None:
            yield _link_lists(rest, distance)

    return (postings.repartition("list", "bytes").sortWithinPartitions("list", "bytes")
            .mapInArrow(verify, "a bigint, b bigint"))


def _link_lists(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    """Compare the fingerprints of each list: tally the positions where two hold
    the same byte, keep pairs with enough of them and check those bit by bit."""
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    group = np.cumsum(new)
    prints = rows[2].view(np.uint64) if rows.shape[1] else np.empty(0, np.uint64)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    at, step = np.arange(len(prints)), 1
    while len(at := at[at + step < len(prints)]) and len(at := at[group[at] == group[at + step]]):
        differ = prints[at] ^ prints[at + step]
        same = (differ.view(np.uint8).reshape(-1, POSITIONS) == 0).sum(axis=1)
        near = at[(same >= POSITIONS - distance) & (np.bitwise_count(differ) <= distance)]
        left.append(near)
        right.append(near + step)
        step += 1
    root = local_components(len(prints), np.concatenate(left), np.concatenate(right))
    linked = root != np.arange(len(root))
    return pa.record_batch({"a": pa.array(rows[2][linked]), "b": pa.array(rows[2][root[linked]])})


def near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2,
                text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group rows whose fingerprints differ in at most ``distance`` bits, directly or by steps.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest key of the group.  Null and blank texts have fingerprint zero and
    link like any other; a row alone is its own group; a null key never names a
    group.  Equal fingerprints are compared once, so copies cost one row each.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, text, key).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("key").alias("least"))
    found = components(close_links(distinct, distance))
    rooted = (distinct.join(found, distinct["print"] == found["node"], "left")
              .select("print", "least", F.coalesce("root", "print").alias("root")).checkpoint())
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    names = rooted.join(names, "root").select(F.col("print").alias("named"), "component_id").checkpoint()
    return (prints.join(names, prints["print"] == names["named"])
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2,
                     text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of its group; rows without a key stay."""
    groups = near_copies(docs, shingle, distance, text, key)
    copies = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("copy_key"))
    return docs.join(copies, docs[key] == copies["copy_key"], "left_anti")
