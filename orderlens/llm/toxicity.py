"""Toxicity scores from a sparse linear model over hashed n-grams and skip-grams.

The model is a logistic regression trained by FTRL-proximal: every coordinate
has its own learning rate, and an L1 penalty leaves weights only on features
that keep telling the classes apart.  What remains fits in a small broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.ragged import Ragged, offsets, slices, split_words

# How far apart the two words of a pair stand: neighbours, then one or two words skipped.
PAIR_GAPS = (1, 2, 3)
MIX = np.uint64(0x9E3779B97F4A7C15)
# Text bytes scored at once; a few dozen bytes of features come from each.
SCORED_BYTES = 2 << 20
# Every this many hash values share a cell of the table that rules most features out.
FILTER_BITS = 20


class Model(NamedTuple):
    bias: float
    features: np.ndarray  # hashes, ascending
    weights: np.ndarray


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """A hash per distinct word without case and punctuation, and each text's words."""
    words, rows = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")
    hashes = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False)
    kept = (pc.binary_length(plain).to_numpy(zero_copy_only=False) > 0)[rows.values]
    return hashes, Ragged(rows.values[kept], offsets(kept)[rows.starts])


def pair_hashes(hashes: np.ndarray, rows: Ragged, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word pairs ``gap`` apart, and the text each pair is in."""
    owner = np.repeat(np.arange(len(rows.starts) - 1, dtype=np.int32), np.diff(rows.starts))
    inside = owner[:-gap] == owner[gap:]
    word = hashes[rows.values]
    pairs = (word[:-gap] * np.uint64(2 * gap + 1) ^ (word[gap:] >> np.uint64(gap))) * MIX
    return pairs[inside], owner[gap:][inside]


def text_features(texts: pa.Array) -> pa.Array:
    """The different features of every text, as lists of hashes."""
    hashes, rows = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(rows.starts))
    found = [(hashes[rows.values], owner)] + [pair_hashes(hashes, rows, g) for g in PAIR_GAPS]
    value, owner = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    starts = offsets(np.bincount(owner[new], minlength=len(texts)))
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(value[new].view(np.int64)))


def ftrl(rows: Ragged, labels: np.ndarray, size: int, alpha: float, beta: float,
         l1: float, l2: float, epochs: int) -> np.ndarray:
    """Weights of features 0..size-1 and, last, the bias, which has no penalty."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, l1)
    penalty[-1] = 0.0

    def weight(i):
        over = np.abs(z[i]) - penalty[i]
        return np.where(over > 0, -np.sign(z[i]) * over / ((beta + np.sqrt(n[i])) / alpha + l2), 0.0)

    # Both classes weigh the same, however rare one is.
    balance = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) if len(labels) else labels
    parts = [np.append(rows.values[a:b], size) for a, b in zip(rows.starts[:-1], rows.starts[1:])]
    for _ in range(epochs):
        for i, label, share in zip(parts, labels, balance):
            w = weight(i)
            slope = share * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label)
            z[i] += slope - (np.sqrt(n[i] + slope * slope) - np.sqrt(n[i])) / alpha * w
            n[i] += slope * slope
    return weight(np.arange(size + 1))


def fit(features: Ragged, labels: np.ndarray, least_texts: int = 3, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 20.0, l2: float = 1.0, epochs: int = 5) -> Model:
    """Fit on rows of feature hashes; a feature in under ``least_texts`` rows is left out."""
    # Most features are in one text only, so no array but the sorted one is as long as all of them.
    ordered = np.sort(features.values)
    last = len(ordered) - least_texts + 1
    known = np.unique(ordered[:max(last, 0)][ordered[least_texts - 1:] == ordered[:max(last, 0)]])
    del ordered
    found, lengths = [np.empty(0, np.int32)], np.zeros(len(features.starts) - 1, np.int64)
    for i, (a, b) in enumerate(zip(features.starts[:-1], features.starts[1:])):
        own = features.values[a:b]
        at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
        found.append(at[known[at] == own].astype(np.int32) if len(known) else found[0])
        lengths[i] = len(found[-1])
    rows = Ragged(np.concatenate(found), offsets(lengths))
    weights = ftrl(rows, labels, len(known), alpha, beta, l1, l2, epochs)
    used = weights[:-1] != 0
    return Model(float(weights[-1]), known[used], weights[:-1][used])


def train(examples: DataFrame, text: str = "text", label: str = "label") -> Model:
    """Train on all rows given; a null label or text takes no part, and equal
    texts count once, as labelled by the greatest label.  The caller bounds the number of rows, since one task
    sees the features of all of them.  Without rows every score is 0.5."""
    spark = examples.sparkSession

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", limit=4 << 20):
            yield pa.record_batch({"label": batch.column("label"), "features": text_features(batch.column("text"))})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, lengths, labels = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0)]
        for batch in batches:
            lists = batch.column("features")
            values.append(lists.flatten().to_numpy().view(np.uint64))
            lengths.append(pc.list_value_length(lists).to_numpy())
            labels.append(batch.column("label").to_numpy())
        joined = np.concatenate(values)
        some = len(labels) > 1
        del values
        model = fit(Ragged(joined, offsets(np.concatenate(lengths))), np.concatenate(labels)) if some else Model(0.0, np.empty(0, np.uint64), np.empty(0))
        yield pa.record_batch({"feature": pa.array([None, *model.features.view(np.int64).tolist()], pa.int64()),
                               "weight": pa.array([model.bias, *model.weights])})

    rows = (examples.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
            .where("text IS NOT NULL AND label IS NOT NULL").groupBy("text").agg(F.max("label").alias("label")).select("label", "text")
            .mapInArrow(extract, "label double, features array<bigint>"))
    found = (rows.repartition(1).sortWithinPartitions(F.xxhash64("features"), "label")
             .mapInArrow(learn, "feature bigint, weight double").collect())
    bias = next((r.weight for r in found if r.feature is None), 0.0)
    known = np.array([r.feature for r in found if r.feature is not None], np.int64).view(np.uint64)
    order = np.argsort(known)
    return Model(bias, known[order], np.array([r.weight for r in found if r.feature is not None])[order])


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; a text without words has the model's base rate."""
    hashes, rows = word_hashes(texts)
    low = np.uint64((1 << FILTER_BITS) - 1)
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[model.features & low] = True
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(rows.starts))
    present = maybe[hashes & low][rows.values]
    found = [(hashes[rows.values[present]], owner[present])]
    for gap in PAIR_GAPS:
        value, of = pair_hashes(hashes, rows, gap)
        present = maybe[value & low]
        found.append((value[present], of[present]))
    value, owner = (np.concatenate(x) for x in zip(*found))
    at = np.minimum(np.searchsorted(model.features, value), max(len(model.features) - 1, 0))
    known = model.features[at] == value if len(model.features) else np.zeros(len(at), bool)
    once = np.unique(np.stack((owner[known], at[known])), axis=1)
    total = model.bias + np.bincount(once[0], weights=model.weights[once[1]], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SCORED_BYTES):
            yield pa.record_batch({"key": batch.column("key"),
                                   "score": pa.array(score_texts(shared.value, batch.column("text")))})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
            .mapInArrow(compute, f"key {kind}, score double").withColumnRenamed("key", key))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below the threshold, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SCORED_BYTES):
            yield batch.filter(pa.array(score_texts(shared.value, batch.column(text)) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` labelled texts, or all if there are fewer, chosen by a hash of the key."""
    labels = labels.select(F.col(key).alias("label_key"), F.col(label).alias("label")).where("label IS NOT NULL")
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit("sample"), "label_key"), F.lit(1 << 30)) < share * (1 << 30))
    return docs.join(F.broadcast(chosen), docs[key] == chosen["label_key"]).select(docs["text"], chosen["label"])
