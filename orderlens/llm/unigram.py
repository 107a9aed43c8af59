"""Token counts under a unigram vocabulary, without encoding every text.

The different words of a batch form a trie.  The best score of a prefix is
found once, at its trie node, from the scores of shorter prefixes; the nodes of
one depth are handled together.  A word's count is stored where it ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.ragged import Ragged, offsets, slices, split_words

WORD_START = "▁"
POINT_BITS = 21  # a Unicode code point


class Pieces(NamedTuple):
    """The vocabulary as a trie: steps from (state, code point), and each state's score."""

    steps: np.ndarray
    to: np.ndarray
    scores: np.ndarray  # minus infinity where no piece ends
    unknown: float

    @classmethod
    def of(cls, scores: dict[str, float]) -> Pieces:
        steps: dict[int, int] = {}
        ends = {}
        for piece, score in scores.items():
            state = 0
            for c in piece:
                state = steps.setdefault(state << POINT_BITS | ord(c), len(steps) + 1)
            ends[state] = score
        keys = np.array(sorted(steps), np.int64)
        value = np.full(len(steps) + 1, -np.inf)
        value[list(ends)] = list(ends.values())
        return cls(keys, np.array([steps[k] for k in keys.tolist()], np.int64), value, min(scores.values()) - 10.0)

    def follow(self, states: np.ndarray, points: np.ndarray) -> np.ndarray:
        """The next states; -1 where no piece goes on."""
        key = states << POINT_BITS | points
        at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
        return np.where(self.steps[at] == key, self.to[at], -1)


def learn_pieces(docs: DataFrame, path: str, text: str = "text") -> dict[str, float]:
    """Pieces of a SentencePiece file with log probabilities learned from all texts.

    The file gives the pieces and the order in which they merge, but no
    probabilities.  A piece's probability is its share of the pieces into which
    those merges cut the texts, each piece counted once more than it was found,
    so that rare ones stay possible.  Without any text all are equally likely.
    The driver receives one count per piece of the file.
    """
    model = SentencePieceProcessor(model_file=path)
    shared = docs.sparkSession.sparkContext.broadcast(model.serialized_model_proto())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = SentencePieceProcessor(model_proto=shared.value)
        found = np.zeros(merges.get_piece_size(), np.int64)
        for batch in slices(batches, "text"):
            words, rows = split_words(batch.column("text"))
            cut = merges.encode(words.to_pylist(), num_threads=1)
            often = np.bincount(rows.values, minlength=len(cut))
            np.add.at(found, np.fromiter(chain.from_iterable(cut), np.int64), np.repeat(often, [len(c) for c in cut]))
        used = np.flatnonzero(found)
        yield pa.record_batch({"piece": pa.array(used), "n": pa.array(found[used])})

    counts = docs.selectExpr(f"`{text}` AS text").mapInArrow(count, "piece bigint, n bigint")
    found = dict(counts.groupBy("piece").agg(F.sum("n")).collect())
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(found.get(i, 0) + 1 for i in plain)
    return {model.id_to_piece(i): math.log((found.get(i, 0) + 1) / total) for i in plain}


def count_words(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """Tokens in the likeliest segmentation of each word; ties take the fewest.
    A character outside the vocabulary counts as its UTF-8 bytes."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False) + 1
    text = "".join(WORD_START + w for w in words.to_pylist())
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = offsets(lengths)
    counts = np.zeros(len(words), np.int64)
    rows, node = np.arange(len(words)), np.zeros(len(words), np.int64)
    best, tokens = np.zeros(1), np.zeros(1, np.int64)
    # Pieces under way at each node of the last depth: their state, and score and count where they began.
    open_ = Ragged(np.empty(0, np.int64), np.zeros(2, np.int64))
    state, score, count = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
    depth = 0
    while len(rows):
        keys, node = np.unique(node << POINT_BITS | points[starts[rows] + depth], return_inverse=True)
        parent, point = keys >> POINT_BITS, keys & (1 << POINT_BITS) - 1
        carried = open_.take(parent)
        # Each new node carries on its parent's open pieces and begins one more.
        ends = carried.starts[1:]
        state = np.insert(state[carried.values], ends, 0)
        score = np.insert(score[carried.values], ends, best[parent])
        count = np.insert(count[carried.values], ends, tokens[parent])
        first = carried.starts + np.arange(len(carried.starts))
        of = np.repeat(np.arange(len(keys)), np.diff(first))
        state = pieces.follow(state, point[of])
        total = np.where(state >= 0, score + pieces.scores[state], -np.inf)
        used = count + 1
        fresh = first[1:] - 1
        alone = fresh[np.isneginf(total[fresh])]
        total[alone] = score[alone] + pieces.unknown
        c = point[of[alone]]
        used[alone] += (c >= 0x80).astype(np.int64) + (c >= 0x800) + (c >= 0x10000)
        best = np.maximum.reduceat(total, first[:-1])
        tokens = np.minimum.reduceat(np.where(total == best[of], used, np.iinfo(np.int64).max), first[:-1])
        going = state >= 0
        state, score, count = state[going], score[going], count[going]
        open_ = Ragged(np.arange(len(state)), offsets(going)[first])
        depth += 1
        done = lengths[rows] == depth
        counts[rows[done]] = tokens[node[done]]
        rows, node = rows[~done], node[~done]
    return counts


def count_tokens(docs: DataFrame, pieces: dict[str, float], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words`` and ``n_tokens`` of every row; a null or blank text has none.
    Repeated rows stay repeated and other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.of(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, rows = split_words(batch.column("text"))
            total = offsets(count_words(words, shared.value)[rows.values])[rows.starts]
            yield pa.record_batch({"key": batch.column("key"), "n_words": pa.array(np.diff(rows.starts)),
                                   "n_tokens": pa.array(np.diff(total))})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
            .mapInArrow(count, f"key {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("key", key))
