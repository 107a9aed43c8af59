"""Byte-pair encoding and decoding with a given word-level vocabulary.

A pre-token's merges are found with a segment tree over the ranks of its
adjacent pairs: the root names the leftmost pair of the lowest rank, and a merge
changes three leaves and the nodes above them.  The trees of all distinct
pre-tokens of a batch are rows of the same arrays and advance together.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from orderlens.llm.ragged import Ragged, joined, offsets, slices, split_words, spread

NO_PAIR = np.iinfo(np.int64).max
# Tree leaves held at once while merging.
TREE_CELLS = 1 << 18


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable, else the next one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordSplitter:
    """Normalises texts and cuts them into pre-tokens as a tokenizer file says.

    Supports files that normalise with NFC and lower case, drop white space and
    split by one pattern.  No pre-token crosses white space, so each distinct
    word is handled once.
    """

    def __init__(self, spec: dict):
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = [s for s in (spec.get("pre_tokenizer") or {}).get("pretokenizers", []) if s["type"] == "Split"]
        if steps != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or not splits[0]["invert"]:
            raise ValueError("unsupported tokenizer file: expected NFC, lower case and one split pattern")
        self.added = [(t["content"], t["id"]) for t in spec["added_tokens"]]
        # White space never occurs inside a word, so it can mark word ends and added tokens.
        self.pattern = regex.compile(r"\n|\r\d+\r|" + splits[0]["pattern"]["Regex"])

    def __call__(self, words: pa.Array) -> tuple[pa.Array, Ragged]:
        """The distinct pre-tokens, and per word the codes of its pre-tokens.
        Added tokens come as their index between carriage returns."""
        text = "\n".join(words.to_pylist()) + "\n"
        for i, (content, _) in enumerate(self.added):
            text = text.replace(content, f"\r{i}\r")
        # Lower case goes character by character, so a final sigma is no exception.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        found = pa.array(self.pattern.findall(text), pa.large_string()).dictionary_encode()
        codes = found.indices.to_numpy(zero_copy_only=False)
        end = pc.index(found.dictionary, pa.scalar("\n", pa.large_string())).as_py()
        ends = np.flatnonzero(codes == end)
        starts = np.concatenate(([0], ends - np.arange(len(ends))))[: len(words) + 1]
        return found.dictionary, Ragged(codes[codes != end], starts)


class WordBpe:
    """A byte-pair vocabulary with word ends, read from a tokenizer file's JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.split = WordSplitter(spec)
        self.tokens = np.full(1 + max([*vocab.values(), *(i for _, i in self.split.added)]), "", dtype=object)
        for token, i in [*vocab.items(), *self.split.added]:
            self.tokens[i] = token
        shown = byte_alphabet()
        self.inner = np.array([vocab[shown[b]] for b in range(256)], np.int32)
        self.last = np.array([vocab[shown[b] + suffix] for b in range(256)], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * len(self.tokens) + vocab[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; NO_PAIR where the two do not merge."""
        key = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)

    def encode(self, pretokens: pa.Array) -> Ragged:
        """Token ids of each pre-token."""
        data = pretokens.cast(pa.large_binary())
        starts = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
        codes = np.frombuffer(data.buffers()[2] or b"", np.uint8)
        symbols = self.inner[codes]
        lengths = np.diff(starts)
        symbols[starts[1:][lengths > 0] - 1] = self.last[codes[starts[1:][lengths > 0] - 1]]
        counts = np.where(lengths > 0, 1, 0)
        pieces: list[tuple[np.ndarray, Ragged]] = []
        size = 1
        while lengths.max(initial=0) > size // 2:
            rows = np.flatnonzero((lengths > size // 2) & (lengths <= size))
            for part in np.array_split(rows, max(1, -(-len(rows) * size // TREE_CELLS))):
                if len(part):
                    ids = self._merge(Ragged(symbols, starts), part, size)
                    counts[part] = np.diff(ids.starts)
                    pieces.append((part, ids))
            size *= 2
        out = Ragged(np.empty(counts.sum(), np.int32), offsets(counts))
        for part, ids in pieces:
            at = np.repeat(out.starts[part] - ids.starts[:-1], np.diff(ids.starts)) + np.arange(len(ids.values))
            out.values[at] = ids.values
        for i, (_, token) in enumerate(self.split.added):
            marker = pc.index(pretokens, pa.scalar(f"\r{i}\r", pretokens.type)).as_py()
            if marker >= 0:
                out = _replace(out, marker, token)
        return out

    def _merge(self, symbols: Ragged, rows: np.ndarray, size: int) -> Ragged:
        """Merge the symbols of the given rows, each at most ``size`` (a power of two) long."""
        taken = symbols.take(rows)
        lengths = np.diff(taken.starts)
        # One spare cell on both sides stands for "no neighbour".
        width = size + 2
        cells = np.full(len(rows) * width, -1, np.int32)
        cells[np.repeat(np.arange(len(rows)) * width + 1 - taken.starts[:-1], lengths) + np.arange(len(taken.values))] = taken.values
        grid = cells.reshape(-1, width)
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int32), len(rows))
        rank = self.rank(grid[:, 1:-1], grid[:, 2:])
        place = np.arange(size)
        levels = [np.where(rank == NO_PAIR, NO_PAIR, rank * size + place).reshape(-1)]
        while len(levels[-1]) > len(rows):
            levels.append(levels[-1].reshape(-1, 2).min(axis=1))
        root = levels[-1]
        busy = np.flatnonzero(root != NO_PAIR)
        while len(busy):
            best, base = root[busy], busy * width
            left = best % size + 1
            right = after[base + left]
            beyond, ahead = after[base + right], before[base + left]
            token = self.merged[best // size]
            cells[base + left], cells[base + right] = token, -1
            after[base + left], before[base + beyond] = beyond, left
            leaves = np.concatenate((busy * size + right, busy * size + left, busy * size + np.where(ahead > 0, ahead, left))) - 1
            pair_after = self.rank(token, cells[base + beyond])
            pair_ahead = self.rank(cells[base + ahead], token)
            keyed = lambda r, p: np.where(r == NO_PAIR, NO_PAIR, r * size + p - 1)
            own = keyed(pair_after, left)
            levels[0][leaves] = np.concatenate((np.full(len(busy), NO_PAIR), own, np.where(ahead > 0, keyed(pair_ahead, ahead), own)))
            for below, level in zip(levels, levels[1:]):
                leaves >>= 1
                level[leaves] = np.minimum(below[2 * leaves], below[2 * leaves + 1])
            busy = busy[root[busy] != NO_PAIR]
        kept = grid >= 0
        return Ragged(grid[kept], offsets(kept.sum(axis=1)))

    def decode(self, ids: Ragged) -> pa.Array:
        """Per row, the tokens its ids name, joined by a space."""
        return joined(pa.array(self.tokens, pa.large_string()), ids, " ")


def _replace(rows: Ragged, row: int, value: int) -> Ragged:
    start, stop = rows.starts[row], rows.starts[row + 1]
    starts = rows.starts.copy()
    starts[row + 1:] += 1 - (stop - start)
    return Ragged(np.concatenate((rows.values[:start], [value], rows.values[stop:])).astype(np.int32), starts)


# Text bytes encoded at once; the ids, tokens and decoded texts take several times as much.
ENCODED_BYTES = 2 << 20


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text and decode the ids again.

    Returns per row its key, ``ids`` and ``decoded``.  A null or blank text has
    no ids and an empty decoded text.  Repeated rows stay repeated; other
    columns are ignored.  The vocabulary (a few MB) is broadcast.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(WordBpe(file.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = model.value
        for batch in slices(batches, "text", ENCODED_BYTES):
            words, rows = split_words(batch.column("text"))
            pretokens, parts = bpe.split(words)
            per_word = bpe.encode(pretokens).take(parts.values).regroup(parts.starts)
            full = np.diff(per_word.starts)[rows.values] > 0
            if not full.all():  # a word of white space beyond ASCII has no tokens
                rows = Ragged(rows.values[full], offsets(full)[rows.starts])
            yield pa.record_batch({
                "key": batch.column("key"),
                "ids": spread(per_word, rows),
                "decoded": joined(bpe.decode(per_word), rows, " ").cast(pa.string()),
            })

    kind = docs.schema[key].dataType.simpleString()
    return (docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
            .mapInArrow(encode, f"key {kind}, ids array<int>, decoded string")
            .withColumnRenamed("key", key))
