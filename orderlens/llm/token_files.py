"""Token ids in compressed files that many tasks can decode at once.

Ids are coded with a static range asymmetric numeral system.  All blocks share
one frequency table, counted over the whole corpus.  A block holds whole
documents; its ids are dealt over interleaved lanes, and checkpoints keep the
lanes' states, so that stretches of one block decode side by side.  Every
stretch has a checksum.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.bpe import WordSplitter, byte_alphabet
from orderlens.llm.ragged import Ragged, offsets, slices, split_words, spread
from orderlens.session import checkpoint_dir

LANES = 32
# Steps of all lanes between checkpoints.
STRETCH = 512
# Ids after which a block ends with its document, and ids coded at once.
BLOCK_IDS = 1 << 16
BATCH_IDS = 3 << 20
# States stay between LOW and LOW << 32, and frequencies add up to 1 << SCALE.
SCALE = 20
LOW = 1 << 31
BLOCKS = "shard int, block int, first bigint, keys array<bigint>, counts array<int>, data binary"


class Frequencies(NamedTuple):
    """Share of each id out of 1 << SCALE, where its range starts, and the id of every slot."""

    share: np.ndarray
    start: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        seen = counts > 0
        share = seen + (counts / max(1, counts.sum()) * ((1 << SCALE) - seen.sum())).astype(np.int64)
        share[np.argmax(counts)] += (1 << SCALE) - share.sum()
        share = share.astype(np.uint64)
        return cls(share, np.cumsum(share) - share, np.repeat(np.arange(len(share), dtype=np.int32), share.astype(np.int64)))


def pack(ids: Ragged, table: Frequencies) -> list[bytes]:
    """Code each row of ids as one block."""
    lengths = np.diff(ids.starts)
    order = np.argsort(-lengths, kind="stable")  # at every step the blocks still running come first
    steps = -(-lengths[order] // LANES)
    most = int(steps.max(initial=0))
    grid = np.full((most, len(order), LANES), int(np.argmax(table.share)), np.int32)
    for column, row in enumerate(order):
        own = np.full(steps[column] * LANES, grid[0, 0, 0] if most else 0, np.int32)
        own[:lengths[row]] = ids.values[ids.starts[row]:ids.starts[row + 1]]
        grid[:steps[column], column] = own.reshape(-1, LANES)
    running = np.searchsorted(-steps, -np.arange(most), side="left")
    state = np.full((len(order), LANES), LOW, np.uint64)
    words, sent = np.zeros(grid.shape, np.uint32), np.zeros(grid.shape, bool)
    kept = np.zeros((-(-most // STRETCH), len(order), LANES), np.uint64)
    for step in range(most - 1, -1, -1):
        n = running[step]
        share, x = table.share[grid[step, :n]], state[:n]
        full = x >= share << np.uint64(63 - SCALE)
        words[step, :n], sent[step, :n] = x.astype(np.uint32), full
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // share
        state[:n] = (whole << np.uint64(SCALE)) + x - whole * share + table.start[grid[step, :n]]
        if step % STRETCH == 0:
            kept[step // STRETCH, :n] = state[:n]
    blocks = [b""] * len(order)
    for column, row in enumerate(order):
        own = ids.values[ids.starts[row]:ids.starts[row + 1]].astype("<u4")
        marks = np.arange(0, steps[column], STRETCH)
        used = sent[:steps[column], column]
        at = offsets(used.sum(axis=1))[marks]
        sums = [zlib.crc32(own[m * LANES:(m + STRETCH) * LANES]) for m in marks]
        blocks[row] = b"".join((np.array([len(own), len(marks)], "<u4").tobytes(), at.astype("<u4").tobytes(),
                                np.array(sums, "<u4").tobytes(), kept[:len(marks), column].astype("<u8").tobytes(),
                                words[:steps[column], column][used].astype("<u4").tobytes()))
    return blocks


def unpack(blocks: list[bytes], table: Frequencies) -> list[np.ndarray]:
    """The ids of each block; all stretches of all blocks are decoded side by side."""
    heads = [np.frombuffer(b, "<u4", 2) for b in blocks]
    marks = np.array([h[1] for h in heads], np.int64)
    numbers = lambda kind, skip, each: np.concatenate(
        [np.frombuffer(b, kind, m * each, 8 + m * skip) for b, m in zip(blocks, marks)] or [np.empty(0, kind)])
    streams = [np.frombuffer(b, "<u4", offset=8 + m * (8 + 8 * LANES)) for b, m in zip(blocks, marks)]
    begins = offsets(np.array([len(s) for s in streams], np.int64))
    words = np.concatenate([*streams, np.zeros(1, np.uint32)]).astype(np.uint64)
    at = numbers("<u4", 0, 1).astype(np.int64) + np.repeat(begins[:-1], marks)
    state = numbers("<u8", 8, LANES).astype(np.uint64).reshape(-1, LANES)
    out = np.zeros((len(at), STRETCH, LANES), np.int32)
    for step in range(STRETCH):  # a last, shorter stretch runs on into ids that are cut off below
        slot = state & np.uint64((1 << SCALE) - 1)
        found = table.slots[slot.astype(np.int64)]
        out[:, step] = found
        state = table.share[found] * (state >> np.uint64(SCALE)) + slot - table.start[found]
        short = state < LOW
        place = np.minimum(at[:, None] + np.cumsum(short, axis=1) - 1, len(words) - 1)
        state = np.where(short, state << np.uint64(32) | words[place], state)
        at += short.sum(axis=1)
    ids, sums, first = [], numbers("<u4", 4, 1), offsets(marks)
    for i, head in enumerate(heads):
        own = out[first[i]:first[i + 1]].reshape(-1)[:head[0]]
        size = STRETCH * LANES
        if any(zlib.crc32(own[k * size:(k + 1) * size].astype("<u4")) != sums[first[i] + k] for k in range(marks[i])):
            raise ValueError("a block's checksum does not match its ids")
        ids.append(own)
    return ids


@lru_cache(maxsize=1)
def _tokenizer(text: str) -> tuple[Tokenizer, WordSplitter]:
    return Tokenizer.from_str(text), WordSplitter(json.loads(text))


SHOWN = str.maketrans({chr(b): c for b, c in byte_alphabet().items()})


def library_ids(tokenizer_text: str, texts: pa.Array, end: int) -> pa.Array:
    """Each text's ids as the tokenizers library gives them, then ``end``.  The
    library's model runs once for every different pre-token of the batch."""
    tokenizer, split = _tokenizer(tokenizer_text)
    words, rows = split_words(texts)
    pretokens, parts = split(words)
    added = {f"\r{i}\r": token for i, (_, token) in enumerate(split.added)}
    model = tokenizer.model
    found = [[added[p]] if p in added else [t.id for t in model.tokenize(p.encode().decode("latin-1").translate(SHOWN))]
             for p in pretokens.to_pylist()]
    per_token = Ragged(np.array([i for f in found for i in f], np.int32), offsets(np.array([len(f) for f in found], np.int64)))
    per_word = per_token.take(parts.values).regroup(parts.starts)
    # The end id is one more word behind every text.
    last = len(per_word.starts) - 1
    per_word = Ragged(np.append(per_word.values, np.int32(end)), np.append(per_word.starts, len(per_word.values) + 1))
    ends = rows.starts[1:]
    return spread(per_word, Ragged(np.insert(rows.values, ends, last), rows.starts + np.arange(len(rows.starts))))


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end: int = 1,
                 text: str = "text", key: str = "doc_id") -> None:
    """Write all texts' ids, each followed by ``end``, in ascending order of their keys.

    ``folder`` gets ``frequencies`` and ``blocks``, where every file is one
    stretch of the order.  A null text has the end id alone; a null key comes first.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer = spark.sparkContext.broadcast(vocabulary)
    # Until they are coded, ids take the fewest bytes that hold every one.
    kind = np.dtype("<u2" if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 else "<u4")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = library_ids(tokenizer.value, batch.column("text"), end)
            small = ids.flatten().to_numpy().astype(kind)
            yield pa.record_batch({"key": batch.column("key"), "ids": pa.array(
                [small[a:b].tobytes() for a, b in zip(ids.offsets.to_numpy()[:-1], ids.offsets.to_numpy()[1:])], pa.binary())})

    # Kept so that the texts are tokenized once, for counting and for coding.
    raw = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    (docs.selectExpr(f"CAST(`{key}` AS bigint) AS key", f"`{text}` AS text").mapInArrow(tokenize, "key bigint, ids binary")
     .write.option("compression", "zstd").parquet(raw))
    tokens = spark.read.schema("key bigint, ids binary").parquet(raw)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used.astype(np.int32)), "times": pa.array(total[used])})

    (tokens.select("ids").mapInArrow(count, "id int, times bigint").groupBy("id").agg(F.sum("times").alias("times"))
     .coalesce(1).write.parquet(f"{folder}/frequencies"))
    table = spark.sparkContext.broadcast(read_frequencies(spark, folder))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, done, first = TaskContext.get().partitionId(), 0, 0
        keys, texts, held = [], [], 0
        for batch in batches:
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                keys.append(k)
                texts.append(ids)
                held += len(ids) // kind.itemsize
                if held >= BATCH_IDS:
                    made = _blocks(shard, done, first, keys, texts, kind, table.value)
                    yield made
                    done, first, keys, texts, held = done + made.num_rows, first + held, [], [], 0
        if texts:
            yield _blocks(shard, done, first, keys, texts, kind, table.value)

    (tokens.repartitionByRange("key").sortWithinPartitions("key", "ids").mapInArrow(code, BLOCKS)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def _blocks(shard: int, done: int, first: int, keys: list, texts: list[bytes], kind: np.dtype,
            table: Frequencies) -> pa.RecordBatch:
    counts = np.array([len(t) // kind.itemsize for t in texts])
    starts = offsets(counts)
    # A block ends with the document in which it reaches its size.
    number = starts[:-1] // BLOCK_IDS
    cuts = np.append(np.flatnonzero(np.diff(number, prepend=-1)), len(texts))
    data = pack(Ragged(np.frombuffer(b"".join(texts), kind).astype(np.int32), starts[cuts]), table)
    lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))
    n = len(data)
    return pa.record_batch({
        "shard": pa.array([shard] * n, pa.int32()), "block": pa.array(range(done, done + n), pa.int32()),
        "first": pa.array(first + starts[cuts[:-1]]), "keys": lists(keys, pa.int64()),
        "counts": lists(counts, pa.int32()), "data": pa.array(data, pa.binary())})


def read_frequencies(spark: SparkSession, folder: str) -> Frequencies:
    """The shared table, with one row per id of the vocabulary at most."""
    rows = spark.read.parquet(f"{folder}/frequencies").collect()
    counts = np.zeros(1 + max((r.id for r in rows), default=0), np.int64)
    for r in rows:
        counts[r.id] = r.times
    return Frequencies.of(counts)


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Read the files back: per document its key, ``start`` (ids before it in the
    whole order), ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    table = spark.sparkContext.broadcast(read_frequencies(spark, folder))
    # One row per file, so this window stays small.
    sizes = blocks.select("shard", F.aggregate("counts", F.lit(0).cast("bigint"), lambda t, n: t + n).alias("held"))
    sizes = sizes.groupBy("shard").agg(F.sum("held").alias("held"))
    before = sizes.select(F.col("shard").alias("of"), (
        F.sum("held").over(Window.orderBy("shard")) - F.col("held")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 16):
                part = batch.slice(at, 16)
                ids = np.concatenate(unpack(part.column("data").to_pylist(), table.value)).astype("<u4")
                counts = part.column("counts").flatten().to_numpy().astype(np.int64)
                ends, texts = offsets(counts), pc.list_value_length(part.column("counts")).to_numpy()
                begin = part.column("first").to_numpy() + part.column("before").to_numpy()
                start = ends[:-1] + np.repeat(begin - ends[offsets(texts)[:-1]], texts)
                yield pa.record_batch({
                    "key": part.column("keys").flatten(), "start": pa.array(start), "n_tokens": pa.array(counts),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    return (blocks.join(F.broadcast(before), blocks["shard"] == before["of"])
            .select("first", "before", "keys", "counts", "data")
            .mapInArrow(decode, "key bigint, start bigint, n_tokens bigint, ids binary").withColumnRenamed("key", key))
