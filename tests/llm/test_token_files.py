"""Exact round trips of the coded blocks and files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm.jobs import token_file_index
from orderlens.llm.ragged import Ragged, offsets
from orderlens.llm.token_files import LANES, STRETCH, Frequencies, pack, read_tokens, unpack, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_blocks_round_trip():
    rng = np.random.default_rng(4)
    lengths = [1, 31, 32, 33, 5, LANES * STRETCH, LANES * STRETCH + 1, 70_000, 0]
    values = np.minimum(rng.zipf(1.3, sum(lengths)), 49_000).astype(np.int32)
    table = Frequencies.of(np.bincount(values, minlength=49_408))
    rows = Ragged(values, offsets(np.array(lengths)))
    blocks = pack(rows, table)
    for i, got in enumerate(unpack(blocks, table)):
        assert (got == values[rows.starts[i]:rows.starts[i + 1]]).all() and len(got) == lengths[i]
    p = np.bincount(values)[np.bincount(values) > 0] / len(values)
    bits = -(p * np.log2(p)).sum() * len(values)
    assert 8 * sum(map(len, blocks)) < 1.1 * bits + 8 * len(blocks) * 600


def test_damaged_block_is_noticed():
    values = np.arange(40_000, dtype=np.int32) % 50
    table = Frequencies.of(np.bincount(values))
    block = bytearray(pack(Ragged(values, np.array([0, len(values)])), table)[0])
    block[-20_000] ^= 1  # made up for the test: one flipped bit
    with pytest.raises(ValueError):
        unpack([bytes(block)], table)


def test_files_hold_the_library_ids_in_order(spark, tmp_path, sf_small):
    library = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    texts |= {-5: None, -4: "", -3: "a<|endoftext|>É ß", 10**12: "long words " * 60_000}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, shard int")
    write_tokens(docs.repartition(7), PATH, str(tmp_path / "out"))
    got = {r.doc_id: r for r in read_tokens(spark, str(tmp_path / "out")).collect()}
    assert len(got) == len(texts)
    start = 0
    for k in sorted(texts):
        ids = [*library.encode(texts[k] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[k].ids, "<u4").tolist() == ids
        assert (got[k].start, got[k].n_tokens) == (start, len(ids))
        start += len(ids)


def test_missing_and_repeated_keys_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(None, "x"), (2, "y"), (2, "y")], "doc_id long, text string")
    write_tokens(docs, PATH, str(tmp_path / "a"))
    assert [(r.doc_id, r.start) for r in read_tokens(spark, str(tmp_path / "a")).orderBy("start").collect()] == [
        (None, 0), (2, 2), (2, 4)]
    write_tokens(docs.limit(0), PATH, str(tmp_path / "b"))
    assert read_tokens(spark, str(tmp_path / "b")).count() == 0


def test_query_checksum(spark, sf_small):
    library = Tokenizer.from_file(PATH)
    rows = token_file_index(spark, sf_small).join(spark.read.parquet(f"{sf_small}/documents.parquet"), "doc_id").collect()
    for r in rows[:50]:
        ids = np.array([*library.encode(r.text, add_special_tokens=False).ids, 1], "<u4")
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids))
