"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from orderlens.llm.bpe import encode_texts

# Made up for the test: contractions, composed letters, added tokens inside words,
# white space beyond ASCII, repeated and very long pre-tokens.
TEXTS = [None, "", " \n\t ", "plain words plain words", "it's WE'LL don't !!'s a b   x\x1cy \x85 é",
         "ΑΣ ΟΔΟΣ. İx", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", "漢字かな 123٣ 🙂🙂", "a" * 5000 + "é" * 501, "aaaaaaaaa"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_equal_the_library(spark, path):
    library = Tokenizer.from_file(path)
    rows = [(i, t, "other", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, key int")
    got = encode_texts(docs, path).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, row.doc_id
        assert row.decoded == library.decode(ids, skip_special_tokens=False), row.doc_id


def test_whole_table_equals_the_library(spark, path, sf_small):
    library = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = encode_texts(docs, path).collect()
    assert len(got) == len(texts)
    assert all(r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in got)


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, path).count() == 0
