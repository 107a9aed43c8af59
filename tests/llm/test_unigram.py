"""Token counts against trying every segmentation."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from orderlens.llm.jobs import token_counts
from orderlens.llm.unigram import Pieces, count_tokens, count_words, learn_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(text, pieces, unknown):
    """(score, tokens) of every way to cut the text."""
    if not text:
        yield 0.0, 0
        return
    for cut in range(len(text)):
        last = text[cut:]
        if last in pieces:
            value, tokens = pieces[last], 1
        elif len(last) == 1:
            value, tokens = unknown, len(last.encode())
        else:
            continue
        for score, n in segmentations(text[:cut], pieces, unknown):
            yield score + value, n + tokens


def plain_count(word, pieces, unknown):
    return min(segmentations("▁" + word, pieces, unknown), key=lambda x: (-x[0], x[1]))[1]


def test_counts_equal_trying_every_segmentation():
    rng = random.Random(6)
    pieces = {"▁": -3.0}
    while len(pieces) < 60:
        pieces["".join(rng.choices("▁abcé", (1, 9, 9, 9, 3), k=rng.randrange(1, 5)))] = -float(rng.randrange(1, 40)) / 4
    words = sorted({"".join(rng.choices("abcé漢🙂", k=rng.randrange(1, 9))) for _ in range(1500)})
    trie = Pieces.of(pieces)
    got = count_words(pa.array(words), trie).tolist()
    assert got == [plain_count(w, pieces, trie.unknown) for w in words]


def test_real_vocabulary_on_documents(spark, sf_small):
    pieces = learn_pieces(spark.read.parquet(f"{sf_small}/documents.parquet"), VOCABULARY)
    unknown = Pieces.of(pieces).unknown

    def forward(word):
        text, best = "▁" + word, [(0.0, 0)]
        for end in range(1, len(text) + 1):
            found = [(best[a][0] + pieces[text[a:end]], -best[a][1] - 1) for a in range(end) if text[a:end] in pieces]
            if text[end - 1] not in pieces:
                found.append((best[-1][0] + unknown, -best[-1][1] - len(text[end - 1].encode())))
            score, tokens = max(found)
            best.append((score, -tokens))
        return best[-1][1]

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").limit(30).collect()}
    got = {r.doc_id: r for r in token_counts(spark, sf_small).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (got[i].n_words, got[i].n_tokens) == (len(words), sum(map(forward, words)))


def test_probabilities_are_shares_of_all_pieces_found(spark):
    texts = ["the cat and the hat", " the\n the ", None, "", "漢🙂 the cat", "the cat and the hat", "ab" * 30_000]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, piece int").repartition(3)
    model = SentencePieceProcessor(model_file=VOCABULARY)
    found = Counter(p for t in texts for word in (t or "").split() for p in model.encode(word, out_type=str))
    pieces = learn_pieces(docs, VOCABULARY)
    total = sum(found[p] + 1 for p in pieces)
    assert pieces == {p: pytest.approx(math.log((found[p] + 1) / total)) for p in pieces}
    assert found["▁the"] == 7 and math.isclose(sum(map(math.exp, pieces.values())), 1)
    assert len(set(learn_pieces(docs.limit(0), VOCABULARY).values())) == 1


def test_odd_rows_and_long_words(spark):
    rows = [(1, None), (2, ""), (None, " ab "), (4, "ab"), (4, "ab"), (5, "ab" * 20_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_tokens int")
    began = time.time()
    got = count_tokens(docs, {"▁": -1.0, "ab": -1.0}).collect()
    assert sorted(r.n_tokens for r in got) == [0, 0, 2, 2, 2, 20_001] and time.time() - began < 60
    assert count_tokens(docs.limit(0), {"a": -1.0}).count() == 0
