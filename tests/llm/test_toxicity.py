"""Held-out accuracy of the toxicity model, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np

from orderlens.llm import toxicity
from orderlens.llm.jobs import toxicity_scores
from orderlens.llm.ragged import Ragged


def invented(n: int, seed: int) -> list[tuple]:
    """Made up for the test: neutral words, and in toxic texts one harsh word or phrase."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{int(rng.paretovariate(0.8)) % 4000}" for _ in range(rng.choice((8, 60, 400)))]
        toxic = i % 6 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(("grobble", "Snark!", "vexling,", "go away now"))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    train = spark.createDataFrame(invented(1500, 1), "doc_id long, text string, label int")
    model = toxicity.train(train)
    assert len(model.features) < 200
    test = invented(600, 2)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in test], "doc_id long, text string, score double")
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score(docs, model).collect()}
    right = [found[i] == bool(y) for i, _, y in test]
    assert np.mean(right) > 0.97
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept == {i for i, toxic in found.items() if not toxic}


def test_rows_without_words_or_labels(spark):
    model = toxicity.train(spark.createDataFrame([("a b", None), (None, 1)], "text string, label int"))
    rows = [(1, None), (2, ""), (3, "!!! ..."), (None, "word"), (4, "x " * 200_000), (4, "x " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.score for r in toxicity.score(docs, model).collect()] == [0.5] * 6
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_features_are_words_and_near_pairs():
    import pyarrow as pa
    lists = toxicity.text_features(pa.array(["One, two one", None, "two", "ONE two! (one)"])).to_pylist()
    assert lists[0] == lists[3] and lists[1] == [] and len(lists[2]) == 1
    assert len(lists[0]) == 2 + 2 + 1  # one, two; one-two, two-one; one-_-one


def test_weights_of_one_coordinate():
    weights = toxicity.ftrl(Ragged(np.tile([0, 1], 50), np.arange(0, 101, 1)), np.tile([1.0, 0.0], 50), 2, 1.0, 1.0, 1.0, 1.0, 3)
    assert weights[0] > 0 > weights[1]


def test_query_on_labelled_documents(spark, sf_medium):
    rows = toxicity_scores(spark, sf_medium).collect()
    assert len(rows) == spark.read.parquet(f"{sf_medium}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
