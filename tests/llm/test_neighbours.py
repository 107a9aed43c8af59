"""Neighbours against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.llm import neighbours
from orderlens.llm.jobs import nearest_vectors


def plain(vectors: dict[int, np.ndarray], query: int, most: int) -> list[tuple]:
    scores = [(-float((v * vectors[query]).sum()), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:most]]


def check(rows, vectors, asks, most, least):
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    hits = total = 0
    for q in (i for i in vectors if asks(i)):
        true = plain(vectors, q, most)
        assert len(got[q]) == len(true)
        assert got[q] == sorted(got[q], key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx(float((vectors[i] * vectors[q]).sum()), abs=1e-12) for i, s in got[q])
        hits += len({i for i, _ in true} & {i for i, _ in got[q]})
        total += len(true)
    assert hits >= least * total, hits / total


def test_recall_on_clusters_over_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 64)
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = centres[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    x[1000:1400] = x[7]  # one vector many times
    vectors = dict(enumerate(x))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in vectors.items()], "vec_id long, embedding array<double>, id int")
    rows = neighbours.nearest(table, "vec_id % 20 = 0", most=10).collect()
    check(rows, vectors, lambda i: i % 20 == 0, 10, 0.93)


def test_answers_come_from_the_searched_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 64)
    x = np.random.default_rng(5).normal(size=(2000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, "vec_id % 20 = 0", most=10, recall=0.2).collect()}
    true = {(q, i) for q in range(0, 2000, 20) for i, _ in plain(dict(enumerate(x)), q, 10)}
    assert len(got) == len(true) and len(got & true) < 0.8 * len(true)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.5, 0.5]), (3, None), (40, [0.0, 0.0]), (5, [float("nan"), 1.0]), (60, [None, 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (9, [0.5, 0.5]), (80, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in neighbours.nearest(table, "vec_id % 20 = 0").collect())
    assert got == [(0, 1, 9, 0.5), (0, 2, 20, 0.5), (20, 1, 0, 0.5), (20, 2, 9, 0.5)]
    assert neighbours.nearest(table.limit(0), "true").count() == 0


def test_documents_embeddings(spark, sf_medium):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{sf_medium}/embeddings.parquet").collect()}
    check(nearest_vectors(spark, sf_medium).collect(), vectors, lambda i: i % 20 == 0, 20, 0.9)
