"""The corpus pipeline's stages one after another, each on what the last one kept."""

from __future__ import annotations

import corpus_pipeline
from orderlens.llm import simhash


def test_stages_in_order(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, sf_medium).persist()
        after = docs.count()
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
        if name == "near copies":
            groups = simhash.near_copies(docs)
            assert groups.where("doc_id <> component_id").count() == 0
        if name in ("toxicity", "near copies"):
            assert 0.6 * before < after < before, name
        if name in ("personal data", "encoding"):
            assert after == before, name
        before = after


def test_run_returns_encoded_documents(spark, sf_small):
    rows = corpus_pipeline.run(spark, sf_small).collect()
    assert rows and all(r.ids and r.decoded for r in rows)
