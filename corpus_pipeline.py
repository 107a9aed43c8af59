"""Prepares a corpus for training in five stages.

Toxic documents go, one document of each group of near copies stays, personal
data is masked, sources are mixed to their weights, and the texts are encoded.
Each stage is a function of (spark, docs, folder of the tables) that returns a
DataFrame; ``run`` stores every stage's rows and hands them to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import bpe, jobs, mixing, pii, simhash, toxicity
from orderlens.session import checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, jobs.table(spark, base_dir, "labels")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs, shingle=3, distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pii.redact(docs, pii.train(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.take_mix(docs, "array(source)", jobs.source_weights, repeats=3)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return bpe.encode_texts(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns ids and decoded text per document taken."""
    docs = jobs.table(spark, base_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
