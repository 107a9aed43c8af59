"""Removal of lines that repeat across documents, such as licence notes and menus."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frequent import join_counted
from orderlens.llm.ragged import slices
from orderlens.session import checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_keys(texts: pa.Array, least_chars: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Of every line with a long enough key: its text, its position there and the key's digest.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_trim(pc.ascii_lower(lines.flatten()), characters=WHITE_SPACE)
    starts = lines.offsets.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    long = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= least_chars)
    digests = [md5(k).digest() for k in keys.take(pa.array(long)).cast(pa.binary()).to_pylist()]
    return owner[long], (long - starts[owner[long]]).astype(np.int32), digests


def drop_repeated_lines(docs: DataFrame, least_documents: int = 2, least_chars: int = 10,
                        text: str = "text", key: str = "doc_id") -> DataFrame:
    r"""Drop lines that ``least_documents`` or more documents hold, except in the smallest key that holds them.

    Lines are what ``\n`` separates; those with a key under ``least_chars`` code
    points always stay.  Returns, per row, ``key``, ``text`` (the lines left, in
    order), ``n_lines`` before and ``n_dropped``.  A null or empty text is one
    empty line.  Rows that share a key count as one document, and each keeps its
    own text.  A row without a key counts for nothing and loses nothing.

    Only hashes of lines are shuffled and counted.  The texts themselves move
    once, to meet the positions of the lines they lose.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(docs[key].alias("doc"), F.coalesce(docs[text], F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))  # tells rows that share a key apart

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, position, digests = line_keys(batch.column("text"), least_chars)
            rows = batch.select(["doc", "version"]).take(pa.array(owner))
            yield rows.append_column("position", pa.array(position)).append_column("line", pa.array(digests, pa.binary()))

    kind = docs.schema[key].dataType.simpleString()
    lines = (texts.where("doc IS NOT NULL")
             .mapInArrow(digest, f"doc {kind}, version bigint, position int, line binary").checkpoint())
    held = (lines.groupBy("line").agg(F.count_distinct("doc").alias("documents"), F.min("doc").alias("first"),
                                      F.count("*").alias("n")).where(F.col("documents") >= least_documents).checkpoint())
    lost = (join_counted(lines, held, "line", "n").where("doc <> first")
            .groupBy("doc", "version").agg(F.collect_set("position").alias("lost")))
    found = texts.join(lost, ["doc", "version"], "left").withColumn("lost", F.coalesce("lost", F.array().cast("array<int>")))

    # An array of one makes the split text a variable, so that it is not split again per line.
    def rebuild(split: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("lost"))
        return F.struct(F.array_join(F.transform(kept, lambda i: split[i]), "\n").alias("text"), F.size(split).alias("n"))

    rebuilt = F.transform(F.array(F.split("text", "\n")), rebuild)[0]
    return (found.select("doc", rebuilt.alias("new"), F.size("lost").cast("bigint").alias("n_dropped"))
            .select(F.col("doc").alias(key), F.col("new.text").alias(text),
                    F.col("new.n").cast("bigint").alias("n_lines"), "n_dropped"))
