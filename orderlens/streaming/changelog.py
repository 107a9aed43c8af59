"""An append-only, per-batch change log with idempotent commits.

Each batch writes its frames under ``data/<frame>/batch=<id>/attempt=<uuid>``
and then a commit record under ``commits/batch=<id>/attempt=<uuid>``.  A batch
with a commit record is never written again, so a batch replayed after a
restart changes nothing; data of an attempt without a commit record is never
read.  Nothing is deleted.

A snapshot (``snapshots/...`` and ``snapshot_commits/...``) holds the
resolved state up to a batch; readers then take the newest committed snapshot
and only the batches after it, so reads stop growing with the number of
batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self, kind: str = "commits") -> dict[int, str]:
        """Committed batch ids and the attempt holding each batch's data.
        One small row per batch is read."""
        try:
            commits = (self.spark.read.option("basePath", f"{self.root}/{kind}")
                       .json(f"{self.root}/{kind}/batch=*/attempt=*"))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # nothing applied yet
                return {}
            raise
        if "batch" not in commits.columns:
            return {}
        rows = commits.groupBy("batch").agg(F.min("attempt").alias("attempt")).collect()
        return {int(r["batch"]): str(r["attempt"]) for r in rows}

    def write(self, frames: dict[str, DataFrame], batch_id: int) -> bool:
        """Write a batch's frames and commit it; False if it was already committed."""
        if batch_id in self.committed():
            return False
        attempt = "a" + uuid.uuid4().hex  # a letter first, so the folder value is never read as a number
        for name, df in frames.items():
            df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.root}/data/{name}/batch={batch_id}/attempt={attempt}")
        (self.spark.createDataFrame([(attempt,)], "attempt_id string").coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/commits/batch={batch_id}/attempt={attempt}"))
        return True

    def snapshot(self) -> tuple[int, str] | None:
        """The newest committed snapshot: (last batch it covers, attempt)."""
        snaps = self.committed("snapshot_commits")
        return max(snaps.items()) if snaps else None

    def write_snapshot(self, frames: dict[str, DataFrame], upto: int) -> None:
        """Write the resolved state covering batches up to ``upto`` and commit it."""
        attempt = "a" + uuid.uuid4().hex
        for name, df in frames.items():
            df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.root}/snapshots/{name}/batch={upto}/attempt={attempt}")
        (self.spark.createDataFrame([(attempt,)], "attempt_id string").coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/snapshot_commits/batch={upto}/attempt={attempt}"))

    def read(self, name: str, schema) -> DataFrame:
        """Committed rows of one frame with their ``batch`` id: the newest
        snapshot's rows (as of its last batch) and the batches after it."""
        snap = self.snapshot()
        upto = snap[0] if snap else -1
        committed = {b: a for b, a in self.committed().items() if b > upto}
        parts = []
        if snap:
            parts.append(self.spark.read.schema(schema)
                         .parquet(f"{self.root}/snapshots/{name}/batch={snap[0]}/attempt={snap[1]}")
                         .withColumn("batch", F.lit(snap[0])))
        paths = [f"{self.root}/data/{name}/batch={b}/attempt={a}" for b, a in sorted(committed.items())]
        if paths:
            df = self.spark.read.option("basePath", f"{self.root}/data/{name}").schema(schema).parquet(*paths)
            parts.append(df.withColumn("batch", F.col("batch").cast("int")).drop("attempt"))
        if not parts:
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("int"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
