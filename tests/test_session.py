"""What the session settings do for jobs of many steps."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from orderlens import session as settings
from orderlens.plans import batches
from orderlens.plans.batches import stored
from orderlens.sources.raw import load_raw


def _shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {str(f) for d in folders for f in Path(str(d)).rglob("shuffle_*.data")}


def test_storing_a_step_leaves_no_shuffle_files(spark, tmp_path):
    before = _shuffle_files(spark)
    digests = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("digest"))
    kept = stored(digests.repartition("digest"), f"{tmp_path}/step")
    assert kept.count() == 20_000
    # Only the partial sums of the count are left; the digests take 600 kB.
    assert sum(Path(f).stat().st_size for f in _shuffle_files(spark) - before) < 100_000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_results_of_a_batch_leave_no_shuffle_files(spark, tmp_path, monkeypatch):
    digests = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("digest"))
    build = lambda: digests.repartition("digest").groupBy(F.substring("digest", 1, 1).alias("first")).agg(F.max("digest").alias("last")).orderBy("first")
    for kind in ("report", "validation"):
        monkeypatch.setattr(batches, f"{kind}_builders", lambda rel: {"digests": build})
    for kind, run in (("reports", batches.run_reports), ("validation", batches.run_validation)):
        before = _shuffle_files(spark)
        assert [r["row_count"] for r in run(spark, None, f"{tmp_path}/{kind}").collect()] == [16]
        # The digests take 600 kB.
        assert sum(Path(f).stat().st_size for f in _shuffle_files(spark) - before) < 100_000


def test_work_is_cut_by_the_size_of_the_table(spark, sf_small, monkeypatch):
    initial, size = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    own = spark.newSession()
    own.conf.set(size, "8m")
    assert load_raw(own, sf_small).purchase_logs.count() > 0
    assert (own.conf.get(initial, None), own.conf.get(size)) == (None, "8m")  # small tables need no more partitions
    monkeypatch.setattr(settings, "BYTES_PER_PARTITION", 1000)
    assert load_raw(own, sf_small).purchase_logs.count() > 0
    many = int(own.conf.get(initial))
    assert many > int(own.conf.get("spark.sql.shuffle.partitions"))
    assert load_raw(own, sf_small).promos.count() > 0
    assert int(own.conf.get(initial)) == many
