"""Streamed and incremental maintenance equals the batch relations, whatever
the batch cuts, across restarts and replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans.marts import FCT_PURCHASES_COLUMNS
from orderlens.plans.relations import Relations
from orderlens.sources.raw import RawTables, load_raw
from orderlens.streaming.changelog import ChangeLog
from orderlens.streaming.incremental import IncrementalPurchases, daily_totals


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` in its file order as ``parts`` files named in arrival order."""
    numbered = df.withColumn("__pos", F.monotonically_increasing_id())
    numbered = numbered.withColumn("__i", F.row_number().over(Window.orderBy("__pos")) - 1)
    n = numbered.count()
    out = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = f"{folder}/part{i:02d}"
        (numbered.where((F.col("__i") >= lo) & (F.col("__i") < hi)).drop("__pos", "__i")
         .coalesce(1).write.parquet(path))
        out.append(path)
    return out


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    raw = load_raw(spark, odd_dir)
    return raw, Relations(raw)


def test_incremental_refresh_survives_restart_and_replay(spark, odd):
    raw, rel = odd
    scratch = tempfile.mkdtemp(prefix="orderlens-refresh-")
    parts = _split(raw.purchase_logs, f"{scratch}/split", 4)
    engine = IncrementalPurchases(spark, f"{scratch}/state", keep_daily=True)
    landing = f"{scratch}/landing"
    for i in (0, 1):
        spark.read.parquet(parts[i]).coalesce(1).write.parquet(f"{landing}/b{i}")
    engine.follow(landing, "*.parquet", f"{scratch}/checkpoint", max_files=1, compact_every=2)
    assert engine.log.snapshot()[0] == 1
    # A restart with more files: only the new ones are applied.
    for i in (2, 3):
        spark.read.parquet(parts[i]).coalesce(1).write.parquet(f"{landing}/b{i}")
    engine.follow(landing, "*.parquet", f"{scratch}/checkpoint", max_files=1)
    assert sorted(engine.log.committed()) == [0, 1, 2, 3]
    assert engine.compact() == 3
    # Re-applying a recorded batch changes nothing.
    assert not engine.apply(spark.read.parquet(parts[1]), 1)
    assert _rows(engine.fact()) == _rows(rel.fct_purchases.select(*FCT_PURCHASES_COLUMNS))
    assert _rows(engine.daily()) == _rows(daily_totals(rel.stg_purchase_logs))


def test_next_call_of_a_stream_job_goes_on_where_the_last_stopped(spark, sf_small, tmp_path):
    landing = tmp_path / "landing"
    parts = _split(load_raw(spark, sf_small).purchase_logs, str(tmp_path / "split"), 2)
    target = str(landing / "purchase_logs.parquet")
    spark.read.parquet(parts[0]).coalesce(1).write.parquet(target)
    first = jobs.stream_purchase_ingest(spark, str(landing)).count()
    log = ChangeLog(spark, f"{jobs._stream_root(spark, str(landing), 'purchase_ingest')}/log")
    assert jobs.stream_purchase_ingest(spark, str(landing)).count() == first and len(log.committed()) == 1
    spark.read.parquet(parts[1]).coalesce(1).write.mode("append").parquet(target)
    got = jobs.stream_purchase_ingest(spark, str(landing))
    assert len(log.committed()) == 2
    assert _rows(got) == _rows(Relations(load_raw(spark, str(landing))).stg_purchase_logs)


def test_a_table_stored_as_one_file_is_read_and_read_anew_when_replaced(spark, sf_small, tmp_path):
    whole = load_raw(spark, sf_small).purchase_logs.limit(60)
    for rows in (25, 60):
        whole.limit(rows).coalesce(1).write.parquet(f"{tmp_path}/{rows}")
        next((tmp_path / str(rows)).glob("part-*.parquet")).replace(tmp_path / "purchase_logs.parquet")
        staged = Relations(RawTables(spark.read.parquet(f"{tmp_path}/purchase_logs.parquet"), None, None)).stg_purchase_logs
        assert _rows(jobs.stream_purchase_ingest(spark, str(tmp_path))) == _rows(staged)


def test_a_single_batch_is_read_without_a_shuffle(spark, odd):
    raw, rel = odd
    engine = IncrementalPurchases(spark, tempfile.mkdtemp(prefix="orderlens-single-"))
    engine.apply(raw.purchase_logs, 0)
    found = engine.classified()
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert _rows(found) == _rows(rel.int_purchases_classified)
