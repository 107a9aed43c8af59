"""Physical plans stay on the JVM, never form cartesian products and prune
columns at the scan."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from orderlens import jobs

EAGER = {"mart_build", "report_batch", "validation_batch", "mart_export", "stream_purchase_ingest",
         "stream_item_log_ingest", "fact_incremental_refresh", "stream_rapid_repeat_flags", "stream_daily_demand"}
LAZY = sorted(n for n in dir(jobs) if not n.startswith("_") and n not in EAGER and n not in
              {"relations", "output_root", "new_run_id", "load_raw", "configure", "checkpoint_dir",
               "ingest_purchases", "ingest_item_logs", "IncrementalPurchases"}
              and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == "orderlens.jobs")

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_and_no_cartesian_products(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not [f for f in FORBIDDEN if f in plan], name


def test_quarter_reports_prune_stored_month_partitions(spark, sf_small):
    from orderlens.plans.reports import quarter_rows
    from orderlens.config import Params
    path = tempfile.mkdtemp(prefix="orderlens-plan-") + "/items"
    jobs.fct_purchase_items(spark, sf_small).write.partitionBy("order_month").parquet(path)
    plan = _plan(quarter_rows(spark.read.parquet(path), Params()))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [" in scan and "quarter(order_month" in scan
