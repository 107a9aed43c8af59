"""Publishing the marts and running the batches: reruns replace, readers see
complete runs only, exports round-trip, and failures are isolated or stop the
run as each batch requires."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.plans import batches
from orderlens.plans.batches import MART_COLUMNS
from orderlens.plans.relations import RELATION_NAMES, Relations
from orderlens.sources.raw import load_raw


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def built(spark, sf_small):
    root = tempfile.mkdtemp(prefix="orderlens-marts-")
    raw = load_raw(spark, sf_small)
    first = batches.build_marts(spark, raw, root)
    second = batches.build_marts(spark, raw, root)
    return raw, root, first, second


def test_rerun_publishes_a_new_complete_run_and_readers_take_the_newest(spark, built):
    raw, root, (m1, _, run1), (m2, stored, run2) = built
    assert run1.run_id < run2.run_id
    assert batches.latest_run(spark, root) == run2
    assert m2.columns == ["relation", "row_count", "failing_checks"]
    assert batches.build_marts(spark, raw, root)[0].columns == ["relation", "row_count", "failing_checks"]
    assert _rows(m1) == _rows(m2)
    assert {r["relation"] for r in m2.collect()} == set(RELATION_NAMES)
    rel = Relations(raw)
    for name, cols in MART_COLUMNS.items():
        assert _rows(batches.read_mart(spark, run2, name)) == _rows(rel.relation(name).select(*cols)), name
    counts = {r["relation"]: r["row_count"] for r in m2.collect()}
    assert counts["fct_purchases"] == rel.fct_purchases.count()


def test_lines_of_the_period_are_joined_to_their_terms_once(spark, built):
    raw, _, _, (manifest, _, run) = built
    rel = Relations(raw)
    start, end = rel.params.period_start, rel.params.period_end
    again = spark.read.parquet(f"{run.path}/_steps/other_lines_enriched")
    day = F.to_date("time_order_received_utc")
    assert again.count() > 0
    assert again.where((day >= F.lit(start)) & (day < F.lit(end))).count() == 0
    counts = {r["relation"]: r["row_count"] for r in manifest.collect()}
    for name in ("int_purchase_items", "int_purchase_items_enriched", "fct_purchase_items"):
        assert counts[name] == rel.relation(name).count(), name


def test_a_run_without_manifest_is_invisible(spark, built):
    _, root, _, _ = built
    newest = batches.latest_run(spark, root)
    orphan = batches.MartRun(root, "r99999999T000000000000unpublished")
    rel_df = spark.createDataFrame([(1,)], "x int")
    rel_df.write.parquet(orphan.mart_path("fct_purchases"))
    assert batches.latest_run(spark, root) == newest


def test_report_batch_records_a_failing_report_and_runs_the_rest(spark, built, monkeypatch):
    _, root, _, (_, stored, run2) = built
    real = batches.report_builders

    def with_failure(rel):
        builders = real(rel)
        builders["star_products"] = lambda: rel.fct_purchase_items.select(F.col("no_such_column"))
        return builders
    monkeypatch.setattr(batches, "report_builders", with_failure)
    manifest = {r["report"]: r for r in batches.run_reports(spark, stored, f"{run2.path}/reports-test").collect()}
    assert len(manifest) == 22
    assert manifest["star_products"]["row_count"] is None
    assert manifest["category_summary"]["row_count"] > 0
    assert manifest["category_summary"]["columns"].startswith("item_category,units,purchases")


def test_validation_batch_stops_before_writing_on_failure(spark, built, monkeypatch):
    _, root, _, (_, stored, run2) = built
    real = batches.validation_builders

    def with_failure(rel):
        builders = real(rel)
        builders["prior_history_split"] = lambda: rel.fct_purchases.select(F.col("no_such_column"))
        return builders
    monkeypatch.setattr(batches, "validation_builders", with_failure)
    out = f"{run2.path}/validation-test"
    with pytest.raises(Exception):
        batches.run_validation(spark, stored, out)
    with pytest.raises(Exception):
        spark.read.json(f"{out}/stable_category_growth").count()
