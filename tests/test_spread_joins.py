"""Lines of a popular item are spread over tasks, and times do not depend on the process's zone.

All items and customers here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import wall_clock
from orderlens.operators.temporal import join_as_of, join_intervals, join_skewed
from orderlens.plans.intermediate import enrich_purchase_items
from orderlens.plans.relations import Relations
from tests.rows import basket, item_payload, purchase, raw_tables, ts


START = dt.datetime(2023, 1, 1)


@pytest.fixture
def shuffled(spark):
    """Joins of small tables run as they do with large ones: shuffled, and cut from 16 kB on."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16384",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16384"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def milk_lines(spark, n, files):
    """One line of milk an hour."""
    return spark.range(0, n, 1, files).select(F.concat(F.lit("l"), "id").alias("line"), F.lit("milk").alias("item_key"),
                                              (F.lit("2023-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours="id")).alias("at"))


def test_largest_task_stays_level_as_one_item_grows(spark, shuffled):
    labels = spark.createDataFrame([("milk", "Dairy"), ("tea", "Drinks")], "__key string, category string")

    def largest_task(n, files):
        joined = join_skewed(milk_lines(spark, n, files), labels, "item_key", "__key").withColumn("task", F.spark_partition_id())
        # A grouping by item after the join must not keep the item in one task.
        per_task = [r["count"] for r in joined.groupBy("item_key", "category", "task").count().collect()]
        assert sum(per_task) == n
        return max(per_task)

    small, large = largest_task(20_000, 10), largest_task(160_000, 80)
    assert small < 20_000 and large < 1.5 * small


def test_lines_of_one_item_are_spread_when_priced(spark, shuffled):
    rel = Relations(raw_tables(spark, purchases=[], items=[("v1", "milk", ts("2023-01-01 00:00:00"), item_payload("milk", price="1.00"))],
                               promos=[("milk", dt.date(2023, 3, 1), dt.date(2023, 3, 5), "a", Decimal("10.00"))]))
    lines = milk_lines(spark, 80_000, 40).select(
        F.md5("line").alias("purchase_key"), F.md5("line").alias("customer_key"), F.col("at").alias("time_order_received_utc"),
        F.lit(0).cast("bigint").alias("basket_position"), "item_key", F.lit(1).cast("bigint").alias("item_count"))
    priced = enrich_purchase_items(lines, rel.int_item_versions, rel.stg_promos).withColumn("task", F.spark_partition_id())
    per_task = [r["count"] for r in priced.groupBy("item_key", "unit_base_price", "task").count().collect()]
    assert sum(per_task) == 80_000
    assert max(per_task) < 40_000


def test_versions_and_promotions_in_force(spark, shuffled):
    versions = spark.createDataFrame(
        [("milk", START, START + dt.timedelta(days=50), 1), ("milk", START + dt.timedelta(days=50), None, 2), ("tea", START, None, 3)],
        "__v_key string, valid_from_utc timestamp_ntz, valid_to_utc timestamp_ntz, price int")
    promos = spark.createDataFrame([("milk", dt.date(2023, 1, 3), dt.date(2023, 1, 5), "a"), ("milk", dt.date(2023, 1, 4), dt.date(2023, 1, 6), "b"),
                                    ("milk", dt.date(2023, 1, 1), None, "never")], "__i_key string, from date, to date, promo string")
    priced = join_as_of(milk_lines(spark, 4000, 4), versions, "item_key", F.col("at"))
    rows = join_intervals(priced, promos, "item_key", F.to_date("at"), "from", "to").collect()
    found = sorted((int(r["line"][1:]), r["price"], r["promo"] or "") for r in rows)
    expected = []
    for i in range(4000):
        day = (START + dt.timedelta(hours=i)).day if i < 24 * 31 else 31
        running = {3: ["a"], 4: ["a", "b"], 5: ["b"]}.get(day, [""])
        expected += [(i, 1 if i < 24 * 50 else 2, p) for p in running]
    assert found == sorted(expected)


def test_lines_at_every_kind_of_change(spark):
    """Milk costs 1.00, from 5 March 06:00 on 2.00; promotions overlap on 4 March,
    and the first version also holds before its snapshot.  Bread has a promotion and no version."""
    day = lambda n: dt.date(2023, 3, n)
    rel = Relations(raw_tables(
        spark,
        purchases=[purchase(f"p{i}", "ann", when, basket(("milk", 1), ("bread", 2), ("salt", 3))) for i, when in enumerate((
            "2023-02-28 23:59:59.999", "2023-03-01 00:00:00", "2023-03-02 07:59:59.999", "2023-03-02 08:00:00", "2023-03-04 00:00:00",
            "2023-03-04 23:59:59.999", "2023-03-05 05:59:59.999", "2023-03-05 06:00:00", "2023-03-06 00:00:00"))],
        items=[("v1", "milk", ts("2023-03-02 08:00:00"), item_payload("milk", price="1.00")),
               ("v2", "milk", ts("2023-03-05 06:00:00"), item_payload("milk", price="2.00"))],
        promos=[("milk", day(1), day(5), "a", Decimal("10.00")), ("milk", day(4), day(6), "b", Decimal("50.00")),
                ("milk", day(1), None, "open", Decimal("90.00")), ("bread", day(4), day(5), "c", None)]))
    lines = {}
    for r in rel.int_purchase_items_enriched.collect():
        value = r["calculated_line_value_after_discount"]
        lines.setdefault((r["item_key"], r["purchase_key"]), []).append((None if value is None else float(value), r["promo_type"]))
    milk = [sorted(lines["milk", f"p{i}"], key=str) for i in range(9)]
    assert milk == [[(1.0, None)], [(0.9, "a")], [(0.9, "a")], [(0.9, "a")], [(0.5, "b"), (0.9, "a")],
                    [(0.5, "b"), (0.9, "a")], [(0.5, "b")], [(1.0, "b")], [(2.0, None)]]
    assert [lines["bread", f"p{i}"] for i in range(9)] == [[(None, "c" if i in (4, 5) else None)] for i in range(9)]
    assert all(lines["salt", f"p{i}"] == [(None, None)] for i in range(9))


def test_times_are_the_same_in_any_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        got = spark.range(1).select(wall_clock(dt.date(2023, 1, 1)).cast("string").alias("a"),
                                    wall_clock(dt.datetime(1900, 1, 1, 2, 3)).cast("string").alias("b")).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert tuple(got) == ("2023-01-01 00:00:00", "1900-01-01 02:03:00")
