"""Cohort retention and the facts without rapid repeats, on rows worked out by hand.

All purchases here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.plans.dedup import build_deduplicated_facts
from orderlens.plans.relations import Relations
from orderlens.plans.retention import cohort_retention
from tests.rows import basket, purchase, raw_tables

TEA = basket(("tea", 1), ("milk", 2))


def test_cohorts_by_hand(spark):
    rel = Relations(raw_tables(spark, purchases=[
        purchase("a1", "ann", "2023-10-05 10:00:00", TEA, "10.0000"), purchase("a2", "ann", "2023-12-05 10:00:00", TEA, "5.5000"),
        purchase("b1", "bob", "2023-10-31 23:59:59", TEA, None), purchase("c1", "cy", "2023-12-01 00:00:00", TEA, "1.0000"),
        purchase("n1", None, "2023-11-01 00:00:00", TEA), purchase("o1", "bob", "2022-12-31 10:00:00", TEA)]))
    got = [tuple(r) for r in cohort_retention(rel.fct_purchases).collect()]
    oct_, nov, dec = (dt.date(2023, m, 1) for m in (10, 11, 12))
    assert got == [(oct_, oct_, 0, 2, 2, 100.0, 2, Decimal("10.0000")), (oct_, nov, 1, 2, 0, 0.0, 0, Decimal("0.0000")),
                   (oct_, dec, 2, 2, 1, 50.0, 1, Decimal("5.5000")), (dec, dec, 0, 1, 1, 100.0, 1, Decimal("1.0000"))]


def test_facts_without_repeats_by_hand(spark, tmp_path):
    rel = Relations(raw_tables(spark, purchases=[
        purchase("p1", "ann", "2023-03-01 10:00:00", TEA), purchase("p2", "ann", "2023-03-01 10:04:00", TEA),
        purchase("p3", "ann", "2023-03-01 10:08:00", TEA), purchase("p4", "ann", "2023-03-03 10:00:00", TEA),
        purchase("p5", "bob", "2023-03-03 10:00:00", "[]")]))
    fact = build_deduplicated_facts(rel, str(tmp_path / "out"))
    got = {r.purchase_key: (r.customer_purchase_number_in_period, r.days_since_previous_purchase, r.rapid_repeat_group_size, r.item_rows)
           for r in fact.collect()}
    assert got == {"p1": (1, None, 3, 2), "p4": (2, 2, 1, 2), "p5": (1, None, 1, 0)}
    removed = spark.read.parquet(str(tmp_path / "out" / "removed")).collect()
    assert {(r.purchase_key, r.kept_purchase_key) for r in removed} == {("p2", "p1"), ("p3", "p1")}
    items = spark.read.parquet(str(tmp_path / "out" / "fct_purchase_items"))
    assert items.count() == 4 and items.where("customer_purchase_number_in_period = 2").count() == 2
