"""Each kind of check fails on corrupted input, so no check passes only
because both sides are empty (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from orderlens.plans import checks
from orderlens.plans.relations import Relations
from orderlens.sources.raw import load_raw
from tests.rows import basket, item_payload, purchase, raw_tables, ts


def test_clean_declared_checks_pass_where_the_data_allows(spark, sf_small):
    rel = Relations(load_raw(spark, sf_small))
    summary = checks.check_summary(rel).collect()
    assert len(summary) == 110
    assert len({(r["relation"], r["check_type"], r["column_name"]) for r in summary}) == 110
    by_type = {}
    for r in summary:
        by_type.setdefault(r["check_type"], 0)
        by_type[r["check_type"]] += 1
    assert by_type == {"not_null": 77, "unique": 9, "accepted_values": 16, "relationships": 4,
                       "period_bounds": 2, "positive_prices": 1, "reconciliation": 1}
    failures = {(r["relation"], r["check_type"], r["column_name"]): r["failures"] for r in summary}
    assert failures[("fct_purchases", "period_bounds", "order_date")] == 0
    assert failures[("fct_purchases", "unique", "purchase_key")] == 0


def test_corrupted_inputs_fail_each_kind(spark):
    items = [("l1", "A", ts("2022-06-01 00:00:00"), item_payload("A", currency="eur")),
             ("l2", None, ts("2022-06-01 00:00:00"), item_payload(None, price="0"))]
    rows = [purchase("p1", None, "2023-05-01 10:00:00", basket(("A", 1), ("GHOST", 1))),
            purchase("p2", "c2", "2023-05-02 10:00:00", "[{broken")]
    rel = Relations(raw_tables(spark, purchases=rows, items=items))
    nulls = {(r["relation"], r["column_name"]) for r in checks.check_not_null(rel).collect()}
    assert ("stg_purchase_logs", "customer_key") in nulls
    assert ("stg_purchase_logs", "item_basket_json") in nulls
    assert ("int_item_versions", "item_key") in nulls
    bad = {(r["relation"], r["column_name"], r["bad_value"]) for r in checks.check_accepted_values(rel).collect()}
    assert bad == {("int_item_versions", "currency", "eur")}
    orphans = {(r["relation"], r["orphan_value"]) for r in checks.check_relationships(rel).collect()}
    assert ("int_purchase_items", "GHOST") in orphans
    assert {r["log_item_id"] for r in checks.check_positive_prices(rel).collect()} == {"l2"}
    summary = {(r["relation"], r["check_type"], r["column_name"]): r["failures"]
               for r in checks.check_summary(rel).collect()}
    assert summary[("int_item_versions", "accepted_values", "currency")] == 1
    assert summary[("int_purchase_items", "relationships", "item_key")] == 1


def test_period_bounds_and_uniqueness_fail_on_corrupted_facts(spark):
    rows = [purchase("p1", "c1", "2023-05-01 10:00:00", basket(("A", 1)))]
    rel = Relations(raw_tables(spark, purchases=rows))
    shifted = rel.fct_purchases.withColumn("order_date", F.lit(dt.date(2024, 1, 1)))
    doubled = rel.fct_purchases.unionByName(rel.fct_purchases)
    broken = rel.replace(fct_purchases=shifted.unionByName(doubled))
    bounds = checks.check_period_bounds(broken).collect()
    assert [(r["relation"], r["row_key"]) for r in bounds] == [("fct_purchases", "p1")]
    dupes = [r for r in checks.check_unique(broken).collect() if r["relation"] == "fct_purchases"]
    assert [(r["key_value"], r["occurrences"]) for r in dupes] == [("p1", 3)]


def test_accepted_values_read_each_relation_once(spark, monkeypatch):
    rel, read = Relations(raw_tables(spark)), []
    monkeypatch.setattr(rel, "relation", lambda name: read.append(name) or getattr(rel, name))
    checks.check_accepted_values(rel)
    assert len(read) == len(set(read)) == 5
