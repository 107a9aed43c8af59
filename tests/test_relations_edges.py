"""Edge rules of staging, the item history, the temporal joins and pricing,
on small tables built here (all keys and values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.plans import checks
from orderlens.plans.relations import Relations
from tests.rows import basket, item_payload, purchase, raw_tables, ts


def _items(rel):
    return {r["log_item_id"]: r for r in rel.stg_item_logs.collect()}


def test_item_copies_rank_positive_then_missing_then_non_positive(spark):
    items = [("l1", "i1", ts("2023-01-01 00:00:00"), item_payload("i1", price="-2.50")),
             ("l1", "i1", ts("2023-01-01 00:00:00"), item_payload("i1", price=None)),
             ("l1", "i1", ts("2023-01-01 00:00:00"), item_payload("i1", price="2.50")),
             ("l2", "i2", ts("2023-01-01 00:00:00"), item_payload("i2", price="0")),
             ("l2", "i2", ts("2023-01-01 00:00:00"), item_payload("i2", price=None))]
    rel = Relations(raw_tables(spark, items=items))
    got = _items(rel)
    assert got["l1"]["product_base_price"] == Decimal("2.50")
    assert got["l2"]["product_base_price"] is None
    assert {r["log_item_id"] for r in checks.check_positive_prices(rel).collect()} == {"l2"}


def test_bad_payload_keeps_the_row_with_nulls_and_fails_not_null(spark):
    items = [("l1", "i1", ts("2023-01-01 00:00:00"), "{bad")]
    rel = Relations(raw_tables(spark, items=items))
    row = _items(rel)["l1"]
    assert row["item_key"] == "i1" and row["item_name"] is None and row["product_base_price"] is None
    failing = {(r["relation"], r["column_name"]) for r in checks.check_not_null(rel).collect()}
    assert ("stg_item_logs", "payload_json") in failing


def test_names_prefer_english_then_german_and_prices_take_independent_maxima(spark):
    items = [("l1", "i1", ts("2023-01-01 00:00:00"), item_payload("i1", name_de="Nur Deutsch")),
             ("l2", "i2", ts("2023-01-01 00:00:00"), item_payload("i2")),
             ("l3", "i3", ts("2023-01-01 00:00:00"),
              item_payload("i3", price="1.00", vat="19", name_en="Both", name_de="Beide",
                           extra_prices=[("2.00", "7", "EUR")]))]
    got = _items(Relations(raw_tables(spark, items=items)))
    assert got["l1"]["item_name"] == "Nur Deutsch" and got["l1"]["item_name_en"] is None
    assert got["l2"]["item_name"] is None
    assert got["l3"]["item_name"] == "Both"
    assert got["l3"]["product_base_price"] == Decimal("2.00")
    assert got["l3"]["vat_rate_percentage"] == Decimal("19.00")


def test_repeated_basket_entries_merge_and_empty_baskets_give_no_lines(spark):
    rows = [purchase("p1", "c1", "2023-02-01 10:00:00", basket(("A", 1), ("B", 1), ("A", 2))),
            purchase("p2", "c1", "2023-02-02 10:00:00", "[]"),
            purchase("p3", "c1", "2023-02-03 10:00:00", '[{"item_key": "A"}, {"item_key": "A"}]')]
    rel = Relations(raw_tables(spark, purchases=rows))
    lines = {(r["purchase_key"], r["item_key"]): r for r in rel.int_purchase_items.collect()}
    assert set(lines) == {("p1", "A"), ("p1", "B"), ("p3", "A")}
    assert (lines[("p1", "A")]["item_count"], lines[("p1", "A")]["basket_position"]) == (3, 0)
    assert (lines[("p1", "B")]["item_count"], lines[("p1", "B")]["basket_position"]) == (1, 1)
    assert lines[("p3", "A")]["item_count"] is None
    assert rel.fct_purchases.count() == 3


def test_version_one_covers_earlier_purchases_and_later_versions_start_at_their_log(spark):
    items = [("l1", "A", ts("2023-03-01 00:00:00"), item_payload("A", price="1.00")),
             ("l2", "A", ts("2023-04-01 00:00:00"), item_payload("A", price="2.00"))]
    rows = [purchase("early", "c1", "2023-01-15 10:00:00", basket(("A", 1))),
            purchase("at", "c2", "2023-04-01 00:00:00", basket(("A", 1)))]
    rel = Relations(raw_tables(spark, purchases=rows, items=items))
    price = {r["purchase_key"]: r["unit_base_price"] for r in rel.fct_purchase_items.collect()}
    assert price == {"early": Decimal("1.00"), "at": Decimal("2.00")}
    versions = {r["log_item_id"]: r for r in rel.int_item_versions.collect()}
    assert versions["l1"]["valid_from_utc"] == dt.datetime(1900, 1, 1)
    assert versions["l2"]["is_current"] and not versions["l1"]["is_current"]


def test_equal_log_times_leave_the_greater_log_id_in_force(spark):
    items = [("la", "A", ts("2023-03-01 00:00:00"), item_payload("A", price="1.00")),
             ("lb", "A", ts("2023-03-01 00:00:00"), item_payload("A", price="3.00"))]
    rows = [purchase("p", "c1", "2023-03-05 10:00:00", basket(("A", 1)))]
    rel = Relations(raw_tables(spark, purchases=rows, items=items))
    assert rel.fct_purchase_items.collect()[0]["unit_base_price"] == Decimal("3.00")


def test_promotion_end_is_exclusive_and_overlaps_repeat_lines(spark):
    items = [("l1", "A", ts("2022-01-01 00:00:00"), item_payload("A", price="1.99"))]
    promos = [("A", dt.date(2023, 3, 1), dt.date(2023, 3, 8), "percent_off", Decimal("12.50")),
              ("A", dt.date(2023, 6, 1), dt.date(2023, 6, 30), "percent_off", Decimal("10.00")),
              ("A", dt.date(2023, 6, 10), dt.date(2023, 6, 20), "multi_buy", Decimal("20.00")),
              ("A", dt.date(2023, 9, 1), None, "clearance", Decimal("50.00"))]
    rows = [purchase("first_day", "c1", "2023-03-01 08:00:00", basket(("A", 3))),
            purchase("end_day", "c1", "2023-03-08 08:00:00", basket(("A", 3))),
            purchase("overlap", "c2", "2023-06-15 08:00:00", basket(("A", 1))),
            purchase("open_end", "c3", "2023-09-15 08:00:00", basket(("A", 1)))]
    rel = Relations(raw_tables(spark, purchases=rows, items=items, promos=promos))
    lines = rel.fct_purchase_items.collect()
    by_key = {}
    for r in lines:
        by_key.setdefault(r["purchase_key"], []).append(r)
    first = by_key["first_day"][0]
    assert first["is_on_promotion"]
    assert first["line_value_before_discount"] == Decimal("5.9700")
    assert first["calculated_line_value_after_discount"] == Decimal("5.2238")
    assert not by_key["end_day"][0]["is_on_promotion"]
    assert len(by_key["overlap"]) == 2
    assert not by_key["open_end"][0]["is_on_promotion"]
    dupes = {r["relation"] for r in checks.check_unique(rel).collect()}
    assert "fct_purchase_items" in dupes


def test_zero_basket_gives_null_ratios(spark):
    rows = [purchase("p", "c1", "2023-02-01 10:00:00", basket(("A", 1)), value="0.0000")]
    row = Relations(raw_tables(spark, purchases=rows)).fct_purchases.collect()[0]
    assert row["service_fee_to_basket_ratio"] is None and row["courier_cost_to_basket_ratio"] is None
    assert row["gross_order_revenue"] == Decimal("1.0000")
