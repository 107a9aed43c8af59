"""Report rules on small tables built here (all keys and values are made up):
missing quarters, retention windows, pair metrics, thresholds, empty cohorts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.plans import checks, reports, validation
from orderlens.plans.relations import Relations
from tests.rows import basket, item_payload, purchase, raw_tables, ts

ITEMS = [("l" + k, k, ts("2022-06-01 00:00:00"), item_payload(k, category="Cat" + k, price="1.00", name_en="N" + k))
         for k in ("A", "B", "C", "D", "E")]


def test_missing_quarter_is_null_in_growth_and_zero_in_stable_growth(spark):
    rows = [purchase("p1", "c1", "2023-11-01 10:00:00", basket(("A", 5)))]
    rel = Relations(raw_tables(spark, purchases=rows, items=ITEMS))
    growth = reports.category_growth(rel.fct_purchase_items, rel.current_items).collect()[0]
    assert growth["q1_units"] is None and growth["q4_units"] == 5 and growth["units_absolute_change"] is None
    drivers = reports.product_growth_drivers(rel.fct_purchase_items).collect()[0]
    assert (drivers["q1_units"], drivers["units_absolute_change"], drivers["units_change_pct"]) == (None, 5, None)
    stable = validation.stable_product_growth(rel.fct_purchase_items, rel.current_items).collect()[0]
    assert (stable["q1_units"], stable["q4_units"], stable["units_absolute_change"]) == (0, 5, 5)


def test_thirty_day_return_and_cutoff(spark):
    rows = [purchase("a1", "ca", "2023-12-01 10:00:00", basket(("A", 1))),
            purchase("a2", "ca", "2023-12-31 10:00:00", basket(("B", 1))),
            purchase("b1", "cb", "2023-12-02 10:00:00", basket(("A", 1))),
            purchase("b2", "cb", "2023-12-03 10:00:00", basket(("B", 1)))]
    rel = Relations(raw_tables(spark, purchases=rows, items=ITEMS))
    got = {r["customer_key"]: r for r in reports.customer_purchase_summary(rel.fct_purchases).collect()}
    assert got["ca"]["eligible_30d"] and got["ca"]["returned_within_30d"]
    assert not got["cb"]["eligible_30d"] and not got["cb"]["returned_within_30d"]
    assert got["cb"]["days_to_second_purchase"] == 1


def test_pair_metrics_and_threshold(spark):
    # N = 100 purchases; A in 40, B in 50, both in 20; C and D share 19.
    rows, n = [], 0

    def add(*keys):
        nonlocal n
        rows.append(purchase(f"p{n:03d}", f"c{n:03d}", "2023-05-01 10:00:00", basket(*[(k, 1) for k in keys])))
        n += 1
    for _ in range(20):
        add("A", "B")
    for _ in range(20):
        add("A")
    for _ in range(30):
        add("B")
    for _ in range(19):
        add("C", "D")
    for _ in range(11):
        add("E")
    rel = Relations(raw_tables(spark, purchases=rows, items=ITEMS))
    got = reports.product_pairs(rel.fct_purchase_items, rel.fct_purchases, rel.current_items).collect()
    assert len(got) == 1
    p = got[0]
    assert (p["item_a_key"], p["item_b_key"], p["pair_purchases"]) == ("A", "B", 20)
    assert (p["support_pct"], p["confidence_a_to_b_pct"], p["confidence_b_to_a_pct"], p["lift"]) == (20.0, 50.0, 40.0, 1.0)
    assert p["item_a_name"] == "NA" and p["item_b_category"] == "CatB"
    pairs = {(r["item_a_key"], r["item_b_key"]): r["pair_purchases"]
             for r in reports.item_pair_counts(rel.fct_purchase_items).collect()}
    assert pairs == {("A", "B"): 20, ("C", "D"): 19}


def test_promoted_first_items_need_five_customers_and_empty_cohort_gives_no_row(spark):
    promos = [("A", dt.date(2023, 1, 1), dt.date(2023, 2, 1), "percent_off", Decimal("10.00")),
              ("B", dt.date(2023, 1, 1), dt.date(2023, 2, 1), " multi_buy ", Decimal("10.00"))]
    rows = [purchase(f"a{i}", f"ca{i}", "2023-01-10 10:00:00", basket(("A", 1))) for i in range(4)]
    rows += [purchase(f"b{i}", f"cb{i}", "2023-01-10 10:00:00", basket(("B", 2))) for i in range(5)]
    rel = Relations(raw_tables(spark, purchases=rows, items=ITEMS, promos=promos))
    got = reports.first_promo_products(rel.fct_purchases, rel.fct_purchase_items, rel.current_items).collect()
    assert [(r["item_key"], r["first_observed_customers_buying_promo_item"], r["promo_units_on_first_purchases"])
            for r in got] == [("B", 5, 10)]
    types = {r["promo_type"] for r in reports.first_promo_types(rel.fct_purchases, rel.fct_purchase_items).collect()}
    assert types == {"percent_off", "multi_buy"}
    no_promo = Relations(raw_tables(spark, purchases=rows, items=ITEMS))
    assert reports.promo_first_followup(no_promo.fct_purchase_items).count() == 0


def test_reconciliation_tolerance_is_inclusive(spark):
    items = [("lA", "A", ts("2022-06-01 00:00:00"), item_payload("A", price="1.00"))]
    rows = [purchase("ok", "c1", "2023-05-01 10:00:00", basket(("A", 1)), value="1.0001"),
            purchase("bad", "c2", "2023-05-01 10:00:00", basket(("A", 1)), value="1.0002"),
            purchase("empty", "c3", "2023-05-01 10:00:00", "[]", value="9.0000")]
    rel = Relations(raw_tables(spark, purchases=rows, items=items))
    got = checks.check_reconciliation(rel).collect()
    assert [(r["purchase_key"], r["difference"]) for r in got] == [("bad", Decimal("0.0002"))]


def test_sensitivity_law_all_equals_clean_plus_candidates(spark, sf_small):
    from orderlens.sources.raw import load_raw
    rel = Relations(load_raw(spark, sf_small))
    for r in reports.sensitivity_category(rel.fct_purchase_items).collect():
        assert r["all_units"] == r["clean_units"] + r["candidate_units"]
        assert r["all_purchases"] == r["clean_purchases"] + r["candidate_purchases"]
    overall = {r["scenario"]: r for r in reports.sensitivity_overall(rel.fct_purchases, rel.fct_purchase_items).collect()}
    for col in ("purchases", "customers", "units"):
        assert overall["exclude_rapid_repeat_candidates"][col] <= overall["all_purchases"][col]
