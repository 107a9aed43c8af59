"""First baskets, repeats and price coverage of one small shop, worked out by hand.

All customers, items and orders here are made up for the test.  Milk is half
price in February and cheaper in December; jam, which has no price, is on offer
in February.

* Ann starts with milk on offer and tea, and is back on the last day of her return window.
* Bob starts without an offer and is back one day too late, then once more.
* Cid starts in December, when no return window fits into the year, and is back the next day.
* Dee starts with offers only; the same order comes again three minutes later.
* Eve's first basket is empty.  Fay orders once.  One order names no customer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.plans import reports
from orderlens.plans.relations import Relations, publish_views
from tests.rows import basket, item_payload, purchase, raw_tables, ts

FEB, MAR, DEC = dt.date(2023, 2, 1), dt.date(2023, 3, 1), dt.date(2023, 12, 1)


@pytest.fixture(scope="module")
def shop(spark):
    start = ts("2022-01-01 00:00:00")
    offers = basket(("milk", 1), ("jam", 1))
    rel = Relations(raw_tables(
        spark,
        purchases=[purchase("a1", "ann", "2023-02-10 10:00:00", basket(("milk", 2), ("tea", 1)), "3.0000"),
                   purchase("a2", "ann", "2023-03-12 23:00:00", basket(("tea", 4)), "8.0000"),
                   purchase("b1", "bob", "2023-02-11 10:00:00", basket(("tea", 1)), "2.0000"),
                   purchase("b2", "bob", "2023-03-14 01:00:00", basket(("milk", 1)), "1.0000"),
                   purchase("b3", "bob", "2023-06-01 10:00:00", basket(("tea", 1)), "2.0000"),
                   purchase("c1", "cid", "2023-12-05 10:00:00", basket(("milk", 3)), "2.4000"),
                   purchase("c2", "cid", "2023-12-06 10:00:00", basket(("milk", 1)), "0.8000"),
                   purchase("d1", "dee", "2023-02-12 10:00:00", offers, "5.0000"),
                   purchase("d2", "dee", "2023-02-12 10:03:00", offers, "5.0000"),
                   purchase("e1", "eve", "2023-02-01 10:00:00", "[]", "0.0000"),
                   purchase("e2", "eve", "2023-02-02 10:00:00", basket(("milk", 1)), "0.5000"),
                   purchase("f1", "fay", "2023-02-13 10:00:00", basket(("tea", 1)), "2.0000"),
                   purchase("n1", None, "2023-02-03 10:00:00", basket(("tea", 1)), "2.0000")],
        items=[("v1", "milk", start, item_payload("milk", "Dairy", "1.00")), ("v2", "tea", start, item_payload("tea", "Drinks", "2.00")),
               ("v3", "jam", start, item_payload("jam", "Dairy", None))],
        promos=[("milk", FEB, MAR, "percent_off", Decimal("50.00")), ("jam", FEB, MAR, "multi_buy", Decimal("10.00")),
                ("milk", DEC, dt.date(2023, 12, 31), None, Decimal("20.00"))]))
    return rel.replace(fct_purchases=rel.fct_purchases.persist(), fct_purchase_items=rel.fct_purchase_items.persist())


def rows(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_customers_by_offer_in_first_basket(shop):
    assert rows(reports.first_promo_summary(shop.fct_purchases, shop.fct_purchase_items, shop.params)) == [
        ("no_promo_on_first_purchase", 2, 2, 0, 0.0, 1, 50.0, 2.0, 31.0),
        ("promo_on_first_purchase", 3, 2, 2, 100.0, 3, 100.0, 2.0, 10.33)]


def test_first_months(shop):
    assert rows(reports.first_promo_monthly(shop.fct_purchases, shop.fct_purchase_items, shop.params)) == [
        (FEB, 4, 2, 50.0, 4, 2, 50.0), (DEC, 1, 1, 100.0, 0, 0, None)]


def test_kinds_of_first_offers(shop):
    assert rows(reports.first_promo_types(shop.fct_purchases, shop.fct_purchase_items, shop.params)) == [
        ("percent_off", 2, 3, 2, 2), ("Unknown", 1, 3, 0, 0), ("multi_buy", 1, 1, 1, 1)]


def test_what_follows_a_first_offer(shop):
    assert rows(reports.promo_first_followup(shop.fct_purchase_items)) == [(3, 1, 3, 1, 2, 66.67, 42.86)]
    assert rows(reports.promo_first_followup(shop.fct_purchase_items.where("customer_key = 'bob'"))) == []


def test_totals_with_and_without_repeats(shop):
    assert rows(reports.sensitivity_overall(shop.fct_purchases, shop.fct_purchase_items)) == [
        ("all_purchases", 13, 6, 33.7, 2.59, 21), ("exclude_rapid_repeat_candidates", 12, 6, 28.7, 2.39, 19)]


def test_priced_share_per_category(shop):
    assert rows(reports.price_coverage_category(shop.fct_purchase_items)) == [
        ("Dairy", 9, 7, 77.78, 12, 10, 83.33), ("Drinks", 6, 6, 100.0, 9, 9, 100.0)]


def test_relations_as_sql_views(spark, shop):
    names = publish_views(shop, "shop_")
    counts = {n.removeprefix("shop_"): spark.table(n).count() for n in names}
    assert counts == {"stg_purchase_logs": 13, "stg_item_logs": 3, "stg_promos": 3, "int_purchase_items": 15, "int_item_versions": 3,
                      "int_purchase_items_enriched": 15, "int_purchases_classified": 13, "fct_purchases": 13,
                      "fct_purchase_items": 15, "dim_item_versions": 3, "current_items": 3}
    assert rows(spark.sql("""SELECT c.item_category, sum(i.item_count) FROM shop_fct_purchase_items i
                             JOIN shop_current_items c ON c.item_key = i.item_key GROUP BY 1 ORDER BY 1""")) == [("Dairy", 12), ("Drinks", 9)]
