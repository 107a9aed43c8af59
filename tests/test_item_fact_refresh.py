"""The purchase-item fact kept by batches equals one computed over all rows at once.

All purchases, items and promotions here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.plans.relations import Relations
from orderlens.streaming.item_fact import IncrementalPurchaseItems
from tests.rows import basket, item_payload, purchase, raw_tables, ts


def _snapshot(log_id, item, when, **payload):
    return (log_id, item, ts(when), item_payload(item, **payload))


def _promo(item, start, end, pct="10.00"):
    return (item, dt.date.fromisoformat(start), end and dt.date.fromisoformat(end), "sale", Decimal(pct))


BATCHES = [
    {"purchases": [purchase("p1", "ann", "2023-03-01 10:00:00", basket(("tea", 2), ("milk", 1))),
                   purchase("p2", "ann", "2023-05-01 10:00:00", basket(("tea", 1))),
                   purchase("p3", "bob", "2023-05-01 11:00:00", basket(("rice", 4), ("tea", 1)))],
     "items": [_snapshot("s1", "tea", "2023-01-01 00:00:00", price="2.00")],
     "promos": [_promo("tea", "2023-05-01", "2023-05-02")]},
    # A late snapshot between the orders, the first one of another item, and promotions that repeat a line.
    {"items": [_snapshot("s2", "tea", "2023-04-01 00:00:00", price="3.00", category="Drinks"),
               _snapshot("s3", "rice", "2023-11-01 00:00:00", price="1.00")],
     "promos": [_promo("tea", "2023-05-01", "2023-05-02"), _promo("milk", "2023-02-01", "2023-04-01"),
                _promo("milk", "2023-03-01", "2023-03-02", "50.00"), _promo("rice", "2023-05-01", None)]},
    # A corrected purchase, one that leaves the year, an earlier one of a known customer, and a log id that moves to another item.
    {"purchases": [purchase("p1", "ann", "2023-03-01 10:00:01", basket(("milk", 5))),
                   purchase("p3", "bob", "2024-01-01 00:00:00", basket(("rice", 4))),
                   purchase("p0", "ann", "2023-02-01 10:00:00", basket(("rice", 1), ("tea", 7)))],
     "items": [_snapshot("s2", "milk", "2023-04-02 00:00:00", price="4.00")]},
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_fact_equals_a_full_rebuild(spark, tmp_path, order):
    engine = IncrementalPurchaseItems(spark, str(tmp_path))
    for number, i in enumerate(order):
        raw = raw_tables(spark, **BATCHES[i])
        if number == 1:  # as after a stop between the purchases and the lines of a batch
            engine.purchases.apply(raw.purchase_logs, number)
        assert engine.apply(raw.purchase_logs, raw.item_logs, raw.promos, number)
        if number == 1:
            engine.compact()
            assert not engine.apply(raw.purchase_logs, raw.item_logs, raw.promos, number)
        so_far = {t: [row for j in order[:number + 1] for row in BATCHES[j].get(t, [])] for t in ("purchases", "items", "promos")}
        expected = Relations(raw_tables(spark, **so_far)).fct_purchase_items
        assert engine.fact().schema.names == expected.schema.names
        assert _rows(engine.fact()) == _rows(expected)
    prices = {(r.purchase_key, r.item_key): str(r.unit_base_price) for r in engine.fact().collect()}
    assert prices == {("p0", "tea"): "2.00", ("p0", "rice"): "1.00", ("p1", "milk"): "4.00", ("p2", "tea"): "2.00"}
