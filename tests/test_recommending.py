"""Suggested items against a plain decomposition, known groups of taste, and small catalogues.

All customers and items here are made up for the test.
"""

from __future__ import annotations

import numpy as np

from orderlens.plans import recommending
from orderlens.plans.recommending import item_recommendations, item_traits, known_pairs
from orderlens.plans.relations import Relations
from tests.rows import basket, purchase, raw_tables

PAIR = "customer_key string, item_key string"


def _groups(of_a: int = 24, of_b: int = 24) -> list[tuple[str, str]]:
    """Two groups of customers with 16 items each; everybody lacks some of their group's."""
    draw = np.random.default_rng(7)
    return [(f"{group}{c:02}", f"{group}-item{i:02}") for group, size in (("a", of_a), ("b", of_b))
            for c in range(size) for i in range(16) if draw.random() < 0.88]


def test_customers_get_what_their_group_buys(spark, monkeypatch):
    pairs = _groups()
    frame = spark.createDataFrame(pairs, PAIR)
    found = {}
    for r in item_recommendations(frame, traits=2).orderBy("customer_key", "suggestion_rank").collect():
        found.setdefault(r.customer_key, []).append(tuple(r)[1:])
    assert len(found) == 48
    for customer, rows in found.items():
        items = [item for _, item, _ in rows]
        assert [rank for rank, *_ in rows] == list(range(1, 11)) and len(set(items)) == 10
        assert not {(customer, item) for item in items} & set(pairs)
        lacking = 16 - sum(c == customer for c, _ in pairs)
        assert {item[0] for item in items[:lacking]} <= {customer[0]}
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
    # The same with several blocks of customers and items.
    monkeypatch.setattr(recommending, "BLOCK", 9)
    again = {}
    for r in item_recommendations(frame, traits=2).orderBy("customer_key", "suggestion_rank").collect():
        again.setdefault(r.customer_key, []).append(tuple(r)[1:])
    assert again == found


def test_traits_are_the_leading_singular_vectors(spark):
    pairs = _groups(24, 12)
    rows = item_traits(spark.createDataFrame(pairs, PAIR), traits=2, passes=6).orderBy("item_key").collect()
    table = np.array([[(c, r.item_key) in set(pairs) for r in rows] for c in sorted({c for c, _ in pairs})], float)
    leading = np.linalg.svd(table)[2][:2].T
    traits = np.array([tuple(r)[1:] for r in rows])
    assert np.allclose(traits @ traits.T, leading @ leading.T, atol=1e-4)


def test_few_items_and_no_pairs(spark):
    pairs = [("ann", "tea"), ("ann", "milk"), ("bob", "tea"), ("eve", "tea"), ("eve", "milk"), ("eve", "rice")]
    found = {tuple(r)[:3] for r in item_recommendations(spark.createDataFrame(pairs, PAIR)).collect()}
    assert found == {("ann", 1, "rice"), ("bob", 1, "milk"), ("bob", 2, "rice")}
    assert item_recommendations(spark.createDataFrame([], PAIR)).count() == 0


def test_only_purchases_up_to_the_cutoff_are_known(spark):
    rows = [("p1", "ann", "2023-12-01 23:59:59", basket(("tea", 1), ("tea", 2))), ("p2", "ann", "2023-12-02 00:00:00", basket(("milk", 1))),
            ("p3", "ann", "2022-12-31 12:00:00", basket(("rice", 1))), ("p4", None, "2023-05-05 12:00:00", basket(("tea", 1))),
            ("p5", "bob", "2023-05-05 12:00:00", basket(("tea", 1))), ("p6", "bob", "2023-05-05 12:00:00", None)]
    rel = Relations(raw_tables(spark, purchases=[purchase(*row) for row in rows]))
    assert sorted(map(tuple, known_pairs(rel.stg_purchase_logs).collect())) == [("ann", "tea"), ("bob", "tea")]
