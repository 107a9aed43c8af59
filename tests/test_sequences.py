"""Rapid-repeat runs and customer sequences: the day-wise scan gives what walking
through the rows gives, and the edge rules hold."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from orderlens.config import Params
from orderlens.operators import sequence
from orderlens.plans.relations import Relations
from orderlens.sources.raw import load_raw
from tests.rows import basket, purchase, raw_tables, ts

def plain_flags(rows, gap=300):
    """Runs and customer numbers by walking through each group's rows in order."""
    second = lambda t: t.replace(microsecond=0)
    out = {}
    for keys, walk in ((lambda r: r["customer_key"], "customer"), (lambda r: tuple(r[c] for c in MATCH), "match")):
        groups = {}
        for r in sorted(rows, key=lambda r: (r["time_order_received_utc"], r["purchase_key"])):
            groups.setdefault(keys(r), []).append(r)
        for group in groups.values():
            run = []
            for i, r in enumerate(group):
                mine = out.setdefault(r["purchase_key"], {})
                prev = group[i - 1] if i else None
                if walk == "customer":
                    mine["number"] = i + 1
                    mine["previous"] = prev and prev["time_order_received_utc"]
                    continue
                since = prev and (second(r["time_order_received_utc"]) - second(prev["time_order_received_utc"])).total_seconds()
                run = run + [r] if prev and since <= gap else [r]
                mine.update(since=since, matched=prev and prev["purchase_key"], place=len(run))
                for other in run:
                    out[other["purchase_key"]]["size"] = len(run)
    return out


MATCH = ["customer_key", "total_basket_value", "service_fee", "courier_base_fee", "delivery_distance_line_meters",
         "item_basket_description_raw"]


@pytest.mark.parametrize("large_account", [0, 1000, sequence.LARGE_ACCOUNT])
@pytest.mark.parametrize("folder", ["odd_dir", "long_runs"])
def test_sequences_equal_walking_through_the_rows(spark, request, monkeypatch, folder, large_account):
    monkeypatch.setattr(sequence, "LARGE_ACCOUNT", large_account)
    if folder == "long_runs":
        # Repeats every 4 minutes over several days, with two breaks; another order in between.
        b = basket(("i1", 1))
        start = ts("2023-03-01 22:00:00")
        times = [start + dt.timedelta(minutes=4 * i + (30 if i > 500 else 0) + (9 if i > 900 else 0)) for i in range(1300)]
        raw = raw_tables(spark, purchases=[purchase(f"p{i:04d}", "c1" if i % 2 else None, str(t), b) for i, t in enumerate(times)]
                         + [purchase(f"q{i:04d}", "c1", str(t), b) for i, t in enumerate(times)])
    else:
        raw = load_raw(spark, request.getfixturevalue(folder))
    rows = [r.asDict() for r in Relations(raw).int_purchases_classified.collect()]
    if folder == "odd_dir":  # the match compares baskets by content, so rows with other layouts are left to other tests
        rows = [{**r, "item_basket_description_raw": signature(r["item_basket_description_raw"])} for r in rows]
    expected = plain_flags(rows)
    for r in rows:
        want = expected[r["purchase_key"]]
        assert (r["customer_purchase_number_in_period"], r["previous_customer_purchase_time_utc"]) == (want["number"], want["previous"])
        assert (r["seconds_since_matching_purchase"], r["previous_matching_purchase_key"]) == (want["since"], want["matched"])
        assert (r["rapid_repeat_sequence_number"], r["rapid_repeat_group_size"]) == (want["place"], want["size"]), r


def signature(text):
    """Basket text without its layout; text that does not parse matches as no basket."""
    try:
        return str([(e.get("item_key"), e.get("item_count")) for e in json.loads(text)])
    except (TypeError, ValueError):
        return None


def _classified(spark, purchases, params=Params()):
    rel = Relations(raw_tables(spark, purchases=purchases), params)
    return {r["purchase_key"]: r for r in rel.int_purchases_classified.collect()}


def test_runs_chain_and_break_after_the_gap(spark):
    b = basket(("i1", 1))
    rows = [purchase("p0", "c1", "2023-03-01 10:00:00", b), purchase("p1", "c1", "2023-03-01 10:05:00", b),
            purchase("p2", "c1", "2023-03-01 10:10:00", b), purchase("p3", "c1", "2023-03-01 10:25:01", b)]
    out = _classified(spark, rows)
    assert [out[k]["rapid_repeat_group_size"] for k in ("p0", "p1", "p2", "p3")] == [3, 3, 3, 1]
    assert [out[k]["rapid_repeat_sequence_number"] for k in ("p0", "p1", "p2", "p3")] == [1, 2, 3, 1]
    assert [out[k]["is_rapid_repeat_candidate"] for k in ("p0", "p1", "p2", "p3")] == [False, True, True, False]
    assert out["p3"]["seconds_since_matching_purchase"] == 901
    assert out["p1"]["previous_matching_purchase_key"] == "p0"


def test_seconds_count_boundaries_crossed(spark):
    b = basket(("i1", 1))
    out = _classified(spark, [purchase("a", "c1", "2023-05-01 10:00:00.900", b),
                              purchase("b", "c1", "2023-05-01 10:05:01.100", b)])
    assert out["b"]["seconds_since_matching_purchase"] == 301
    assert not out["b"]["is_rapid_repeat_candidate"]


def test_entry_order_matters_but_layout_and_key_order_do_not(spark):
    compact = '[{"item_key":"i1","item_count":1},{"item_key":"i2","item_count":2}]'
    spaced = '[{"item_count": 1, "item_key": "i1"}, {"item_count": 2, "item_key": "i2"}]'
    swapped = basket(("i2", 2), ("i1", 1))
    out = _classified(spark, [purchase("a", "c1", "2023-05-01 10:00:00", spaced),
                              purchase("b", "c1", "2023-05-01 10:01:00", compact),
                              purchase("c", "c1", "2023-05-01 10:02:00", swapped)])
    assert out["b"]["previous_matching_purchase_key"] == "a"
    assert out["c"]["previous_matching_purchase_key"] is None


def test_lifecycle_counts_calendar_days_and_restarts_at_period(spark):
    b = basket(("i1", 1))
    out = _classified(spark, [purchase("old", "c1", "2022-12-31 12:00:00", b),
                              purchase("a", "c1", "2023-06-01 23:59:00", b, value="1.0000"),
                              purchase("b", "c1", "2023-06-02 00:01:00", b, value="2.0000")])
    assert "old" not in out
    assert out["a"]["is_first_observed_purchase_in_period"]
    assert out["b"]["customer_purchase_number_in_period"] == 2
    assert out["b"]["days_since_previous_purchase"] == 1


def test_latest_version_wins_even_across_the_period_end(spark):
    b = basket(("i1", 1))
    rel = Relations(raw_tables(spark, purchases=[purchase("k", "c1", "2023-12-31 23:00:00", b),
                                                 purchase("k", "c1", "2024-01-01 00:30:00", "[]")]))
    assert rel.int_purchases_classified.count() == 0
    assert rel.stg_purchase_logs.collect()[0]["item_basket_description_raw"] == "[]"


def test_purchases_of_ordinary_customers_are_shuffled_once_for_all_sequences(spark):
    b = basket(("i1", 1))
    rel = Relations(raw_tables(spark, purchases=[purchase(f"p{i}", f"c{i % 7}", f"2023-03-{1 + i % 28:02d} 10:00:00", b) for i in range(99)]))
    classified = rel.int_purchases_classified
    assert len(classified.collect()) == 99
    final = classified._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in final.splitlines() if " Exchange hashpartitioning(" in line]
    # One by purchase to find its latest version, one by customer, and the customers' counts.
    assert 2 <= len(shuffles) <= 3, final


def test_sequences_do_not_carry_the_basket_text_when_it_is_not_asked_for(spark):
    fact = Relations(raw_tables(spark, purchases=[purchase("p", "c", "2023-03-01 10:00:00", basket(("i1", 1)))])).fct_purchases
    plan = fact._jdf.queryExecution().optimizedPlan().toString().split("LeftAnti")[0].splitlines()
    windows = [i for i, line in enumerate(plan) if "Window [" in line]
    assert windows
    assert not [line for line in plan[:windows[-1] + 1] if "item_basket_description" in line]
