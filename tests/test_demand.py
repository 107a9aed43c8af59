"""Promotion uplift, demand forecast and return scores on rows worked out by hand.

All purchases and promotions here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.plans.demand import daily_units, item_demand_forecast, promotion_uplift
from orderlens.plans.relations import Relations
from orderlens.plans.returning import customer_return_scores
from tests.rows import basket, purchase, raw_tables

DAY = dt.date.fromisoformat


def test_uplift_leaves_other_promotions_out_of_the_baseline(spark):
    promo = lambda start, end, kind="sale", pct="10.00", item="tea": (item, DAY(start), end and DAY(end), kind, Decimal(pct))
    sold = [("2023-03-01", 3), ("2023-03-09", 100), ("2023-03-10", 4), ("2023-03-11", 6), ("2023-03-12", 50), ("2022-12-31", 9)]
    rel = Relations(raw_tables(spark, purchases=[
        *(purchase(f"p{i}", "ann", f"{day} 12:00:00", basket(("tea", n), ("milk", 1))) for i, (day, n) in enumerate(sold)),
        purchase("q", "bob", "2023-03-10 08:00:00", basket(("tea", 1)))],
        promos=[promo("2023-03-10", "2023-03-12"), promo("2023-03-10", "2023-03-12"),  # the same row twice
                promo("2023-03-09", "2023-03-11", "other"), promo("2023-03-10", None), promo("2023-03-10", "2023-03-10"),
                promo("2022-12-30", "2023-01-02"), promo("2023-12-31", "2024-02-01", item="never bought")]))
    found = {(r.item_key, r.promo_start_date.isoformat()): tuple(r)[5:]
             for r in promotion_uplift(daily_units(rel.stg_purchase_logs), rel.stg_promos).collect()}
    assert found == {
        ("tea", "2023-03-10"): (2, 11, 27, 3, 4850.0),    # 11/2 against 3/27; the 9th is another promotion's
        ("tea", "2023-03-09"): (2, 105, 28, 3, 48900.0),  # 105/2 against 3/28
        ("tea", "2022-12-30"): (1, 0, 0, 0, None),
        ("never bought", "2023-12-31"): (1, 0, 28, 0, None)}


def test_forecast_follows_level_and_weekday(spark):
    """Tea sells on Mondays only, milk stopped early; nothing after the cutoff counts."""
    mondays = [dt.date(2023, 10, 9) + dt.timedelta(weeks=n) for n in range(8)]
    rows = [("tea", day, 7) for day in mondays] + [("milk", dt.date(2023, 2, 1), 50), (None, mondays[0], 3), ("tea", dt.date(2023, 12, 4), 900),
                                                   ("new", dt.date(2023, 12, 2), 5)]
    units = spark.createDataFrame(rows, "item_key string, order_date date, units long")
    found = {(r.item_key, r.forecast_date): r.predicted_units for r in item_demand_forecast(units, memory=1.0).collect()}
    days = [dt.date(2023, 12, 2) + dt.timedelta(days=n) for n in range(30)]
    assert set(found) == {(item, day) for item in ("tea", "milk") for day in days}
    assert all(found["tea", day] == pytest.approx(7.0 if day.weekday() == 0 else 0.0) and found["milk", day] == 0 for day in days)
    assert item_demand_forecast(units.limit(0)).count() == 0


def test_scores_rank_regular_customers_first(spark):
    rows = []
    for i in range(40):  # half order every week, half once, at different times
        days = range(i % 7, 335, 7) if i % 2 else [100 + 5 * i]
        rows += [(f"c{i}", dt.date(2023, 1, 1) + dt.timedelta(days=d)) for d in days]
    rows.append((None, dt.date(2023, 5, 5)))
    score = lambda extra: {r.customer_key: tuple(r)[1:] for r in customer_return_scores(
        spark.createDataFrame(rows + extra, "customer_key string, order_date date")).collect()}
    found = score([])
    assert len(found) == 40 and found["c0"][:2] == (1, 234)
    assert min(v[2] for k, v in found.items() if int(k[1:]) % 2) > max(v[2] for k, v in found.items() if int(k[1:]) % 2 == 0)
    assert score([("c0", dt.date(2023, 12, 5)), ("late", dt.date(2023, 12, 2))]) == found
    assert customer_return_scores(spark.createDataFrame([("a", dt.date(2023, 11, 30))], "customer_key string, order_date date")).first()[1:] == (1, 1, 0.5)


def test_return_scores_read_the_purchases_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(f"c{i}", dt.date(2023, 1, 1) + dt.timedelta(days=d)) for i in range(20) for d in (range(i, 335, 7) if i % 2 else [100 + 5 * i])]
    purchases = spark.createDataFrame(rows, "customer_key string, order_date date")
    customer_return_scores(purchases.mapInArrow(seen, purchases.schema)).collect()
    assert read.value == len(rows)
