"""Approximate reach stays within its error bound of the exact counts, and the
fact for another period starts its sequences there."""

from __future__ import annotations

from orderlens import jobs
from tests.rows import basket, purchase, raw_tables


def _within_bound(estimate: float, exact: int) -> bool:
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_fact_for_another_period_by_hand(spark, tmp_path):
    """Purchases made up for the test; sequences and repeats start again with the period."""
    tea = basket(("tea", 1))
    raw = raw_tables(spark, purchases=[
        purchase("early", "ann", "2023-06-30 23:58:00", tea), purchase("start", "ann", "2023-07-01 00:00:00", tea),
        purchase("again", "ann", "2023-07-01 00:04:00", tea), purchase("last", "ann", "2024-01-31 23:59:59", tea),
        purchase("after", "ann", "2024-02-01 00:00:00", tea), purchase("moved", "bob", "2023-07-02 10:00:00", tea),
        purchase("moved", "bob", "2024-02-02 10:00:00", tea)])
    for name in ("purchase_logs", "item_logs", "promos"):
        getattr(raw, name).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.purchase_key: (r.customer_purchase_number_in_period, r.days_since_previous_purchase, r.is_rapid_repeat_candidate,
                              r.rapid_repeat_group_size) for r in jobs.fct_purchases_for_period(spark, str(tmp_path)).collect()}
    assert found == {"start": (1, None, False, 2), "again": (2, 0, True, 2), "last": (3, 214, False, 1)}
