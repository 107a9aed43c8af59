"""Laws that hold between relations and reports on the regular tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.plans import reports, validation
from orderlens.plans.relations import Relations
from orderlens.sources.raw import load_raw


@pytest.fixture(scope="module")
def rel(spark, sf_medium):
    return Relations(load_raw(spark, sf_medium))


def test_one_first_purchase_per_customer_and_one_current_version_per_item(rel):
    firsts = (rel.fct_purchases.where(F.col("customer_key").isNotNull())
              .groupBy("customer_key").agg(F.count_if("is_first_observed_purchase_in_period").alias("n")))
    assert firsts.where(F.col("n") != 1).count() == 0
    current = (rel.dim_item_versions.where(F.col("item_key").isNotNull())
               .groupBy("item_key").agg(F.count_if("is_current").alias("n")))
    assert current.where(F.col("n") != 1).count() == 0


def test_stable_category_growth_is_a_projection_of_category_growth(rel):
    full = reports.category_growth(rel.fct_purchase_items, rel.current_items)
    stable = validation.stable_category_growth(rel.fct_purchase_items, rel.current_items)
    assert sorted(map(tuple, full.select(*stable.columns).collect()), key=str) == \
        sorted(map(tuple, stable.collect()), key=str)


def test_item_facts_carry_their_purchase_flags_and_dates(rel):
    joined = rel.fct_purchase_items.alias("i").join(rel.fct_purchases.alias("p"), "purchase_key")
    mismatched = joined.where(~F.col("i.is_rapid_repeat_candidate").eqNullSafe(F.col("p.is_rapid_repeat_candidate"))
                              | ~F.col("i.order_month").eqNullSafe(F.col("p.order_month"))
                              | ~F.col("i.customer_purchase_number_in_period")
                              .eqNullSafe(F.col("p.customer_purchase_number_in_period")))
    assert mismatched.count() == 0
    assert rel.fct_purchase_items.join(rel.fct_purchases, "purchase_key", "left_anti").count() == 0
