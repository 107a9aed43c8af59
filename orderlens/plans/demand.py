"""Daily item demand: what promotions changed in it, and a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import Params
from orderlens.functions.numeric import ratio
from orderlens.plans.intermediate import in_period, purchase_items

PROMOTION = ["item_key", "promo_start_date", "promo_end_date", "promo_type", "discount_percentage"]


def daily_units(stg_purchases: DataFrame, params: Params = Params()) -> DataFrame:
    """Units of every item on each day of the period it was bought on; a missing count adds none."""
    lines = purchase_items(in_period(stg_purchases, "time_order_received_utc", params))
    return (lines.groupBy("item_key", F.to_date("time_order_received_utc").alias("order_date"))
            .agg(F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("units")))


def promotion_uplift(units: DataFrame, promos: DataFrame, params: Params = Params(), baseline_days: int = 28) -> DataFrame:
    """Mean daily units of every promotion's item while it ran, against the days before it.

    The baseline leaves out days on which any promotion of the item was in
    force.  A promotion counts once however often its row is repeated, and only
    with its days in the period; without an end it never runs.  Demand is
    totalled per item and day before the join, so a popular item is no more
    than a row a day there.
    """
    last = F.lit(params.period_end - dt.timedelta(days=1))
    begins, ends = F.greatest("promo_start_date", F.lit(params.period_start)), F.least(F.date_sub("promo_end_date", 1), last)
    running = promos.select(PROMOTION).distinct().where("promo_end_date IS NOT NULL").where(begins <= ends)
    during = running.select("*", F.explode(F.sequence(begins, ends)).alias("order_date"))
    before = (running.select("*", F.explode(F.sequence(F.date_sub("promo_start_date", baseline_days), F.date_sub("promo_start_date", 1))).alias("order_date"))
              .where(F.col("order_date").between(F.lit(params.period_start), last))
              .join(during.select("item_key", "order_date").distinct(), ["item_key", "order_date"], "left_anti"))
    days = during.withColumn("runs", F.lit(True)).unionByName(before.withColumn("runs", F.lit(False)))
    sold = lambda runs: F.coalesce(F.sum(F.when(F.col("runs") == runs, F.col("units"))), F.lit(0)).cast("bigint")
    found = days.join(units, ["item_key", "order_date"], "left").groupBy(PROMOTION).agg(
        F.count_if("runs").alias("days_in_force"), sold(True).alias("promo_units"),
        F.count_if(~F.col("runs")).alias("baseline_days"), sold(False).alias("baseline_units"))
    usual = F.col("days_in_force").cast("decimal(5,0)") * F.col("baseline_units").cast("decimal(20,0)")
    seen = F.col("baseline_days").cast("decimal(5,0)") * F.col("promo_units").cast("decimal(20,0)")
    return found.withColumn("uplift_pct", ratio(seen - usual, usual, factor=100))


def item_demand_forecast(units: DataFrame, params: Params = Params(), learn_days: int = 56, horizon: int = 30,
                         memory: float = 0.97) -> DataFrame:
    """Expected units of every item on each of the ``horizon`` days after the last day learned from.

    An item's level is the mean of its daily units, in which a day weighs
    ``memory`` times as much as the next.  The share of each weekday comes from
    all items together, since most items sell too little to show their own.
    Only days up to the return cutoff are read.
    """
    cutoff = F.lit(params.return_cutoff)
    known = units.where(F.col("item_key").isNotNull() & (F.col("order_date") <= cutoff)).withColumn("age", F.datediff(cutoff, "order_date"))
    weight = F.when(F.col("age") < learn_days, F.pow(F.lit(memory), F.col("age"))).otherwise(0.0)
    levels = known.groupBy("item_key").agg(
        (F.sum(F.col("units") * weight) / sum(memory ** age for age in range(learn_days))).alias("level"))
    weekdays = (known.where(F.col("age") < learn_days).groupBy(F.weekday("order_date").alias("weekday"))
                .agg(F.sum("units").alias("sold")))
    everything = weekdays.agg(F.nullif(F.sum("sold"), F.lit(0))).scalar()
    shares = weekdays.select("weekday", (7 * F.col("sold") / everything).alias("share"))
    days = levels.select("item_key", "level", F.explode(F.sequence(F.date_add(cutoff, 1), F.date_add(cutoff, horizon))).alias("forecast_date"))
    days = days.withColumn("weekday", F.weekday("forecast_date")).join(F.broadcast(shares), "weekday", "left")  # seven rows
    # A weekday without any sale has none to come, unless nothing was sold on any day.
    share = F.coalesce("share", F.lit(0.0))
    return days.select("item_key", "forecast_date", (F.col("level") * share).alias("predicted_units"))
