"""Retention of monthly cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import Params
from orderlens.functions.numeric import percent


def cohort_retention(purchases: DataFrame, params: Params = Params()) -> DataFrame:
    """Per month of customers' first purchase and every later month of the
    period: how many of them order, how often, and for how much.

    Purchases are totalled per customer and month first, so a cohort is found
    among at most as many rows of a customer as the period has months.
    """
    monthly = (purchases.where(F.col("customer_key").isNotNull()).groupBy("customer_key", "order_month")
               .agg(F.count(F.lit(1)).alias("purchases"), F.sum("merchandise_revenue").alias("revenue")))
    first = F.min("order_month").over(Window.partitionBy("customer_key")).alias("cohort_month")
    active = (monthly.select("*", first).groupBy("cohort_month", "order_month")
              .agg(F.count(F.lit(1)).alias("active"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")))
    last = F.trunc(F.date_sub(F.lit(params.period_end), 1), "month")
    months = (active.where("cohort_month = order_month").select(
        F.col("cohort_month").alias("cohort"), F.col("active").alias("cohort_customers"),
        F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    filled = months.join(active, (months["cohort"] == active["cohort_month"]) & (months["month"] == active["order_month"]), "left")
    customers = F.coalesce("active", F.lit(0)).cast("bigint")
    return (filled.select(
        F.col("cohort").alias("cohort_month"), F.col("month").alias("order_month"),
        F.round(F.months_between("month", "cohort")).cast("int").alias("months_since_first"), "cohort_customers",
        customers.alias("active_customers"), percent(customers, F.col("cohort_customers")).alias("retention_pct"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,4)").alias("merchandise_revenue"))
        .orderBy("cohort_month", "order_month"))
