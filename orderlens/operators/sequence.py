"""Event sequences per customer: previous matching order, gap runs and
purchase numbering.

Every window here orders rows by ``(time, purchase_key)``, which is a total
order, so results do not depend on physical row order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_days_between, seconds_between


# One shuffle by customer brings together all that these sequences need, since the
# rows of a match group have one customer.  Only a very large account would then keep
# one task busy.  Its rows are scanned per calendar day: windows run per group and day,
# and what a day needs from the days around it (how many rows came before, the last of
# them, the nearest run start) is worked out with one row per group and day and joined
# back.  A group has at most as many such rows as the period has days.

BUCKET = "__day"

#: Rows of one customer that a single task may put in order.
LARGE_ACCOUNT = 100_000


def by_account(df: DataFrame, customer: str, ts: str, scan: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """``scan(rows, by_day)`` over all customers: the rows of large accounts have a day
    column and are to be scanned by it, those of all others in one go."""
    # Of n rows, at most n / LARGE_ACCOUNT customers are large, so their list is always small.
    large = F.broadcast(df.groupBy(F.col(customer).alias("__large")).agg(F.count(F.lit(1)).alias("__rows"))
                        .where(F.col("__rows") > LARGE_ACCOUNT))
    is_large = df[customer].eqNullSafe(large["__large"])
    return (scan(df.join(large, is_large, "left_anti"), False)
            .unionByName(scan(df.join(large, is_large, "left_semi").withColumn(BUCKET, F.to_date(ts)), True).drop(BUCKET)))


def _join_bucket_stats(rows: DataFrame, stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Attach per-(group, bucket) values; group keys match NULL-safely."""
    cond = rows[BUCKET] == stats["__s_bucket"]
    for i, c in enumerate(group_cols):
        cond = cond & rows[c].eqNullSafe(stats[f"__s{i}"])
    return rows.join(stats, cond).drop("__s_bucket", *[f"__s{i}" for i in range(len(group_cols))])


def _bucket_keys(group_cols: Sequence[str]) -> list:
    return [F.col(c).alias(f"__s{i}") for i, c in enumerate(group_cols)] + [F.col(BUCKET).alias("__s_bucket")]


def number_customer_purchases(df: DataFrame, customer: str, ts: str, tiebreak: str, by_day: bool = False) -> DataFrame:
    """Per customer in ``(ts, tiebreak)`` order: purchase number, previous
    purchase time, first/repeat flags and calendar days since the previous
    purchase.  Rapid repeats count as purchases."""
    w = Window.partitionBy(customer, *[BUCKET] * by_day).orderBy(F.col(ts), F.col(tiebreak))
    j = df.withColumn("__lrn", F.row_number().over(w)).withColumn("__lprev", F.lag(ts).over(w))
    n, prev = F.col("__lrn"), F.col("__lprev")
    if by_day:
        bw = Window.partitionBy("__s0").orderBy("__s_bucket")
        stats = (df.groupBy(*_bucket_keys([customer])).agg(F.count(F.lit(1)).alias("__n"), F.max(ts).alias("__last_ts"))
                 .withColumn("__offset", F.coalesce(
                     F.sum("__n").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .withColumn("__prev_last_ts", F.lag("__last_ts").over(bw)))
        j = _join_bucket_stats(j, stats, [customer])
        n, prev = F.col("__offset") + n, F.when(n == 1, F.col("__prev_last_ts")).otherwise(prev)
    return (j.withColumn("customer_purchase_number_in_period", n.cast("bigint"))
            .withColumn("previous_customer_purchase_time_utc", prev)
            .withColumn("is_first_observed_purchase_in_period", F.col("customer_purchase_number_in_period") == 1)
            .withColumn("is_repeat_purchase_in_period", F.col("customer_purchase_number_in_period") > 1)
            .withColumn("days_since_previous_purchase",
                        calendar_days_between(F.col("previous_customer_purchase_time_utc"), F.col(ts)))
            .drop("__lrn", "__lprev", "__n", "__last_ts", "__offset", "__prev_last_ts"))


def with_neighbours(df: DataFrame, group_cols: Sequence[str], ts: str, tiebreak: str, by_day: bool = False) -> DataFrame:
    """Number the rows of each match group and add the row before (key, time) and
    the time of the row after, whichever days they are on."""
    s_group = [f"__s{i}" for i in range(len(group_cols))]
    w = Window.partitionBy(*group_cols, *[BUCKET] * by_day).orderBy(F.col(ts), F.col(tiebreak))
    j = (df.withColumn("__lrn", F.row_number().over(w))
         .withColumn("__lprev", F.lag(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"))).over(w))
         .withColumn("__lnext_ts", F.lead(ts).over(w)))
    n, prev, next_ts = F.col("__lrn"), F.col("__lprev"), F.col("__lnext_ts")
    if by_day:
        days = Window.partitionBy(*s_group).orderBy("__s_bucket")
        stats = (df.groupBy(*_bucket_keys(group_cols))
                 .agg(F.count(F.lit(1)).alias("__n"), F.min(ts).alias("__first"),
                      F.max(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"))).alias("__last"))
                 .withColumn("__offset", F.coalesce(F.sum("__n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .withColumn("__prev_last", F.lag("__last").over(days))
                 .withColumn("__next_first", F.lead("__first").over(days))
                 .drop("__n", "__first", "__last"))
        j = _join_bucket_stats(j, stats, group_cols)
        n, prev = F.col("__offset") + n, F.when(n == 1, F.col("__prev_last")).otherwise(prev)
        next_ts = F.coalesce(next_ts, "__next_first")
    return (j.withColumn("__rn", n.cast("bigint"))
            .withColumn("previous_matching_purchase_key", prev["k"])
            .withColumn("previous_matching_purchase_time_utc", prev["t"])
            .withColumn("next_matching_purchase_time_utc", next_ts)
            .withColumn("seconds_since_matching_purchase",
                        seconds_between(F.col("previous_matching_purchase_time_utc"), F.col(ts)))
            .drop("__lrn", "__lprev", "__lnext_ts", "__offset", "__prev_last", "__next_first"))


def flag_rapid_repeats(df: DataFrame, group_cols: Sequence[str], ts: str, tiebreak: str,
                       gap_seconds: int, by_day: bool = False) -> DataFrame:
    """Chain rows of a match group into runs separated by gaps over ``gap_seconds``.

    Adds the neighbouring rows of the group, the gap to the one before in whole
    seconds, each row's place in its run, the run's size and its first row's key.  A run starts at a
    row with no predecessor or a gap above the threshold, so runs can last longer
    than the threshold when repeats chain.  Rows are flagged, never removed.

    A run reaches from the latest start at or before a row to the row before the
    next start.  The latter is found reading backwards, so that a group takes one
    step per row either way.
    """
    s_group = [f"__s{i}" for i in range(len(group_cols))]
    order = [F.col(ts), F.col(tiebreak)]
    before = Window.unboundedPreceding
    j = with_neighbours(df, group_cols, ts, tiebreak, by_day)
    is_start = (F.col("previous_matching_purchase_time_utc").isNull()
                | (F.col("seconds_since_matching_purchase") > gap_seconds))
    is_end = F.col("next_matching_purchase_time_utc").isNull() | (
        seconds_between(F.col(ts), F.col("next_matching_purchase_time_utc")) > gap_seconds)
    w = Window.partitionBy(*group_cols, *[BUCKET] * by_day)
    j = (j.withColumn("__start", F.when(is_start, F.struct(F.col("__rn").alias("n"), F.col(tiebreak).alias("k")))).withColumn("__end", F.when(is_end, F.col("__rn")))
         .withColumn("__lstart", F.max("__start").over(w.orderBy(*order).rowsBetween(before, 0)))
         .withColumn("__lend", F.min("__end").over(w.orderBy(*[c.desc() for c in order]).rowsBetween(before, 0))))
    first, last = F.col("__lstart"), F.col("__lend")
    if by_day:
        days = Window.partitionBy(*s_group)
        stats = (j.groupBy(*_bucket_keys(group_cols)).agg(F.max("__start").alias("__bmax"), F.min("__end").alias("__bmin"))
                 .withColumn("__earlier", F.max("__bmax").over(days.orderBy("__s_bucket").rowsBetween(before, -1)))
                 .withColumn("__later", F.min("__bmin").over(days.orderBy(F.desc("__s_bucket")).rowsBetween(before, -1)))
                 .drop("__bmax", "__bmin"))
        j = _join_bucket_stats(j, stats, group_cols)
        first, last = F.coalesce(first, "__earlier"), F.coalesce(last, "__later")
    return (j.withColumn("rapid_repeat_sequence_number", (F.col("__rn") - first["n"] + 1).cast("bigint"))
            .withColumn("rapid_repeat_group_size", (last - first["n"] + 1).cast("bigint"))
            .withColumn("rapid_repeat_first_purchase_key", first["k"])
            .withColumn("is_in_rapid_repeat_group", F.col("rapid_repeat_group_size") > 1)
            .withColumn("is_rapid_repeat_candidate", F.col("rapid_repeat_sequence_number") > 1)
            .drop("__rn", "__start", "__end", "__lstart", "__lend", "__earlier", "__later",
                  "next_matching_purchase_time_utc"))


def matching_gaps(df: DataFrame, group_cols: Sequence[str], ts: str, tiebreak: str, by_day: bool = False) -> DataFrame:
    """Whole seconds to the match group's row before (``__gap``) and after (``__next_gap``)."""
    return with_neighbours(df, group_cols, ts, tiebreak, by_day).select(
        F.col("seconds_since_matching_purchase").alias("__gap"),
        seconds_between(F.col(ts), F.col("next_matching_purchase_time_utc")).alias("__next_gap"))
