"""How likely customers are to order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import Params
from orderlens.session import checkpoint_dir

FEATURES = ["how_often", "how_long_ago", "pace"]


def customer_histories(purchases: DataFrame, days: list[dt.date], window: int) -> DataFrame:
    """Each customer as known at the end of each of ``days``, in one pass over the
    purchases: their number, the days since the last one, and whether another
    followed within ``window`` days (``returned``)."""
    date = F.col("order_date")

    def at(day: dt.date):
        known = date <= F.lit(day)
        return F.struct(F.lit(day).alias("day"), F.count_if(known).alias("purchases"),
                        F.datediff(F.lit(day), F.max(F.when(known, date))).cast("bigint").alias("since_last"),
                        F.datediff(F.lit(day), F.min(F.when(known, date))).cast("bigint").alias("since_first"),
                        F.count_if(~known & (date <= F.lit(day + dt.timedelta(days=window)))).alias("followed"))

    found = purchases.where("customer_key IS NOT NULL").groupBy("customer_key").agg(F.array(*map(at, days)).alias("at"))
    return (found.select("customer_key", F.inline("at")).where("purchases > 0").withColumns({
        "returned": (F.col("followed") > 0).cast("double"),
        "how_often": F.log1p("purchases"), "how_long_ago": F.log1p("since_last"),
        "pace": F.log(F.col("purchases") / (F.col("since_first") + window))}))


def customer_return_scores(purchases: DataFrame, params: Params = Params(), learn_from: int = 3) -> DataFrame:
    """Probability that each customer orders again within the return window.

    A logistic regression learns from ``learn_from`` earlier days, one window
    apart, what followed within the window; nothing after the return cutoff is
    read.  Where all or none of those customers returned, that share is the answer.
    """
    window = dt.timedelta(days=params.return_window_days)
    days = [params.return_cutoff - n * window for n in range(learn_from + 1)]
    # Stored first: the regression reads these few rows per customer many times.
    checkpoint_dir(purchases.sparkSession)
    history = customer_histories(purchases.where(F.col("order_date") <= F.lit(days[0])), days, window.days).checkpoint()
    now, past = (history.where(c) for c in (F.col("day") == F.lit(days[0]), F.col("day") < F.lit(days[0])))
    share = past.agg(F.avg("returned")).first()[0]
    if share in (None, 0.0, 1.0):
        scored = now.withColumn("return_probability", F.lit(0.5 if share is None else share))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LogisticRegression(labelCol="returned", maxIter=30, regParam=0.001).fit(vectors.transform(past))
        scored = model.transform(vectors.transform(now)).withColumn("return_probability", vector_to_array("probability")[1])
    return scored.select("customer_key", F.col("purchases").alias("purchases_so_far"),
                         F.col("since_last").alias("days_since_last_purchase"), "return_probability")
