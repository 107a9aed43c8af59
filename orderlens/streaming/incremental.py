"""Keeping the purchase fact, the rapid-repeat flags and daily demand current
as raw purchase rows arrive in batches.

Each batch is merged into a change log of staged purchase versions (the
staging rule is a maximum, so the merge is order-independent).  Only what the
batch can affect is recomputed: the customers owning the batch's purchase
keys before or after the batch (lifecycle and repeat fields depend on a
customer's whole period history), and the order dates of those versions (for
daily totals).  Recomputed rows replace earlier ones; rows that disappear get
tombstones.  Applied batches are recorded by the change log, so re-applying a
batch, or resuming after a stop, leaves the same result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.config import Params
from orderlens.operators.basket import add_counts, merged_basket_entries
from orderlens.functions.jsontext import parse_json_text
from orderlens.plans.intermediate import CLASSIFIED_COLUMNS, classify_purchases, in_period
from orderlens.plans.marts import FCT_PURCHASES_COLUMNS, purchases_fact
from orderlens.session import checkpoint_dir, shuffles_freed
from orderlens.sources.raw import PURCHASE_LOGS_SCHEMA
from orderlens.streaming.changelog import ChangeLog
from orderlens.streaming.ingest import file_stream, latest_purchase_versions, staged_purchase_columns

TOMBSTONE_SCHEMA = StructType([StructField("purchase_key", StringType())])
DAILY_COLUMNS = ["order_date", "purchases", "customers", "units", "merchandise_revenue"]


def daily_totals(staged: DataFrame) -> DataFrame:
    """Purchases, customers, units and exact basket value per order date."""
    entries = merged_basket_entries(parse_json_text(F.col("item_basket_description_raw")))
    units = F.aggregate(entries, F.lit(None).cast("bigint"), lambda acc, e: add_counts(acc, e["item_count"]))
    return (staged.withColumn("order_date", F.to_date("time_order_received_utc"))
            .groupBy("order_date").agg(
                F.count(F.lit(1)).alias("purchases"),
                F.countDistinct("customer_key").alias("customers"),
                F.sum(units).cast("bigint").alias("units"),
                F.sum("total_basket_value").cast("decimal(22,4)").alias("merchandise_revenue")))


class IncrementalPurchases:
    """Change-log state of staged purchases and of the outputs derived from them."""

    def __init__(self, spark: SparkSession, root: str, params: Params = Params(),
                 keep_classified: bool = True, keep_daily: bool = False):
        checkpoint_dir(spark)
        self.spark = spark
        self.log = ChangeLog(spark, root)
        self.params = params
        self.keep_classified = keep_classified
        self.keep_daily = keep_daily
        self._classified_schema = None

    # --- reading the maintained tables ------------------------------------------

    def raw_winners(self) -> DataFrame:
        """Winning raw version per purchase key over all applied batches."""
        return latest_purchase_versions(self.log.read("purchases", PURCHASE_LOGS_SCHEMA).drop("batch"))

    def staged(self) -> DataFrame:
        return staged_purchase_columns(self.raw_winners())

    def _latest(self, frame: str, schema: StructType, key: str, tomb: DataFrame | None,
                only: DataFrame | None = None) -> DataFrame:
        """Latest stored row per ``key`` (dropping keys whose latest entry is a
        tombstone), optionally only for the keys in ``only``."""
        rows = self.log.read(frame, schema).withColumn("__tomb", F.lit(False))
        if tomb is not None:
            rows = rows.unionByName(tomb.withColumn("__tomb", F.lit(True)), allowMissingColumns=True)
        if only is not None:
            rows = rows.join(only, key, "left_semi")
        if len(self.log.committed()) == 1:  # a batch holds each key once
            return rows.where(~F.col("__tomb")).drop("__tomb", "batch")
        w = Window.partitionBy(key).orderBy(F.col("batch").desc(), F.col("__tomb").desc())
        return (rows.withColumn("__r", F.row_number().over(w)).where((F.col("__r") == 1) & ~F.col("__tomb"))
                .drop("__r", "__tomb", "batch"))

    def classified(self) -> DataFrame:
        """Stored classified period purchases: latest row per key, minus tombstones."""
        tomb = self.log.read("classified_tombstones", TOMBSTONE_SCHEMA)
        return self._latest("classified", self.classified_schema(), "purchase_key", tomb).select(*CLASSIFIED_COLUMNS)

    def fact(self) -> DataFrame:
        """The stored purchase fact."""
        return purchases_fact(self.classified()).select(*FCT_PURCHASES_COLUMNS)

    def daily(self) -> DataFrame:
        """Stored daily totals: latest row per order date; emptied days are dropped."""
        return self._latest_daily_rows().where(F.col("purchases") > 0)

    def classified_schema(self) -> StructType:
        if self._classified_schema is None:
            empty = self.spark.createDataFrame([], self._staged_schema())
            self._classified_schema = classify_purchases(empty, self.params).schema
        return self._classified_schema

    def _staged_schema(self) -> StructType:
        return staged_purchase_columns(self.spark.createDataFrame([], PURCHASE_LOGS_SCHEMA)).schema

    # --- applying a batch --------------------------------------------------------
    #
    # The change log is read once per batch but never re-resolved as a whole:
    # it is first narrowed with semi-joins to the purchase keys that matter
    # (the batch's keys; keys that ever belonged to an affected customer; keys
    # with a version on an affected day), so shuffles grow with what the batch
    # touches, not with the history.

    def apply(self, batch_rows: DataFrame, batch_id: int) -> bool:
        """Merge one batch of raw purchase rows; False if it was applied before."""
        if batch_id in self.log.committed():
            return False
        new = latest_purchase_versions(batch_rows.select(*[f.name for f in PURCHASE_LOGS_SCHEMA.fields]))
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        history = self.log.read("purchases", PURCHASE_LOGS_SCHEMA).drop("batch")
        keys = new.select("purchase_key")
        previous = latest_purchase_versions(history.join(keys, "purchase_key", "left_semi"))
        frames = {"purchases": new}
        if self.keep_classified:
            frames.update(self._classified_changes(history, previous, new))
        if self.keep_daily:
            frames["daily"] = self._daily_changes(history, previous, new)
        written = self.log.write(frames, batch_id)
        new.unpersist()
        return written

    def _resolved_for(self, history: DataFrame, new: DataFrame, key_set: DataFrame) -> DataFrame:
        """Winning version (after the batch) of every purchase key in ``key_set``."""
        versions = (history.join(key_set, "purchase_key", "left_semi")
                    .unionByName(new.join(key_set, "purchase_key", "left_semi")))
        return latest_purchase_versions(versions)

    def _classified_changes(self, history: DataFrame, previous: DataFrame, new: DataFrame) -> dict[str, DataFrame]:
        if not self.log.committed():  # the first batch holds all purchases of its customers
            return {"classified": classify_purchases(staged_purchase_columns(new), self.params),
                    "classified_tombstones": self.spark.createDataFrame([], TOMBSTONE_SCHEMA)}
        affected = previous.select("customer_key").unionByName(new.select("customer_key")).distinct()

        def owned_by_affected(df: DataFrame) -> DataFrame:
            return df.join(affected, df["customer_key"].eqNullSafe(affected["customer_key"]), "left_semi")

        key_set = (owned_by_affected(history).select("purchase_key")
                   .unionByName(owned_by_affected(new).select("purchase_key")).distinct())
        # Stored first: the sequences read these rows several times over.
        owned = staged_purchase_columns(owned_by_affected(self._resolved_for(history, new, key_set))).checkpoint()
        rows = classify_purchases(owned, self.params)
        current = in_period(owned, "time_order_received_utc", self.params).select("purchase_key")
        tomb = self.log.read("classified_tombstones", TOMBSTONE_SCHEMA)
        old = self._latest("classified", self.classified_schema(), "purchase_key", tomb, key_set)
        tombstones = owned_by_affected(old).select("purchase_key").join(current, "purchase_key", "left_anti")
        return {"classified": rows, "classified_tombstones": tombstones}

    def _daily_changes(self, history: DataFrame, previous: DataFrame, new: DataFrame) -> DataFrame:
        def day(df: DataFrame) -> DataFrame:
            return df.select(F.to_date("time_order_received_utc").alias("order_date"))

        days = day(previous).unionByName(day(new)).distinct()

        def on_days(df: DataFrame) -> DataFrame:
            return df.join(days, F.to_date(df["time_order_received_utc"]) == days["order_date"], "left_semi")

        key_set = on_days(history).select("purchase_key").unionByName(on_days(new).select("purchase_key")).distinct()
        rows = on_days(self._resolved_for(history, new, key_set))
        totals = daily_totals(staged_purchase_columns(rows))
        zero = days.join(totals, "order_date", "left_anti").select(
            "order_date", F.lit(0).cast("bigint").alias("purchases"), F.lit(0).cast("bigint").alias("customers"),
            F.lit(None).cast("bigint").alias("units"), F.lit(None).cast("decimal(22,4)").alias("merchandise_revenue"))
        return totals.unionByName(zero)

    # --- compaction ---------------------------------------------------------------

    def compact(self) -> int | None:
        """Write the resolved state up to the last applied batch as a snapshot,
        so later batches read it instead of every earlier batch.  Returns the
        last batch covered, or None when nothing was applied."""
        committed = self.log.committed()
        if not committed:
            return None
        upto = max(committed)
        snap = self.log.snapshot()
        if snap and snap[0] >= upto:
            return upto
        frames = {"purchases": self.raw_winners()}
        if self.keep_classified:
            frames["classified"] = self.classified()
            frames["classified_tombstones"] = self.spark.createDataFrame([], TOMBSTONE_SCHEMA)
        if self.keep_daily:
            frames["daily"] = self._latest_daily_rows()
        self.log.write_snapshot(frames, upto)
        return upto

    def _latest_daily_rows(self) -> DataFrame:
        schema = daily_totals(self.spark.createDataFrame([], self._staged_schema())).schema
        return self._latest("daily", schema, "order_date", None).select(*DAILY_COLUMNS)

    # --- driving it from a file stream -------------------------------------------

    def follow(self, folder: str, file_glob: str, checkpoint: str, max_files: int | None = None,
               compact_every: int = 16) -> None:
        """Apply every available file of ``folder``/``file_glob`` as micro-batches
        of a stream whose progress is checkpointed in ``checkpoint``, and
        snapshot the state after every ``compact_every`` batches."""
        stream = file_stream(self.spark, folder, file_glob, PURCHASE_LOGS_SCHEMA, max_files)

        def on_batch(df: DataFrame, batch_id: int) -> None:
            self.apply(df, batch_id)
            if (batch_id + 1) % compact_every == 0:
                self.compact()

        with shuffles_freed(self.spark):  # the stream's own session starts with this one's settings
            query = (stream.writeStream.foreachBatch(on_batch)
                     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
            query.awaitTermination()
