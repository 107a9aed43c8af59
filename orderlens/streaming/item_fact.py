"""Keeping the purchase-item fact current as purchases, item snapshots and promotions arrive.

A line of the fact depends on its customer's other purchases, on the item's
snapshot in force and on the promotions running at that time.  Each batch
therefore computes anew the lines of purchases whose stored form changed, and
the lines within the time spans for which a snapshot or a promotion of the
batch changes what applies to their item.  All other lines stay as stored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.config import Params
from orderlens.operators.temporal import join_skewed
from orderlens.plans.intermediate import enrich_purchase_items, item_versions, purchase_items
from orderlens.plans.marts import PURCHASE_FLAG_COLUMNS, purchase_items_fact
from orderlens.plans.relations import Relations
from orderlens.plans.staging import stage_promos
from orderlens.session import shuffles_freed
from orderlens.sources.raw import ITEM_LOGS_SCHEMA, PROMOS_SCHEMA, PURCHASE_LOGS_SCHEMA, RAW_SCHEMAS, RawTables
from orderlens.streaming.changelog import ChangeLog
from orderlens.streaming.incremental import TOMBSTONE_SCHEMA, IncrementalPurchases
from orderlens.streaming.ingest import STG_ITEM_COLUMNS, _resolve_items, file_stream, latest_item_snapshots

# What a line takes from its purchase alone.
LINE_COLUMNS = ["purchase_item_key", "purchase_key", "customer_key", "time_order_received_utc",
                "basket_position", "item_key", "item_count", *PURCHASE_FLAG_COLUMNS]
KEY_SCHEMA = "purchase_item_key string"


class IncrementalPurchaseItems:
    """Change-log state of the purchase-item fact and of what it is computed from.

    Batch ids grow in the order of application.  The purchases of a batch are
    recorded first and the lines last, so a batch that stopped in between is
    finished when it is applied again; one that was finished changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, params: Params = Params()):
        self.spark = spark
        self.purchases = IncrementalPurchases(spark, f"{root}/purchases", params)
        self.log = ChangeLog(spark, f"{root}/lines")
        self.params = params

    @cached_property
    def _schemas(self) -> dict[str, StructType]:
        empty = lambda schema: self.spark.createDataFrame([], schema)
        nothing = RawTables(*map(empty, (PURCHASE_LOGS_SCHEMA, ITEM_LOGS_SCHEMA, PROMOS_SCHEMA)))
        return {"lines": Relations(nothing, self.params).fct_purchase_items.schema,
                "items": latest_item_snapshots(nothing.item_logs).schema,
                "promos": PROMOS_SCHEMA, "replaced": empty(KEY_SCHEMA).schema}

    def _read(self, frame: str) -> DataFrame:
        return self.log.read(frame, self._schemas[frame])

    def fact(self) -> DataFrame:
        """The stored purchase-item fact: of every line, what the last batch that replaced it wrote."""
        if len(self.log.committed()) == 1:
            return self._read("lines").select(self._schemas["lines"].names)
        last = self._read("replaced").groupBy("purchase_item_key").agg(F.max("batch").alias("batch"))
        return self._read("lines").join(last, ["purchase_item_key", "batch"], "left_semi").select(self._schemas["lines"].names)

    def apply(self, purchases: DataFrame, item_logs: DataFrame, promos: DataFrame, batch_id: int) -> bool:
        """Merge one batch of rows of the three raw tables; False if it was applied before."""
        if batch_id in self.log.committed():
            return False
        self.purchases.apply(purchases, batch_id)
        now = lambda frame, schema: self.purchases.log.read(frame, schema).where(F.col("batch") == batch_id)
        changed = now("classified", self.purchases.classified_schema())
        rewritten = changed.select("purchase_key").unionByName(now("classified_tombstones", TOMBSTONE_SCHEMA).select("purchase_key"))

        promos = promos.select(PROMOS_SCHEMA.names)
        snapshots, known = latest_item_snapshots(item_logs).checkpoint(), self._read("items").drop("batch")
        before, after = _resolve_items(known), _resolve_items(known.unionByName(snapshots)).checkpoint()
        spans = self._changed_versions(before, after, snapshots).unionByName(promos.where("promo_end_date IS NOT NULL").select(
            "item_key", F.col("promo_start_date").cast("timestamp_ntz").alias("since"), F.col("promo_end_date").cast("timestamp_ntz").alias("until")))

        stored, at = self.fact(), F.col("time_order_received_utc")
        within = (F.col("since") <= at) & (F.col("until").isNull() | (at < F.col("until")))
        other = join_skewed(stored, spans.distinct().withColumnRenamed("item_key", "__v_key"),
                            "item_key", "__v_key", "left_semi", also=within)
        # A line that several promotions repeat is one line before they are joined again.
        other = other.select(LINE_COLUMNS).distinct().join(rewritten, "purchase_key", "left_anti")
        lines = purchase_items(changed, carry=tuple(PURCHASE_FLAG_COLUMNS)).select(LINE_COLUMNS).unionByName(other.select(LINE_COLUMNS)).checkpoint()
        everything = self._read("promos").drop("batch").unionByName(promos)
        enriched = enrich_purchase_items(lines, item_versions(after.select(STG_ITEM_COLUMNS)), stage_promos(everything), self.params)
        replaced = stored.join(rewritten, "purchase_key", "left_semi").select("purchase_item_key").unionByName(lines.select("purchase_item_key"))
        return self.log.write({"items": snapshots, "promos": promos, "replaced": replaced.distinct(),
                               "lines": purchase_items_fact(enriched)}, batch_id)

    def _changed_versions(self, before: DataFrame, after: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Time spans in which another item version, or another form of it, applies than before."""
        items = (before.join(snapshots.select("log_item_id"), "log_item_id", "left_semi").select("item_key")
                 .unionByName(snapshots.select("item_key")).distinct())
        versions = [item_versions(df.select(STG_ITEM_COLUMNS).join(items, "item_key", "left_semi"))
                    .drop("item_version_number", "is_current") for df in (before, after)]
        both = versions[0].unionByName(versions[1])
        return (both.groupBy(both.columns).count().where("count = 1")
                .select("item_key", F.col("valid_from_utc").alias("since"), F.col("valid_to_utc").alias("until")))

    def compact(self) -> None:
        """Store the state as of the last batch, so that later ones need not read every earlier one."""
        committed = self.log.committed()
        if not committed or (self.log.snapshot() or (-1,))[0] >= max(committed):
            return
        fact = self.fact()
        self.log.write_snapshot({"lines": fact, "replaced": fact.select("purchase_item_key").distinct(),
                                 "items": _resolve_items(self._read("items").drop("batch")),
                                 "promos": self._read("promos").drop("batch")}, max(committed))
        self.purchases.compact()

    def follow(self, folders: dict[str, str], checkpoint: str, max_files: int | None = None, compact_every: int = 16) -> None:
        """Apply all files not seen before.  ``folders`` gives the place of each raw table by its name;
        the three are read as one stream, so one checkpoint holds the progress of all."""
        stream = None
        for table, schema in RAW_SCHEMAS.items():
            rows = file_stream(self.spark, folders[table], "*", schema, max_files).select(F.struct("*").alias(table))
            stream = rows if stream is None else stream.unionByName(rows, allowMissingColumns=True)

        def on_batch(df: DataFrame, batch_id: int) -> None:
            self.apply(*[df.where(F.col(t).isNotNull()).select(f"{t}.*") for t in ("purchase_logs", "item_logs", "promos")], batch_id)
            if (batch_id + 1) % compact_every == 0:
                self.compact()

        with shuffles_freed(self.spark):  # the stream's own session starts with this one's settings
            query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
                     .trigger(availableNow=True).start())
            query.awaitTermination()
