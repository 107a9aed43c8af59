"""Batch jobs: build and publish the marts, run the report and validation
batches, and export the marts.

Outputs are versioned: every run writes into a new ``run=<id>`` folder under
the output root and finishes by writing a manifest there.  Readers take the
newest run whose manifest was committed, so a run that stops half way is never
visible, a rerun never appends to an earlier one, and each published run holds
exactly one complete copy of every output.  Superseded runs are left in place
for a retention policy; this code deletes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.config import Params
from orderlens.functions.keys import surrogate_key
from orderlens.plans import checks, reports, validation
from orderlens.plans.intermediate import ENRICHED_COLUMNS, in_period
from orderlens.plans.marts import DIM_ITEM_VERSIONS_COLUMNS, FCT_PURCHASE_ITEMS_COLUMNS, FCT_PURCHASES_COLUMNS
from orderlens.plans.relations import RELATION_NAMES, Relations
from orderlens.session import checkpoint_dir, shuffles_freed
from orderlens.sinks.files import new_run_id, read_csv, write_csv, write_json
from orderlens.sources.raw import RawTables

MART_COLUMNS = {
    "fct_purchases": FCT_PURCHASES_COLUMNS,
    "fct_purchase_items": FCT_PURCHASE_ITEMS_COLUMNS,
    "dim_item_versions": DIM_ITEM_VERSIONS_COLUMNS,
}
# Most bytes of the tables are hex digests; unlike Parquet's default codec, this one halves them.
COMPRESSION = "zstd"
PARTITIONED = {"fct_purchases": "order_month", "fct_purchase_items": "order_month"}

MANIFEST_SCHEMA = StructType([
    StructField("relation", StringType()), StructField("row_count", LongType()),
    StructField("failing_checks", LongType())])


@dataclass(frozen=True)
class MartRun:
    """One published (or publishing) build of the marts."""
    root: str
    run_id: str

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/run={self.run_id}"

    def mart_path(self, name: str) -> str:
        return f"{self.path}/{name}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and read it back, so that what follows
    reads only the columns it needs and nothing is computed twice."""
    with shuffles_freed(df.sparkSession):
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def computed(build: Callable[[], DataFrame]) -> DataFrame:
    """The built table, worked out once and kept in its order in the checkpoint folder.

    Spark deletes its shuffle files right away; those of a cached table stay for as long
    as the driver remembers it, and a batch would need disk for all of its results at once.
    """
    spark = SparkSession.active()
    checkpoint_dir(spark)
    with shuffles_freed(spark):
        return build().select("*").checkpoint()


def with_shared_steps(rel: Relations, folder: str) -> Relations:
    """Store the two expensive steps that many relations and checks reuse in a new folder."""
    rel = rel.replace(stg_purchase_logs=stored(rel.stg_purchase_logs, f"{folder}/stg_purchase_logs"))
    return rel.replace(stg_purchase_logs=rel.stg_purchase_logs, int_purchases_classified=stored(
        rel.int_purchases_classified, f"{folder}/int_purchases_classified"))


def read_mart(spark: SparkSession, run: MartRun, name: str) -> DataFrame:
    return spark.read.parquet(run.mart_path(name)).select(*MART_COLUMNS[name])


def stored_relations(spark: SparkSession, rel: Relations, run: MartRun) -> Relations:
    """The relation graph with the marts read back from a run."""
    return rel.replace(stg_purchase_logs=rel.stg_purchase_logs,
                       int_purchases_classified=rel.int_purchases_classified,
                       **{name: read_mart(spark, run, name) for name in MART_COLUMNS})


def build_marts(spark: SparkSession, raw: RawTables, output_root: str,
                params: Params = Params()) -> tuple[DataFrame, Relations, MartRun]:
    """Build all relations, write the three marts (facts partitioned by
    order month), run every declared check, keep its summary, and publish the
    run.  Returns the manifest (one row per relation: row count and failing
    checks), the relation graph over the stored marts, and the run."""
    run = MartRun(output_root, new_run_id())
    steps = f"{run.path}/_steps"
    rel = with_shared_steps(Relations(raw, params), steps)
    rel = rel.replace(**{name: rel.relation(name) for name in ("stg_purchase_logs", "int_purchases_classified")},
                      period_lines=stored(rel.period_lines.drop("purchase_item_key"), f"{steps}/period_lines"))
    for name, cols in MART_COLUMNS.items():
        writer = rel.relation(name).select(*cols).write.mode("errorifexists").option("compression", COMPRESSION)
        if name in PARTITIONED:
            writer = writer.partitionBy(PARTITIONED[name])
        with shuffles_freed(spark):
            writer.parquet(run.mart_path(name))
    built = stored_relations(spark, rel, run)
    # The lines of all dates are those of the period, which are stored by now, and the few others.
    others = rel.replace(stg_purchase_logs=in_period(rel.stg_purchase_logs, "time_order_received_utc", params, inside=False))
    lines = stored(others.int_purchase_items, f"{steps}/other_lines")
    enriched = stored(others.replace(int_purchase_items=lines).int_purchase_items_enriched, f"{steps}/other_lines_enriched")
    built = built.replace(
        **{name: built.relation(name) for name in ("stg_purchase_logs", "int_purchases_classified", *MART_COLUMNS)},
        int_purchase_items=rel.period_lines.withColumn("purchase_item_key", surrogate_key(F.col("purchase_key"), F.col("item_key")))
        .select(lines.columns).unionByName(lines),
        int_purchase_items_enriched=built.fct_purchase_items.select(ENRICHED_COLUMNS).unionByName(enriched))
    counts = spark.createDataFrame([(name, built.relation(name).count()) for name in RELATION_NAMES],
                                   "relation string, row_count bigint")
    with shuffles_freed(spark):
        checks.check_summary(built).write.mode("errorifexists").parquet(f"{run.path}/check_summary")
    summary = spark.read.parquet(f"{run.path}/check_summary")
    failing = (summary.where(F.col("failures") > 0).groupBy("relation")
               .agg(F.count(F.lit(1)).alias("failing_checks")))
    manifest = (counts.join(failing, "relation", "left")
                .select("relation", "row_count",
                        F.coalesce("failing_checks", F.lit(0)).cast("bigint").alias("failing_checks")))
    manifest.coalesce(1).write.mode("errorifexists").json(f"{run.path}/_manifest")
    published = spark.read.schema(MANIFEST_SCHEMA).json(f"{run.path}/_manifest")
    return published, stored_relations(spark, rel, run), run


def latest_run(spark: SparkSession, output_root: str) -> MartRun:
    """The newest run under ``output_root`` whose manifest was committed."""
    root = output_root.rstrip("/")
    schema = StructType([*MANIFEST_SCHEMA.fields, StructField("run", StringType())])
    manifests = spark.read.option("basePath", root).schema(schema).json(f"{root}/run=*/_manifest")
    newest = manifests.agg(F.max("run")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no published run under {output_root}")
    return MartRun(root, newest)


# --- report and validation batches ---------------------------------------------

def report_builders(rel: Relations) -> dict[str, Callable[[], DataFrame]]:
    """The 22 analysis reports over a relation graph, by name."""
    P, I, p = rel.fct_purchases, rel.fct_purchase_items, rel.params
    return {
        "purchase_overview": lambda: reports.purchase_overview(P),
        "item_overview": lambda: reports.item_overview(I),
        "monthly_overview": lambda: reports.monthly_overview(P),
        "category_summary": lambda: reports.category_summary(I),
        "category_growth": lambda: reports.category_growth(I, rel.current_items, p),
        "star_products": lambda: reports.star_products(I, rel.current_items, p),
        "product_growth_drivers": lambda: reports.product_growth_drivers(I, p),
        "product_pairs": lambda: reports.product_pairs(I, P, rel.current_items, p),
        "product_pairs_clean": lambda: reports.product_pairs_clean(I, P, rel.current_items, p),
        "category_monthly": lambda: reports.category_monthly(I),
        "category_by_weekday": lambda: reports.category_by_weekday(I),
        "category_by_hour": lambda: reports.category_by_hour(I),
        "first_promo_summary": lambda: reports.first_promo_summary(P, I, p),
        "first_promo_monthly": lambda: reports.first_promo_monthly(P, I, p),
        "first_promo_products": lambda: reports.first_promo_products(P, I, rel.current_items, p),
        "first_promo_types": lambda: reports.first_promo_types(P, I, p),
        "promo_first_followup": lambda: reports.promo_first_followup(I),
        "sensitivity_overall": lambda: reports.sensitivity_overall(P, I),
        "sensitivity_category": lambda: reports.sensitivity_category(I),
        "sensitivity_product": lambda: reports.sensitivity_product(I, p),
        "price_coverage_category": lambda: reports.price_coverage_category(I),
        "price_coverage_products": lambda: reports.price_coverage_products(I, p),
    }


def validation_builders(rel: Relations) -> dict[str, Callable[[], DataFrame]]:
    """The four validation queries over a relation graph, by name."""
    P, I, C, S, p = (rel.fct_purchases, rel.fct_purchase_items, rel.current_items,
                     rel.stg_purchase_logs, rel.params)
    return {
        "stable_category_growth": lambda: validation.stable_category_growth(I, C, p),
        "stable_product_growth": lambda: validation.stable_product_growth(I, C, p),
        "prior_history_split": lambda: validation.prior_history_split(P, I, S, p),
        "prior_history_extent": lambda: validation.prior_history_extent(S, p),
    }


BATCH_SCHEMA_FIELDS = [StructField("row_count", LongType()), StructField("columns", StringType())]


REPORT_LOG_SCHEMA = "report string, status string, row_count bigint, error string"


def run_reports(spark: SparkSession, rel: Relations, out_dir: str) -> DataFrame:
    """Write every report as CSV with a header and as JSON records.

    A report is computed once, and before any of it is written, so one that
    fails leaves nothing behind; the others still run.  Returns the manifest
    (report, row_count, columns; NULLs for a failed report), also written as
    JSON.  Next to it ``_log`` keeps each report's status and error text.
    """
    entries, log = [], []
    for name, build in report_builders(rel).items():
        try:
            df = computed(build)
            count = df.count()
            write_csv(df, f"{out_dir}/{name}/csv")
            write_json(df, f"{out_dir}/{name}/json")
            entries.append((name, count, ",".join(df.columns)))
            log.append((name, "ok", count, None))
        except Exception as error:  # recorded, and the batch goes on
            entries.append((name, None, None))
            log.append((name, "failed", None, str(error).strip() or type(error).__name__))
    schema = StructType([StructField("report", StringType()), *BATCH_SCHEMA_FIELDS])
    manifest = spark.createDataFrame(entries, schema)
    stored(spark.createDataFrame(log, REPORT_LOG_SCHEMA).coalesce(1), f"{out_dir}/_log")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/_manifest")
    return spark.read.schema(schema).json(f"{out_dir}/_manifest")


def read_report_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Status, row count and error of every report of a batch."""
    return spark.read.schema(REPORT_LOG_SCHEMA).parquet(f"{out_dir}/_log")


def run_validation(spark: SparkSession, rel: Relations, out_dir: str) -> DataFrame:
    """Evaluate the four validation queries, stopping at the first failure
    before anything is written; then write each as JSON and the manifest."""
    results = {}
    for name, build in validation_builders(rel).items():
        df = computed(build)
        results[name] = (df, df.count())
    for name, (df, _) in results.items():
        write_json(df, f"{out_dir}/{name}")
    schema = StructType([StructField("query_name", StringType()), *BATCH_SCHEMA_FIELDS])
    manifest = spark.createDataFrame([(n, c, ",".join(df.columns)) for n, (df, c) in results.items()], schema)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/_manifest")
    return spark.read.schema(schema).json(f"{out_dir}/_manifest")


def export_marts(spark: SparkSession, rel: Relations, out_dir: str) -> DataFrame:
    """Export the three marts as gzip CSV and the two facts also as plain CSV.
    Row counts are taken by reading each export back with the same options."""
    plan = [(name, "csv_gzip", "gzip") for name in MART_COLUMNS]
    plan += [(name, "csv", None) for name in ("fct_purchases", "fct_purchase_items")]
    entries = []
    for name, fmt, compression in plan:
        df = rel.relation(name).select(*MART_COLUMNS[name])
        path = f"{out_dir}/{name}/{fmt}"
        write_csv(df, path, compression)
        entries.append((name, fmt, read_csv(spark, path, df.schema).count()))
    schema = StructType([StructField("dataset", StringType()), StructField("format", StringType()),
                         StructField("row_count", LongType())])
    manifest = spark.createDataFrame(entries, schema)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/_manifest")
    return spark.read.schema(schema).json(f"{out_dir}/_manifest")
