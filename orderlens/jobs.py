"""Entry points: one function per query, each taking a session and the folder
holding the raw tables (``purchase_logs``, ``item_logs``, ``promos`` as
Parquet) and returning a lazy DataFrame."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import Params
from orderlens.plans import batches, checks, demand, diagnostics, profiling, recommending, reports, retention, returning, validation
from orderlens.plans.dedup import build_deduplicated_facts
from orderlens.plans.relations import Relations, publish_views
from orderlens.session import checkpoint_dir, configure
from orderlens.sinks.files import new_run_id
from orderlens.sources.raw import load_raw
from orderlens.streaming.incremental import IncrementalPurchases
from orderlens.streaming.ingest import ingest_item_logs, ingest_purchases
from orderlens.streaming.item_fact import IncrementalPurchaseItems


def relations(spark: SparkSession, base_dir: str, params: Params = Params()) -> Relations:
    """The lazily built relation graph over the raw tables in ``base_dir``."""
    configure(spark)
    return Relations(load_raw(spark, base_dir), params)


# --- relations ------------------------------------------------------------------

def stg_purchase_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).stg_purchase_logs


def stg_item_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).stg_item_logs


def stg_promos(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).stg_promos


def int_purchase_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).int_purchase_items


def int_item_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).int_item_versions


def int_purchase_items_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).int_purchase_items_enriched


def int_purchases_classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).int_purchases_classified


def fct_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).fct_purchases


def fct_purchase_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).fct_purchase_items


def dim_item_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return relations(spark, base_dir).dim_item_versions


def fct_purchases_for_period(spark: SparkSession, base_dir: str,
                             start: dt.date = dt.date(2023, 7, 1),
                             end: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """The purchase fact for another half-open period; sequences restart at its start."""
    return relations(spark, base_dir, Params(period_start=start, period_end=end)).fct_purchases


# --- reports --------------------------------------------------------------------

def purchase_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.purchase_overview(relations(spark, base_dir).fct_purchases)


def item_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.item_overview(relations(spark, base_dir).fct_purchase_items)


def monthly_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_overview(relations(spark, base_dir).fct_purchases)


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_summary(relations(spark, base_dir).fct_purchase_items)


def category_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.category_growth(r.fct_purchase_items, r.current_items, r.params)


def star_products(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.star_products(r.fct_purchase_items, r.current_items, r.params)


def product_growth_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.product_growth_drivers(r.fct_purchase_items, r.params)


def product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.product_pairs(r.fct_purchase_items, r.fct_purchases, r.current_items, r.params)


def product_pairs_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.product_pairs_clean(r.fct_purchase_items, r.fct_purchases, r.current_items, r.params)


def item_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.item_pair_counts(relations(spark, base_dir).fct_purchase_items)


def category_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_monthly(relations(spark, base_dir).fct_purchase_items)


def category_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_by_weekday(relations(spark, base_dir).fct_purchase_items)


def category_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_by_hour(relations(spark, base_dir).fct_purchase_items)


def customer_purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.customer_purchase_summary(r.fct_purchases, r.params)


def first_promo_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.first_promo_summary(r.fct_purchases, r.fct_purchase_items, r.params)


def first_promo_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.first_promo_monthly(r.fct_purchases, r.fct_purchase_items, r.params)


def first_promo_products(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.first_promo_products(r.fct_purchases, r.fct_purchase_items, r.current_items, r.params)


def first_promo_types(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.first_promo_types(r.fct_purchases, r.fct_purchase_items, r.params)


def promo_first_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.promo_first_followup(relations(spark, base_dir).fct_purchase_items)


def sensitivity_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.sensitivity_overall(r.fct_purchases, r.fct_purchase_items)


def sensitivity_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sensitivity_category(relations(spark, base_dir).fct_purchase_items)


def sensitivity_product(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.sensitivity_product(r.fct_purchase_items, r.params)


def price_coverage_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.price_coverage_category(relations(spark, base_dir).fct_purchase_items)


def price_coverage_products(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return reports.price_coverage_products(r.fct_purchase_items, r.params)


# --- validation -----------------------------------------------------------------

def stable_category_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return validation.stable_category_growth(r.fct_purchase_items, r.current_items, r.params)


def stable_product_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return validation.stable_product_growth(r.fct_purchase_items, r.current_items, r.params)


def prior_history_split(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return validation.prior_history_split(r.fct_purchases, r.fct_purchase_items, r.stg_purchase_logs, r.params)


def prior_history_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return validation.prior_history_extent(r.stg_purchase_logs, r.params)


# --- checks -----------------------------------------------------------------------

def _relations_to_check(spark: SparkSession, base_dir: str) -> Relations:
    """Relations whose shared steps are stored, for checks that read most of them."""
    return batches.with_shared_steps(relations(spark, base_dir), f"{output_root(spark)}/checks/{new_run_id()}")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_not_null(_relations_to_check(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_unique(_relations_to_check(spark, base_dir))


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_accepted_values(relations(spark, base_dir))


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_relationships(_relations_to_check(spark, base_dir))


def check_period_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_period_bounds(relations(spark, base_dir))


def check_positive_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_positive_prices(relations(spark, base_dir))


def check_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_reconciliation(relations(spark, base_dir))


def check_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures per declared check, kept as a table and returned from it."""
    rel = _relations_to_check(spark, base_dir)
    rel.fct_purchase_items = _kept(spark, rel.fct_purchase_items, "check_summary/fct_purchase_items")
    return _kept(spark, checks.check_summary(rel), "check_summary")


# --- profiling and diagnostics --------------------------------------------------

def raw_source_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.raw_source_profile(relations(spark, base_dir).raw)


def malformed_json_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with missing or unparseable JSON, set aside in a table and returned from it."""
    return _kept(spark, profiling.malformed_json_quarantine(relations(spark, base_dir).raw), "quarantine")


def item_log_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return profiling.item_log_conflicts(r.raw.item_logs, r.stg_item_logs)


def promo_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.promo_overlaps(relations(spark, base_dir).stg_promos)


def item_current_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.item_current_snapshot(relations(spark, base_dir).dim_item_versions)


def item_recategorisations(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.item_recategorisations(relations(spark, base_dir).int_item_versions)


def period_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return diagnostics.period_coverage(r.stg_purchase_logs, r.params)


def rapid_repeat_threshold_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    r = relations(spark, base_dir)
    return diagnostics.rapid_repeat_threshold_scan(r.stg_purchase_logs, r.params)


def approx_category_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.approx_category_reach(relations(spark, base_dir).fct_purchase_items)


def approx_item_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.approx_item_reach(relations(spark, base_dir).fct_purchase_items)


# --- batch jobs -----------------------------------------------------------------

def output_root(spark: SparkSession) -> str:
    """Where batch jobs started from a query name publish their runs: a folder
    under the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/orderlens-runs"


def _kept(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return batches.stored(df, f"{output_root(spark)}/{name}/{new_run_id()}")


def mart_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, check and publish the marts; one manifest row per relation."""
    r = relations(spark, base_dir)
    manifest, _, _ = batches.build_marts(spark, r.raw, f"{output_root(spark)}/marts", r.params)
    return manifest


def report_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the marts, then write all 22 reports as CSV and JSON; returns the run manifest."""
    r = relations(spark, base_dir)
    _, stored, run = batches.build_marts(spark, r.raw, f"{output_root(spark)}/marts", r.params)
    return batches.run_reports(spark, stored, f"{run.path}/reports")


def validation_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the marts, then write the four validation results as JSON; returns the manifest."""
    r = relations(spark, base_dir)
    _, stored, run = batches.build_marts(spark, r.raw, f"{output_root(spark)}/marts", r.params)
    return batches.run_validation(spark, stored, f"{run.path}/validation")


def mart_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the marts, then export them as gzip CSV and the facts as plain CSV."""
    r = relations(spark, base_dir)
    _, stored, run = batches.build_marts(spark, r.raw, f"{output_root(spark)}/marts", r.params)
    return batches.export_marts(spark, stored, f"{run.path}/export")


# --- incremental and streaming ----------------------------------------------------

def _stream_root(spark: SparkSession, base_dir: str, name: str, table: str = "purchase_logs") -> str:
    """One folder per input table and job, so that the next call goes on where the last one stopped.

    A table stored as a single file can only be replaced, not added to; a
    changed file therefore starts anew.
    """
    file = (spark.read.format("binaryFile").load(_any_form(base_dir, table)).where(F.col("path").endswith(f"/{table}.parquet"))
            .select(F.col("modificationTime").cast("string"), "length").first())
    source = hashlib.sha256(":".join(map(str, (base_dir.rstrip("/"), *(file or ())))).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/streams/{name}/{source}"


def _any_form(base_dir: str, table: str) -> str:
    """A table's path as a pattern, which a stream accepts for a single file as well as for a folder."""
    return f"{base_dir.rstrip('/')}/{{{table}.parquet}}"


def stream_purchase_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw purchase log into the staged purchase table (latest version per key)."""
    return ingest_purchases(spark, _any_form(base_dir, "purchase_logs"), "*", _stream_root(spark, base_dir, "purchase_ingest"))


def stream_item_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw item log into the staged item table (conflicting copies resolved)."""
    return ingest_item_logs(spark, _any_form(base_dir, "item_logs"), "*",
                            _stream_root(spark, base_dir, "item_log_ingest", "item_logs"))


def _follow(spark: SparkSession, base_dir: str, name: str, **kwargs) -> IncrementalPurchases:
    root = _stream_root(spark, base_dir, name)
    engine = IncrementalPurchases(spark, f"{root}/state", **kwargs)
    engine.follow(_any_form(base_dir, "purchase_logs"), "*", f"{root}/checkpoint")
    return engine


def fact_incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase fact kept current batch by batch from the raw purchase log."""
    return _follow(spark, base_dir, "fact_refresh").fact()


def stream_rapid_repeat_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rapid-repeat flags of period purchases, revised as purchase rows stream in."""
    return _follow(spark, base_dir, "rapid_repeat_flags").classified().select(
        "purchase_key", "previous_matching_purchase_key", "seconds_since_matching_purchase",
        "rapid_repeat_sequence_number", "rapid_repeat_group_size", "is_in_rapid_repeat_group",
        "is_rapid_repeat_candidate")


def stream_daily_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily purchase, customer, unit and basket-value totals kept current from the stream."""
    return _follow(spark, base_dir, "daily_demand", keep_classified=False, keep_daily=True).daily()


def customer_rapid_repeat_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: purchases, rapid-repeat runs and candidates, longest run."""
    return diagnostics.customer_rapid_repeat_profile(relations(spark, base_dir).fct_purchases)


def published_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the relations as SQL views and list them with their row counts,
    counted through SQL over the views."""
    names = publish_views(relations(spark, base_dir))
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names))


def hot_item_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: share of baskets holding the month's most frequent item."""
    return diagnostics.hot_item_share(relations(spark, base_dir).fct_purchase_items)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by month of first purchase, followed through the period."""
    r = relations(spark, base_dir)
    return retention.cohort_retention(r.fct_purchases, r.params)


def rapid_repeat_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """A second pair of facts without rapid-repeat candidates; returns the purchase fact."""
    return build_deduplicated_facts(relations(spark, base_dir), f"{output_root(spark)}/dedup/{new_run_id()}")


def promotion_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per promotion: daily units of its item while it ran, against the four weeks before."""
    r = relations(spark, base_dir)
    return demand.promotion_uplift(demand.daily_units(r.stg_purchase_logs, r.params), r.stg_promos, r.params)


def item_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily units of every item expected over the 30 days after the return cutoff."""
    r = relations(spark, base_dir)
    return demand.item_demand_forecast(demand.daily_units(r.stg_purchase_logs, r.params), r.params)


def customer_return_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the probability of another order within the return window."""
    r = relations(spark, base_dir)
    return returning.customer_return_scores(r.fct_purchases, r.params)


def item_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, ten items they have not bought by the return cutoff, the most suitable first."""
    r = relations(spark, base_dir)
    return recommending.item_recommendations(recommending.known_pairs(r.stg_purchase_logs, r.params))


def item_fact_incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase-item fact kept current from new purchases, item snapshots and promotions."""
    tables = ("purchase_logs", "item_logs", "promos")
    root = "-".join([_stream_root(spark, base_dir, "item_fact", tables[0]),
                     *(_stream_root(spark, base_dir, "item_fact", t).rpartition("/")[2] for t in tables[1:])])
    engine = IncrementalPurchaseItems(spark, f"{root}/state")
    engine.follow({t: _any_form(base_dir, t) for t in tables}, f"{root}/checkpoint")
    return engine.fact()
