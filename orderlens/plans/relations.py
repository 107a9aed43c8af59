"""The relation graph: staging -> intermediate -> marts, built lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from orderlens.config import Params
from orderlens.plans import intermediate, marts, staging
from orderlens.sources.raw import RawTables


class Relations:
    """Lazily built relations over one set of raw tables.

    Each attribute is a lazy DataFrame; nothing runs until an action.  The
    names are those of the published relations.
    """

    def __init__(self, raw: RawTables, params: Params = Params()):
        self.raw = raw
        self.params = params

    @cached_property
    def stg_purchase_logs(self) -> DataFrame:
        return staging.stage_purchases(self.raw.purchase_logs)

    @cached_property
    def stg_item_logs(self) -> DataFrame:
        return staging.stage_item_logs(self.raw.item_logs)

    @cached_property
    def stg_promos(self) -> DataFrame:
        return staging.stage_promos(self.raw.promos)

    @cached_property
    def int_purchase_items(self) -> DataFrame:
        return intermediate.purchase_items(self.stg_purchase_logs)

    @cached_property
    def int_item_versions(self) -> DataFrame:
        return intermediate.item_versions(self.stg_item_logs)

    @cached_property
    def int_purchase_items_enriched(self) -> DataFrame:
        return intermediate.enrich_purchase_items(self.int_purchase_items, self.int_item_versions,
                                                  self.stg_promos, self.params)

    @cached_property
    def int_purchases_classified(self) -> DataFrame:
        return intermediate.classify_purchases(self.stg_purchase_logs, self.params)

    @cached_property
    def fct_purchases(self) -> DataFrame:
        return marts.purchases_fact(self.int_purchases_classified)

    @cached_property
    def period_lines(self) -> DataFrame:
        """Basket lines of the period's purchases with their purchase's sequence and repeat flags."""
        return intermediate.purchase_items(self.int_purchases_classified,
                                           carry=tuple(marts.PURCHASE_FLAG_COLUMNS))

    @cached_property
    def fct_purchase_items(self) -> DataFrame:
        enriched = intermediate.enrich_purchase_items(self.period_lines, self.int_item_versions,
                                                      self.stg_promos, self.params)
        return marts.purchase_items_fact(enriched)

    @cached_property
    def dim_item_versions(self) -> DataFrame:
        return marts.item_versions_dim(self.int_item_versions)

    @cached_property
    def current_items(self) -> DataFrame:
        """Current item rows."""
        return marts.current_items(self.dim_item_versions)

    def relation(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Relations":
        """A new graph in which the named relations are the given frames (for
        example checkpointed or stored copies); everything downstream of them
        is rebuilt from those frames."""
        new = Relations(self.raw, self.params)
        for name, frame in frames.items():
            new.__dict__[name] = frame
        return new


RELATION_NAMES = (
    "stg_purchase_logs", "stg_item_logs", "stg_promos", "int_purchase_items", "int_item_versions",
    "int_purchase_items_enriched", "int_purchases_classified", "fct_purchases", "fct_purchase_items",
    "dim_item_versions",
)


def publish_views(rel: Relations, prefix: str = "") -> list[str]:
    """Register every relation (and ``current_items``) as a temporary view,
    named ``<prefix><relation>``, so SQL can query them; returns the names."""
    names = []
    for name in (*RELATION_NAMES, "current_items"):
        view = f"{prefix}{name}"
        rel.relation(name).createOrReplaceTempView(view)
        names.append(view)
    return names
