"""Declared schemas of the raw tables and schema-checked readers.

The raw tables arrive as exported from the source systems.  Reading never
infers types: Parquet files must carry exactly the declared columns and types,
and CSV files are parsed with the declared schema in fail-fast mode.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlens.session import size_tasks

PURCHASE_LOGS_SCHEMA = StructType([
    StructField("purchase_key", StringType()),
    StructField("customer_key", StringType()),
    StructField("time_order_received_utc", TimestampNTZType()),
    StructField("delivery_distance_line_meters", DecimalType(12, 2)),
    StructField("service_fee", DecimalType(12, 2)),
    StructField("courier_base_fee", DecimalType(12, 2)),
    StructField("total_basket_value", DecimalType(12, 4)),
    StructField("item_basket_description", StringType()),
])

ITEM_LOGS_SCHEMA = StructType([
    StructField("log_item_id", StringType()),
    StructField("item_key", StringType()),
    StructField("time_log_created_utc", TimestampNTZType()),
    StructField("payload", StringType()),
])

PROMOS_SCHEMA = StructType([
    StructField("item_key", StringType()),
    StructField("promo_start_date", DateType()),
    StructField("promo_end_date", DateType()),
    StructField("promo_type", StringType()),
    StructField("discount_in_percentage", DecimalType(5, 2)),
])

RAW_SCHEMAS = {
    "purchase_logs": PURCHASE_LOGS_SCHEMA,
    "item_logs": ITEM_LOGS_SCHEMA,
    "promos": PROMOS_SCHEMA,
}

# CSV options that round-trip quoted JSON, surrounding spaces, empty strings
# and millisecond timestamps.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
}


class SchemaMismatch(ValueError):
    """A raw table does not carry the declared columns and types."""


@dataclass(frozen=True)
class RawTables:
    purchase_logs: DataFrame
    item_logs: DataFrame
    promos: DataFrame


def _check_schema(name: str, actual: StructType, declared: StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``path`` with its declared schema.

    ``fmt`` is ``parquet`` (schema checked against the file footer), ``csv``
    (parsed with the declared schema, failing on malformed records) or
    ``table`` (a catalog table name, schema checked).
    """
    declared = RAW_SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.parquet(path)
        _check_schema(name, df.schema, declared)
    elif fmt == "csv":
        df = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").schema(declared).csv(path)
    elif fmt == "table":
        df = spark.table(path)
        _check_schema(name, df.schema, declared)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return df.select(*[f.name for f in declared.fields])


class StoredTables(RawTables):
    """The raw tables of a folder, each read when it is first asked for, so that
    work on one of them does not need the others."""

    def __init__(self, read: Callable[[str], DataFrame]):
        object.__setattr__(self, "_read", read)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        object.__setattr__(self, name, self._read(name))
        return getattr(self, name)


def load_raw(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> RawTables:
    """The three raw tables stored as ``<base_dir>/<name>.parquet``."""
    suffix = {"parquet": ".parquet", "csv": ".csv"}.get(fmt, "")

    def read(name: str) -> DataFrame:
        path = f"{base_dir.rstrip('/')}/{name}{suffix}"
        if fmt == "parquet":
            size_tasks(spark, path)
        return read_raw(spark, path, name, fmt)

    return StoredTables(read)
