"""Readers for the three raw order tables."""

from orderlens.sources.raw import (
    ITEM_LOGS_SCHEMA,
    PROMOS_SCHEMA,
    PURCHASE_LOGS_SCHEMA,
    RAW_SCHEMAS,
    RawTables,
    SchemaMismatch,
    load_raw,
    read_raw,
)

__all__ = ["ITEM_LOGS_SCHEMA", "PROMOS_SCHEMA", "PURCHASE_LOGS_SCHEMA", "RAW_SCHEMAS",
           "RawTables", "SchemaMismatch", "load_raw", "read_raw"]
