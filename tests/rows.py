"""Small raw tables built inside tests.

All keys, items, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import SparkSession

from orderlens.sources.raw import ITEM_LOGS_SCHEMA, PROMOS_SCHEMA, PURCHASE_LOGS_SCHEMA, RawTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def basket(*entries: tuple[str, int]) -> str:
    return json.dumps([{"item_count": n, "item_key": k} for k, n in entries])


def purchase(key, customer, when, basket_text, value="10.0000", fee="1.00", courier="2.00", dist="1000.00"):
    return (key, customer, ts(when), None if dist is None else Decimal(dist), None if fee is None else Decimal(fee),
            None if courier is None else Decimal(courier), None if value is None else Decimal(value), basket_text)


def item_payload(item, category="Snacks", price="1.99", vat="7", currency="EUR", name_en=None, name_de=None,
                 extra_prices=()):
    names = []
    if name_en:
        names.append({"lang": "en", "value": name_en})
    if name_de:
        names.append({"lang": "de", "value": name_de})
    prices = [{"currency": currency, "product_base_price": None if price is None else float(price),
               "vat_rate_in_percent": float(vat)}]
    prices += [{"currency": c, "product_base_price": float(p), "vat_rate_in_percent": float(v)} for p, v, c in extra_prices]
    return json.dumps({"item_key": item, "item_category": category, "brand_name": "Brand", "name": names,
                       "number_of_units": 1, "weight_in_grams": 100, "price_attributes": prices,
                       "time_item_created_in_source_utc": "2022-01-01 00:00:00.000"})


def raw_tables(spark: SparkSession, purchases=(), items=(), promos=()) -> RawTables:
    return RawTables(spark.createDataFrame(list(purchases), PURCHASE_LOGS_SCHEMA),
                     spark.createDataFrame(list(items), ITEM_LOGS_SCHEMA),
                     spark.createDataFrame(list(promos), PROMOS_SCHEMA))
