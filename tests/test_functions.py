"""Column helpers: strict JSON validity, exact rounding, time gaps, keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_days_between, seconds_between
from orderlens.functions.jsontext import is_valid_json, json_signature, parse_json_text
from orderlens.functions.keys import packed_key, surrogate_key, unpacked_key
from orderlens.functions.numeric import percent, ratio


def test_json_validity_is_strict(spark):
    # Made-up texts: valid values, then malformed ones.
    cases = {"[1]": True, "  [1]  ": True, "null": True, '"x"': True, '{"a":1,"a":2}': True,
             "[1]]": False, "[1] x": False, "[1] [2]": False, "[1,]": False, "NaN": False, "01": False,
             "": False, '{"a":1} // note': False, '[{"item_key": "3': False, "{'a': 1}": False}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", is_valid_json(F.col("t")).alias("ok")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_signature_ignores_layout_and_key_order_but_not_entry_order(spark):
    texts = ['[{"a": 1, "b": 2}]', '[{"b":2,"a":1}]', '[{"a":2,"b":1}]', '[1, 2]', '[2, 1]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    sig = [r[0] for r in df.select(json_signature(parse_json_text(F.col("t")))).collect()]
    assert sig[0] == sig[1] and sig[0] != sig[2] and sig[3] != sig[4]


def test_ratios_round_half_away_from_zero_exactly(spark):
    rows = [(1, 8), (-1, 8), (201, 200), (1, 3), (2, 3), (5, 0), (None, 4), (123456789012345, 987654321)]
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()]
    assert got[:7] == [12.5, -12.5, 100.5, 33.33, 66.67, None, None]
    assert got[7] == float(round(Decimal(123456789012345 * 100) / Decimal(987654321), 2))
    dec = spark.createDataFrame([(Decimal("0.0050"), 1), (Decimal("-0.0050"), 1), (Decimal("2.0049"), 1)],
                                "s decimal(12,4), n bigint")
    assert [r[0] for r in dec.select(ratio(F.col("s"), F.col("n"), 2)).collect()] == [0.01, -0.01, 2.0]


def test_time_gaps_count_boundaries_and_calendar_days(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 10, 0, 0, 900000), dt.datetime(2023, 1, 1, 10, 5, 1, 100000)),
                                (dt.datetime(2023, 1, 1, 23, 59), dt.datetime(2023, 1, 2, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = df.select(seconds_between(F.col("a"), F.col("b")), calendar_days_between(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(301, 0), (120, 1)]


def test_surrogate_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("p", "i"), ("p", None)], "a string, b string")
    got = [r[0] for r in df.select(surrogate_key(F.col("a"), F.col("b"))).collect()]
    import hashlib
    assert got == [hashlib.md5(b"p|i").hexdigest(), None]


def test_packed_keys_are_short_distinct_and_give_the_text_back(spark):
    digest = "0a1b" * 8  # made up, as are the others
    keys = [digest, digest.upper(), digest + "\n", digest[:-1], "", "GHOST", "\x01ab", "ü", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string").select("k", packed_key(F.col("k")).alias("p"))
    rows = df.withColumn("back", unpacked_key(F.col("p"))).collect()
    assert [r["back"] for r in rows] == keys
    assert len({r["p"] and bytes(r["p"]) for r in rows}) == len(keys)
    assert len(rows[0]["p"]) == 17
