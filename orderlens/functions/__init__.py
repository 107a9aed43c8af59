"""Column-level helpers built only from Spark's built-in functions."""

from orderlens.functions.dates import calendar_days_between, seconds_between
from orderlens.functions.jsontext import is_valid_json, json_signature, parse_json_text
from orderlens.functions.keys import surrogate_key
from orderlens.functions.numeric import as_decimal, mean, percent, ratio, rounded

__all__ = ["as_decimal", "calendar_days_between", "is_valid_json", "json_signature", "mean",
           "parse_json_text", "percent", "ratio", "rounded", "seconds_between", "surrogate_key"]
