"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``; NULL if any part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL-propagation.
    """
    pieces = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(part.cast("string"))
    return F.md5(F.concat(*pieces))


def packed_key(key: Column) -> Column:
    """A text key as bytes: a lower-case hex digest takes half its length, any other text one byte more.

    Digests do not compress, so shuffles of many keys shrink.  Equal keys, and only
    those, are equal when packed; :func:`unpacked_key` gives the text back.
    """
    raw = F.unhex(key)
    return (F.when(F.lower(F.hex(raw)) == key, F.concat(F.lit(b"\x01"), raw))
            .otherwise(F.concat(F.lit(b"\x00"), key.cast("binary"))))


def unpacked_key(packed: Column) -> Column:
    """The text that :func:`packed_key` packed."""
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
