"""JSON text handling on Spark's variant type.

Spark's JSON parser stops after the first complete value, so text such as
``[1]]`` or ``[1] x`` would parse.  To accept exactly the texts that are one
JSON value (RFC 8259, surrounding white space allowed), the text is parsed
inside a two-element array ``[<text>,"<marker>"]``: that parse yields two
elements ending with the marker only when the text is a single complete value
with nothing after it.  The value is element 0 of the same parse, so each
text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker closing the wrapping array; written with a JSON escape so the text
# stays valid JSON, and unlikely in any real payload.
_MARKER_JSON = '"\\u0001end-of-text"'
_MARKER = "\x01end-of-text"


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _MARKER_JSON + "]")))


def _complete(wrapped: Column) -> Column:
    return ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARKER))
            & F.try_variant_get(wrapped, "$[2]", "variant").isNull())


def parse_json_text(text: Column) -> Column:
    """Parse JSON text to a variant; NULL, unparseable or trailing-content text gives NULL."""
    wrapped = _wrapped(text)
    return F.when(_complete(wrapped), F.try_variant_get(wrapped, "$[0]", "variant"))


def is_valid_json(text: Column) -> Column:
    """True when the text is one JSON value, false when it is not, NULL for NULL."""
    return F.when(text.isNotNull(), F.coalesce(_complete(_wrapped(text)), F.lit(False)))


def json_signature(parsed: Column) -> Column:
    """Digest of a parsed JSON value that ignores white space and object key order.

    ``to_json`` of a variant writes object keys sorted and no white space, so two
    texts that differ only in layout or key order get the same digest; array
    order still matters.
    """
    return F.md5(F.to_json(parsed))
