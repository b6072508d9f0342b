"""Number rules of the two source families.

Text bulletins write decimal commas and use sentinels for "no value"; CSV
exports keep zero as zero and reject decimal commas. Both guard the cast with a
regular expression because Spark's own string-to-double cast also accepts
suffixes such as ``1d`` and the words ``NaN`` and ``Infinity``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Exact tokens that mean "no value" in the text bulletins: null for prices and
# turnover, zero for counts.
TEXT_NULL_TOKENS = ["0", "0.000", "0,000", "N/A", "NULL"]

_BIGINT_LIMIT = 2.0**63
_DOUBLE_MAX = 1.7976931348623157e308


def finite(value: Column) -> Column:
    """The value, or null when it is infinite."""
    return F.when(F.abs(value) <= F.lit(_DOUBLE_MAX), value)


def plain_number(text: Column) -> Column:
    """Double of a plain decimal text, null for anything else or a non-finite result."""
    return finite(F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double")))


def truncate_to_long(value: Column) -> Column:
    """Truncate toward zero; 0 for null or values outside bigint."""
    in_range = (value >= F.lit(-_BIGINT_LIMIT)) & (value < F.lit(_BIGINT_LIMIT))
    return F.coalesce(F.when(in_range, value.cast("bigint")), F.lit(0).cast("bigint"))


def _is_text_null(token: Column) -> Column:
    return token.isin(TEXT_NULL_TOKENS) | (token == "")


def text_float(token: Column) -> Column:
    """Text-bulletin float rule: sentinels give null, a decimal comma is a point."""
    return F.when(~_is_text_null(token), plain_number(F.translate(token, ",", ".")))


def text_int(token: Column) -> Column:
    """Text-bulletin integer rule: sentinels and failures give 0, values truncate."""
    parsed = F.when(~_is_text_null(token), plain_number(F.translate(token, ",", ".")))
    return truncate_to_long(parsed)


def csv_float(cell: Column) -> Column:
    """CSV float rule: surrounding blanks ignored, zero stays zero, ``7,810`` is null."""
    return plain_number(strip_ws(cell))


def csv_int(cell: Column) -> Column:
    """CSV integer rule: the float rule truncated toward zero, else 0."""
    return truncate_to_long(csv_float(cell))
