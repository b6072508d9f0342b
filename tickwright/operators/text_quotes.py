"""Rules of the two text-bulletin layouts.

Both layouts are whitespace-separated lines: a leading date, then group, code,
the security name (a variable number of words), then open, close, low, high,
quantity, trades and turnover. The name ends at the first numeric token from
the third token on; the two layouts differ in what counts as numeric, in which
lines are skipped, and in whether an empty name or a priceless row is kept.
The rules are stated here; :mod:`tickwright.operators.extract` applies them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.numbers import text_float, text_int
from tickwright.functions.text import split_ws
from tickwright.schema import LAYOUT_LEGACY

# Leading date of a data line: 1-2 digit day and month, then 4 digits or, failing
# that, 2 (legacy) / 2 to 4 digits, longest match (revised).
LEGACY_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/(?:\d{4}|\d{2})"
REVISED_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{2,4}"

# Legacy: a line is skipped when its upper-cased text contains one of these.
LEGACY_SKIP_WORDS = ["SEANCE", "GROUPE", "------", "<HR>"]
# Revised: skipped when it starts with one of these (case as written) ...
REVISED_SKIP_PREFIXES = ["SEANCE", "------", "Erreur"]
# ... contains this (as written) ...
REVISED_SKIP_CONTAINS = "GROUPE CODE"
# ... contains this in any case, or holds only dashes and spaces.
MARKUP_RULE = "<HR>"
RULER_PATTERN = r"^[- ]+$"

# First numeric token from the third on: where the security name ends.
LEGACY_NUMBER_TOKEN = r"^\d+([.,]\d+)?$"
REVISED_NUMBER_TOKEN = r"^(\d+\.\d+|\d+,\d+|\d{1,6})$"

# Any number, whatever the layout; and a line's words up to its last number. The name that
# holds a number is found from there (see operators.extract.recover_shifted_quotes).
ANY_NUMBER_TOKEN = r"^\d+(?:[.,]\d+)?$"
UP_TO_LAST_NUMBER = r"^(?:.* )?\d+(?:[.,]\d+)?(?= |$)"
# A line that starts like a quote, in any layout.
DATED_LINE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{2}"

MIN_TOKENS = 10
MEASURE_TOKENS = 7


def legacy_keep(text: Column) -> Column:
    upper = F.upper(text)
    skip = None
    for w in LEGACY_SKIP_WORDS:
        c = upper.contains(w)
        skip = c if skip is None else skip | c
    return ~skip & text.rlike(LEGACY_DATE_PATTERN)


def revised_keep(text: Column) -> Column:
    skip = F.upper(text).contains(MARKUP_RULE) | text.contains(REVISED_SKIP_CONTAINS) | text.rlike(RULER_PATTERN)
    for p in REVISED_SKIP_PREFIXES:
        skip = skip | text.startswith(p)
    return ~skip & text.rlike(REVISED_DATE_PATTERN)


def filter_data_lines(decoded: DataFrame) -> DataFrame:
    """Keep lines that can hold a quote and extract their leading date text."""
    text, layout = F.col("text"), F.col("layout")
    is_legacy = layout == LAYOUT_LEGACY
    keep = F.when(is_legacy, legacy_keep(text)).otherwise(revised_keep(text))
    date_text = F.when(is_legacy, F.regexp_extract(text, LEGACY_DATE_PATTERN, 0)).otherwise(
        F.regexp_extract(text, REVISED_DATE_PATTERN, 0)
    )
    return decoded.where(keep).select("file_path", "line_no", "layout", date_text.alias("date_text"), "text")


def _line_pattern(number_token: str, allow_empty_name: bool) -> str:
    """One regular expression over a whitespace-normalized line (single spaces).

    Name tokens are the tokens after the code that are not numeric, so the
    name ends at the first numeric token from the third on; that token must be
    followed by six more tokens. The revised layout also needs a non-empty name.
    The name loop is possessive, so a line of any length fits the stack.
    """
    number = number_token[1:-1]
    word = rf"(?!(?:{number})(?: |$))[^ ]+ "
    name = rf"((?:{word})*+)" if allow_empty_name else rf"((?:{word})++)"
    return rf"^[^ ]+ [^ ]+ {name}({number})(?: [^ ]+){{6}}(?: |$)"


LEGACY_LINE_PATTERN = _line_pattern(LEGACY_NUMBER_TOKEN, allow_empty_name=True)
REVISED_LINE_PATTERN = _line_pattern(REVISED_NUMBER_TOKEN, allow_empty_name=False)


def text_tokens(decoded: DataFrame) -> DataFrame:
    """Every distinct whitespace-separated token of the text lines."""
    return decoded.select(F.explode(split_ws(F.col("text"))).alias("token")).where(F.col("token") != "").distinct()


def parse_text_numbers(decoded: DataFrame) -> DataFrame:
    """The text number rule applied to every distinct token."""
    tok = F.col("token")
    return text_tokens(decoded).select("token", text_float(tok).alias("as_float"), text_int(tok).alias("as_int"))
