"""Session-date parsing rules.

Three rules are used by the jobs:

* :func:`strict_dmy_date` - the analysis rule: day/month/year with a 1-2 digit
  day and month and a 4-digit year that forms a real calendar date.
* :func:`session_date` - the ingestion rule for mixed formats: day first, with a
  two-digit-year pivot at 25, then an explicit list of fallback formats.
* :func:`month_first_datetime` - the loose-merge rule: month first, with an
  optional time of day.

Each format is a regular-expression shape check followed by Spark's own
``try_to_date`` / ``try_to_timestamp`` parser, which rejects impossible dates
(31/02) with a null instead of an error. Two-digit years are expanded by
rewriting the text before parsing, because Spark's ``yy`` always means 20yy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions.text import strip_ws

# Two-digit years up to this value belong to the 2000s, later ones to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 25

STRICT_DMY_PATTERN = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}$"

# Primary session-date formats, tried in this order; the whole value must match.
# (shape, Spark pattern, whether the year has two digits)
PRIMARY_DATE_FORMATS = [
    (r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}$", "d/M/yyyy", False),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", "d/M/yyyy", True),
    (r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d", False),
    (r"^\d{1,2}-\d{1,2}-(?!0000)\d{4}$", "d-M-yyyy", False),
    (r"^\d{1,2}-\d{1,2}-\d{2}$", "d-M-yyyy", True),
]

# Fallback formats, month first where ambiguous, each optionally followed by a
# space and H:mm or H:mm:ss. (shape, Spark pattern)
_TIME_SHAPE = r"( \d{1,2}:\d{2}(:\d{2})?)?$"
_TIME_PATTERN = "[ H:mm[:ss]]"
FALLBACK_DATETIME_FORMATS = [
    (r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}" + _TIME_SHAPE, "M/d/yyyy" + _TIME_PATTERN),
    (r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}" + _TIME_SHAPE, "d/M/yyyy" + _TIME_PATTERN),
    (r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}" + _TIME_SHAPE, "yyyy-M-d" + _TIME_PATTERN),
    (r"^(?!0000)\d{4}/\d{1,2}/\d{1,2}" + _TIME_SHAPE, "yyyy/M/d" + _TIME_PATTERN),
    (r"^(?!0000)\d{8}" + _TIME_SHAPE, "yyyyMMdd" + _TIME_PATTERN),
]


def strict_dmy_date(col: Column) -> Column:
    """Date of a ``d/m/yyyy`` value (1-2 digit day and month, 4-digit year), else null.

    No white space is tolerated: ``4/3/2019`` is 2019-03-04, while ``31/02/2019``,
    ``2019-03-04`` and ``N/A`` are null.
    """
    return F.when(col.rlike(STRICT_DMY_PATTERN), F.try_to_date(col, "d/M/yyyy"))


def _expand_two_digit_year(text: Column) -> Column:
    """Rewrite a trailing two-digit year as four digits with the pivot."""
    yy = F.substring(text, -2, 2)
    century = F.when(yy <= F.lit(f"{TWO_DIGIT_YEAR_PIVOT:02d}"), F.lit("20")).otherwise(F.lit("19"))
    return F.concat(F.substring(text, 1, F.length(text) - 2), century, yy)


def _primary_candidates(text: Column) -> list[Column]:
    out = []
    for shape, pattern, two_digit in PRIMARY_DATE_FORMATS:
        value = _expand_two_digit_year(text) if two_digit else text
        out.append(F.when(text.rlike(shape), F.try_to_date(value, pattern)))
    return out


def _fallback_candidates(text: Column) -> list[Column]:
    return [
        F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz"))
        for shape, pattern in FALLBACK_DATETIME_FORMATS
    ]


def session_date(col: Column) -> Column:
    """Normalize a mixed-format session date to a date (the ingestion rule).

    The value is stripped, then the primary day-first formats are tried, then the
    fallback list; the first that forms a real calendar date wins.
    ``5/1/25`` is 2025-01-05, ``5/1/26`` 1926-01-05, ``12/25/2020`` 2020-12-25 and
    ``05/01/2022 00:00:00`` 2022-05-01.
    """
    text = strip_ws(col)
    fallback = [c.cast("date") for c in _fallback_candidates(text)]
    return F.coalesce(*_primary_candidates(text), *fallback)


def month_first_datetime(col: Column) -> Column:
    """Parse with the fallback list only (month first); returns timestamp_ntz or null."""
    text = strip_ws(col)
    return F.coalesce(*_fallback_candidates(text))


def slash_session_date(col: Column) -> Column:
    """:func:`session_date` for values already shaped ``d/m/`` plus 2 to 4 digits.

    For such values only three formats of the full rule can match: d/m/yyyy,
    d/m/yy (with the pivot) and the month-first fallback M/d/yyyy; the others
    need a dash, a time, a leading year or eight digits. This smaller expression
    gives the same result for text-bulletin dates.
    """
    four = col.rlike(r"/(?!0000)\d{4}$")
    two = col.rlike(r"/\d{1,2}/\d{2}$")
    return F.coalesce(
        F.when(four, F.try_to_date(col, "d/M/yyyy")),
        F.when(two, F.try_to_date(_expand_two_digit_year(col), "d/M/yyyy")),
        F.when(four, F.try_to_date(col, "M/d/yyyy")),
    )
