"""Canonical column names and Spark schemas of the quote data."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven canonical quote columns, in canonical order.
QUOTE_COLUMNS = [
    "SEANCE",
    "GROUPE",
    "CODE",
    "VALEUR",
    "OUVERTURE",
    "CLOTURE",
    "PLUS_BAS",
    "PLUS_HAUT",
    "QUANTITE_NEGOCIEE",
    "NB_TRANSACTION",
    "CAPITAUX",
]

# Prices come in the order open, close, low, high.
PRICE_COLUMNS = ["OUVERTURE", "CLOTURE", "PLUS_BAS", "PLUS_HAUT"]
FLOAT_COLUMNS = PRICE_COLUMNS + ["CAPITAUX"]
COUNT_COLUMNS = ["QUANTITE_NEGOCIEE", "NB_TRANSACTION"]
IDENTIFIER_COLUMNS = ["VALEUR", "CODE", "GROUPE"]
TEXT_COLUMNS = ["GROUPE", "CODE", "VALEUR"]

# The four columns every analysis reads.
ANALYSIS_COLUMNS = ["SEANCE", "CODE", "VALEUR", "CLOTURE"]


def _quote_schema(seance_type: T.DataType) -> T.StructType:
    fields = [T.StructField("SEANCE", seance_type)]
    for name in QUOTE_COLUMNS[1:]:
        if name in TEXT_COLUMNS:
            dtype: T.DataType = T.StringType()
        elif name in COUNT_COLUMNS:
            dtype = T.LongType()
        else:
            dtype = T.DoubleType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


# A quote history as stored: the session day is still text.
RAW_QUOTE_SCHEMA = _quote_schema(T.StringType())
# A consolidated quote table: the session day is a date.
QUOTE_SCHEMA = _quote_schema(T.DateType())

ARCHIVE_FILES_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("modified_at", T.TimestampType())]
)
ARCHIVE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw", T.BinaryType()),
    ]
)

LAYOUT_LEGACY = "legacy"
LAYOUT_REVISED = "revised"
LAYOUT_CSV = "csv"
