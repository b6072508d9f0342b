"""CSV export of a quote table and its lossless read-back.

The export is one folder of part files, each with the header line, written in
the DataFrame's partition order so that reading the parts in name order follows
a preceding sort. Dates are written ``dd/MM/yyyy``; doubles in plain decimal
notation (Spark would otherwise write ``1.23456785E7``) with the shortest digits
that read back to the same double; a null is an empty field and an empty string
is written ``""``; fields holding a separator, quote, line break or surrounding
blank are quoted, with quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.schema import QUOTE_SCHEMA

DATE_FORMAT = "dd/MM/yyyy"
# Marker no field contains: it makes the reader keep a quoted empty field ("")
# as an empty string while an unquoted empty field reads as null.
_READ_NULL_MARKER = "\u0000"

# Fields with a separator, a quote, a line break or a surrounding blank are quoted.
NEEDS_QUOTES = r'[,"\r\n]|^\s|\s$'

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": _READ_NULL_MARKER,
    "dateFormat": DATE_FORMAT,
    "mode": "FAILFAST",
    "multiLine": "true",
}


def plain_decimal(value: Column) -> Column:
    """Plain decimal text of a double, without exponent, that reads back exactly.

    Spark renders a double with the shortest round-trip digits, switching to
    scientific notation outside [1e-3, 1e7); the exponent form is rewritten by
    moving the decimal point.
    """
    s = value.cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pattern, 1)
    lead = F.regexp_extract(s, pattern, 2)
    frac = F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", "")
    exp = F.regexp_extract(s, pattern, 4)
    digits = F.concat(lead, frac)
    e = F.when(exp == "", F.lit(0)).otherwise(exp).try_cast("int")
    n = F.length(digits)
    positive = F.when(
        n <= e + 1,
        F.concat(F.rpad(digits, e + 1, F.lit("0")), F.lit(".0")),
    ).otherwise(F.concat(F.substring(digits, F.lit(1), e + 1), F.lit("."), F.substring(digits, e + 2, n)))
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    rewritten = F.concat(sign, F.when(e >= 0, positive).otherwise(negative))
    return F.when(s.rlike(pattern), rewritten).otherwise(s)


def format_for_csv(df: DataFrame) -> DataFrame:
    """Render every column as the text the export writes."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, DATE_FORMAT)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = plain_decimal(c.cast("double"))
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def csv_line(df: DataFrame) -> Column:
    """The CSV line of each row of a table of texts."""
    fields = []
    for name in df.columns:
        text = F.col(f"`{name}`")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.when(text.isNull(), "").when((text == "") | text.rlike(NEEDS_QUOTES), quoted).otherwise(text))
    return F.concat_ws(",", *fields)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a new CSV folder; fails when the folder exists.

    The lines are built here and written as text, because the CSV writer does not quote
    surrounding blanks. The first row of each partition brings its part's header line.
    """
    texts = format_for_csv(df)
    first_of_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    line = csv_line(texts)
    header = F.lit(",".join(texts.columns) + "\n")
    texts.select(F.when(first_of_part, F.concat(header, line)).otherwise(line).alias("value")).write.text(path)
    if df.sparkSession.read.text(path).isEmpty():
        texts.limit(0).write.mode("append").option("header", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = QUOTE_SCHEMA) -> DataFrame:
    """Read an exported CSV folder back with a fixed schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_quote_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a consolidated CSV export as the analysis jobs do: the date stays text."""
    from tickwright.schema import RAW_QUOTE_SCHEMA

    return read_csv(spark, path, RAW_QUOTE_SCHEMA)
