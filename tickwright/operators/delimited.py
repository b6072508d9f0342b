"""Delimited (CSV) exports: dialect detection, header mapping and extraction.

A file's dialect comes from one aggregation over its lines: whether every line
is valid UTF-8, and its first line (the header). Cells are split by a
quote-aware regular expression for the file's separator, so files with
different separators and header orders are read in one pass: each line looks up
its file's column positions in a per-file plan
instead of binding columns by position across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.headers import clean_header, header_target
from tickwright.functions.numbers import csv_float, csv_int
from tickwright.functions.text import decode_as, drop_bom, is_valid_utf8, strip_trailing_cr
from tickwright.schema import COUNT_COLUMNS, FLOAT_COLUMNS, QUOTE_COLUMNS
from tickwright.session import with_columns_once

# Separators tried in this order; the first that splits the header in two or more wins.
SEPARATORS = [";", ",", "\t"]
# Cells that read as null in text columns.
CSV_NULL_CELLS = ["", "NA", "N/A", "NULL", "NaN"]
# Columns where two mapped header fields make the file fail; for the
# identifier columns the last field wins instead.
UNIQUE_TARGETS = ["SEANCE", *FLOAT_COLUMNS, *COUNT_COLUMNS]

REASON_NO_LINES = "empty file: no line"
REASON_NO_SEPARATOR = "no separator splits the header"
REASON_NO_DATE = "no date column in the header"
REASON_CONFLICT = "conflicting columns: "
REASON_NO_ROWS = "no row with a valid date"
REASON_NO_DATA_LINE = "no data line"


# The loops are possessive: they never step back, so a field of any length fits the stack.
QUOTED_FIELD = r'^"((?:[^"]|"")*+)"$'


def split_fields_raw(text: Column, sep: str) -> Column:
    """Split one CSV line on a literal separator, honouring double-quote quoting.

    Quoted fields keep their quotes here (see :func:`unquote`). The line is
    prefixed with the separator so that every field is matched together with
    the separator before it: no match is empty, so a leading empty field is
    kept. An empty line is one empty field; a trailing separator adds one.
    """
    s = "\\t" if sep == "\t" else sep
    pattern = f'{s}("(?:[^"]|"")*+"(?={s}|$)|[^{s}]*)'
    return F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(pattern), 1)


def unquote(field: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and undouble inner quotes."""
    return F.when(
        field.rlike(QUOTED_FIELD), F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(text: Column, sep: str) -> Column:
    """Split and unquote every field (used on headers, one line per file)."""
    return F.transform(split_fields_raw(text, sep), unquote)


def split_by(text: Column, separator: Column, raw: bool = False) -> Column:
    """Split a line by its file's separator (one of :data:`SEPARATORS`)."""
    fn = split_fields_raw if raw else split_fields
    expr = None
    for sep in SEPARATORS:
        cond = separator == F.lit(sep)
        expr = F.when(cond, fn(text, sep)) if expr is None else expr.when(cond, fn(text, sep))
    return expr


def profile_files(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per file, in one aggregation combined map-side: its number of lines,
    whether every line is valid UTF-8, and its first line."""
    return lines.groupBy("file_path", *(by or [])).agg(
        F.count(F.lit(1)).alias("lines"),
        F.bool_and(is_valid_utf8(F.col("raw"))).alias("_utf8"),
        F.min_by("raw", "line_no").alias("_first"),
        F.min("line_no").alias("header_line_no"),
    )


def detect_file_dialects(lines: DataFrame) -> DataFrame:
    """Per file: encoding, separator, header fields and their number."""
    return dialects_from_profile(profile_files(lines))


def dialects_from_profile(profile: DataFrame) -> DataFrame:
    """Dialects from a :func:`profile_files` table (a per-file projection, no scan)."""
    g = profile
    encoding = F.when(F.col("_utf8"), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1"))
    g = g.select("file_path", "header_line_no", encoding.alias("encoding"), F.col("_first"))
    header_text = strip_trailing_cr(decode_as(drop_bom(F.col("_first")), F.col("encoding")))
    g = g.withColumn("_header_text", header_text)
    splits = {sep: split_fields(F.col("_header_text"), sep) for sep in SEPARATORS}
    separator = None
    for sep in SEPARATORS:
        cond = F.size(splits[sep]) > 1
        separator = F.when(cond, F.lit(sep)) if separator is None else separator.when(cond, F.lit(sep))
    g = g.withColumn("separator", separator)
    header = F.when(F.col("separator").isNotNull(), split_by(F.col("_header_text"), F.col("separator")))
    g = g.withColumn("header", header)
    return g.select(
        "file_path",
        "encoding",
        "separator",
        "header",
        F.coalesce(F.size("header"), F.lit(1)).cast("int").alias("columns"),
        "header_line_no",
    )


def map_csv_headers(dialects: DataFrame) -> DataFrame:
    """One row per header field: position, field, cleaned text and canonical target."""
    fields = dialects.where(F.col("separator").isNotNull()).select(
        "file_path", F.posexplode("header").alias("_pos", "header")
    )
    cleaned = clean_header(F.col("header"))
    return fields.select(
        "file_path",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "header",
        cleaned.alias("cleaned"),
        header_target(cleaned).alias("target"),
    )


def csv_file_plans(dialects: DataFrame) -> DataFrame:
    """Per file: the 1-based field position of each canonical column and a failure reason.

    A file fails without a separator, without a date column, or when two fields
    map to the same date or number column; for group, code and name the last
    field wins.
    """
    targets = F.transform(F.col("header"), lambda h: header_target(clean_header(h)))
    df = dialects.withColumn("_targets", targets)
    def fields_mapped_to(target: str) -> Column:
        return F.filter(
            F.sequence(F.lit(1), F.greatest(F.size("_targets"), F.lit(1))),
            lambda i: F.get(F.col("_targets"), i - 1) == F.lit(target),
        )

    positions = {col: fields_mapped_to(col) for col in QUOTE_COLUMNS}
    df = df.select(
        "file_path",
        "encoding",
        "separator",
        "columns",
        "header_line_no",
        *[F.size(positions[c]).alias(f"_count_{c}") for c in QUOTE_COLUMNS],
        *[F.get(positions[c], F.size(positions[c]) - 1).alias(f"pos_{c}") for c in QUOTE_COLUMNS],
    )
    conflicts = F.array_compact(
        F.array(*[F.when(F.col(f"_count_{c}") > 1, F.lit(c)) for c in UNIQUE_TARGETS])
    )
    reason = (
        F.when(F.col("separator").isNull(), F.lit(REASON_NO_SEPARATOR))
        .when(F.col("_count_SEANCE") == 0, F.lit(REASON_NO_DATE))
        .when(F.size(conflicts) > 0, F.concat(F.lit(REASON_CONFLICT), F.array_join(conflicts, ", ")))
    )
    return df.select(
        "file_path",
        "encoding",
        "separator",
        "columns",
        "header_line_no",
        F.array(*[f"pos_{c}" for c in QUOTE_COLUMNS]).alias("positions"),
        reason.alias("failure"),
    )


def null_cell(cell: Column) -> Column:
    return F.when(~cell.isin(CSV_NULL_CELLS), cell)


def split_data_lines(csv_lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Data lines (after the header) of the files that have a plan, split into cells.

    Lines with more fields than the header are dropped; missing trailing fields
    read as null.
    """
    joined = csv_lines.join(plans, "file_path", "inner").where(
        F.col("line_no") > F.col("header_line_no")
    )
    text = strip_trailing_cr(decode_as(F.col("raw"), F.col("encoding")))
    cells = split_by(text, F.col("separator"), raw=True)
    split = with_columns_once(joined, {"_cells": cells}).drop("raw")
    return split.where(F.size("_cells") <= F.col("columns"))


def _cell(col: str) -> Column:
    """The cell of a canonical column; null where the file has no such column."""
    return unquote(F.get("_cells", F.get("positions", F.lit(QUOTE_COLUMNS.index(col))) - 1))


def coerce_csv_numbers(csv_lines: DataFrame, plans: DataFrame) -> DataFrame:
    """The CSV number rule applied to every distinct cell of the numeric columns."""
    split = split_data_lines(csv_lines, plans.where(F.col("failure").isNull()))
    numeric = [*FLOAT_COLUMNS, *COUNT_COLUMNS]
    cells = F.array(*[_cell(c) for c in numeric])
    values = split.select(F.explode(cells).alias("cell")).where(F.col("cell").isNotNull() & (F.col("cell") != ""))
    distinct = values.distinct()
    return distinct.select("cell", csv_float(F.col("cell")).alias("as_float"), csv_int(F.col("cell")).alias("as_int"))
