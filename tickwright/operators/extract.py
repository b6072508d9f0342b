"""One-pass reading of quotes from archive lines of all three layouts.

Every line is tagged with its file's layout and, for CSV files, the file's dialect and
column positions (per-file tables). :func:`read_lines` then reads each line by its layout
and never drops one: a line that gives no quote carries the first reason why. Quotes,
lost lines and recovered names are views of that one reading, so they cannot disagree.

A line of either kind is first cut into the same eleven texts, in canonical order, and
these are typed together. Each step is a projection of its own over few columns; that
keeps the generated methods small enough for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.dates import session_date, slash_session_date
from tickwright.functions.numbers import PLAIN_NUMBER_PATTERN, TEXT_NULL_TOKENS, finite, truncate_to_long
from tickwright.functions.text import decode_as, decode_utf8_lenient, normalize_ws, strip_trailing_cr, strip_ws
from tickwright.operators.clean import has_any_price
from tickwright.operators.delimited import null_cell, split_by, unquote
from tickwright.operators.text_quotes import (
    ANY_NUMBER_TOKEN,
    DATED_LINE_PATTERN,
    LEGACY_DATE_PATTERN,
    LEGACY_LINE_PATTERN,
    MEASURE_TOKENS,
    MIN_TOKENS,
    REVISED_DATE_PATTERN,
    REVISED_LINE_PATTERN,
    UP_TO_LAST_NUMBER,
    legacy_keep,
    revised_keep,
)
from tickwright.schema import (
    COUNT_COLUMNS,
    LAYOUT_CSV,
    LAYOUT_LEGACY,
    LAYOUT_REVISED,
    PRICE_COLUMNS,
    QUOTE_COLUMNS,
)
from tickwright.session import with_columns_once

MEASURES = [*PRICE_COLUMNS, *COUNT_COLUMNS, "CAPITAUX"]
PLAN_COLUMNS = {
    "encoding": "string",
    "separator": "string",
    "columns": "int",
    "header_line_no": "bigint",
    "failure": "string",
    "positions": "array<int>",
}

# Why a line gives no quote. The first that applies counts, in this order within a layout.
NO_DATA = "no data"  # the header of a CSV file, or an empty line
FILTERED = "filtered"  # text: a page header, ruler or markup, or no leading date
FILE = "file"  # CSV: the file has no separator or no usable header
FIELDS = "fields"  # too few tokens, no name, or more cells than the header
DATE = "date"  # no real date
PRICE = "price"  # revised layout: no price at all


def tag_lines(routed: DataFrame, csv_plans: DataFrame | None) -> DataFrame:
    """Routed lines with their CSV file's plan (null for text files, which need no plans)."""
    if csv_plans is None:
        return routed.withColumns({name: F.lit(None).cast(kind) for name, kind in PLAN_COLUMNS.items()})
    return routed.join(csv_plans.select("file_path", *PLAN_COLUMNS), "file_path", "left")


def typed_measures(texts: Column, is_csv: Column) -> Column:
    """The doubles of measure texts by the rule of their layout, null where there is none.

    Bulletins write sentinels for "no value" and decimal commas; CSV exports do neither.
    """
    plain = F.transform(
        texts,
        lambda t: F.when(is_csv, strip_ws(t)).when(~t.isin(TEXT_NULL_TOKENS), F.replace(t, F.lit(","), F.lit("."))),
    )
    numbers = F.transform(plain, lambda t: F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double")))
    return F.transform(numbers, finite)


def measure_columns(values: Column) -> dict[str, Column]:
    """The seven measures of an array of doubles; counts are truncated, 0 where missing."""
    found = {name: F.get(values, F.lit(i)) for i, name in enumerate(MEASURES)}
    return {name: truncate_to_long(v) if name in COUNT_COLUMNS else v for name, v in found.items()}


def read_lines(tagged: DataFrame, with_csv: bool = True) -> DataFrame:
    """Every tagged line with its quote, or with the reason why it has none.

    Returns file_path, line_no, layout, raw, text, tokens (the words after a bulletin's
    date, joined by single blanks), the eleven quote columns and reason (null for a quote).
    Without CSV files among them, ``with_csv`` leaves their rules out.
    """
    layout, text, reason = F.col("layout"), F.col("text"), F.col("reason")
    is_csv, is_legacy = (layout == LAYOUT_CSV) if with_csv else F.lit(False), layout == LAYOUT_LEGACY
    unread = reason.isNull()

    lines = tagged.withColumn(
        "text",
        F.when(is_csv, strip_trailing_cr(decode_as(F.col("raw"), F.col("encoding")))).otherwise(
            strip_ws(decode_utf8_lenient(F.col("raw")))
        ),
    )
    csv_reason = F.when(F.col("line_no") <= F.col("header_line_no"), NO_DATA).when(F.col("failure").isNotNull(), FILE)
    keep = F.when(is_legacy, legacy_keep(text)).otherwise(revised_keep(text))
    lines = lines.withColumn("reason", F.when(is_csv, csv_reason).when(text == "", NO_DATA).when(~keep, FILTERED))

    # Bulletins: the leading date, and the words after it with the match that bounds the name.
    date_text = F.when(is_legacy, F.regexp_extract(text, LEGACY_DATE_PATTERN, 0)).otherwise(
        F.regexp_extract(text, REVISED_DATE_PATTERN, 0)
    )
    lines = lines.withColumn("date_text", F.when(unread & ~is_csv, date_text))
    lines = lines.withColumn("tokens", normalize_ws(F.substr(text, F.length("date_text") + 1)))
    match = F.when(is_legacy, F.regexp_extract("tokens", LEGACY_LINE_PATTERN, 0)).otherwise(
        F.regexp_extract("tokens", REVISED_LINE_PATTERN, 0)
    )
    lines = lines.withColumns({"_match": F.rtrim(match), "_words": F.split("tokens", " ")})
    # The match ends with the seventh measure, so the blanks in it tell how long the name is.
    blanks = F.length("_match") - F.length(F.replace("_match", F.lit(" "), F.lit("")))
    lines = lines.withColumn("_name", blanks - (MEASURE_TOKENS + 1))
    # CSV files: the cells.
    lines = lines.withColumn("_cells", F.when(unread & is_csv, split_by(text, F.col("separator"), raw=True)))

    words, name = F.col("_words"), F.greatest("_name", F.lit(0))
    bulletin = F.concat(
        F.array("date_text", F.get(words, F.lit(0)), F.get(words, F.lit(1)), F.array_join(F.slice(words, F.lit(3), name), " ")),
        F.slice(words, name + 3, F.lit(MEASURE_TOKENS)),
    )
    export = F.transform("positions", lambda at: null_cell(unquote(F.get(F.col("_cells"), at - 1))))
    too_many = F.size("_cells") > F.col("columns")
    lines = lines.withColumn("_fields", F.when(unread & is_csv & ~too_many, export).when(unread & ~is_csv, bulletin))

    seance = F.get("_fields", F.lit(0))
    lines = lines.withColumn("SEANCE", F.when(is_csv, session_date(seance)).otherwise(slash_session_date(seance)))
    dateless = F.col("SEANCE").isNull()
    bad_words = (F.size("_words") < MIN_TOKENS) | (F.col("_match") == "")
    lines = lines.withColumn(
        "reason",
        F.when(~unread, reason)
        .when(is_csv, F.when(too_many, FIELDS).when(dateless, DATE))
        .otherwise(F.when(dateless, DATE).when(bad_words, FIELDS)),
    )
    lines = lines.withColumn("_values", F.when(unread, typed_measures(F.slice("_fields", 5, MEASURE_TOKENS), is_csv)))
    texts = {c: F.get("_fields", F.lit(i + 1)) for i, c in enumerate(["GROUPE", "CODE", "VALEUR"])}
    lines = lines.withColumns({**texts, **measure_columns(F.col("_values"))})
    priceless = unread & (layout == LAYOUT_REVISED) & ~has_any_price()
    # Made once per row: filters on these columns would otherwise repeat the whole reading.
    result = {"_reason": F.when(priceless, PRICE).otherwise(reason), **{f"_{c}": F.col(c) for c in QUOTE_COLUMNS}}
    final = with_columns_once(lines.select("file_path", "line_no", "layout", "raw", "text", "tokens", "reason", *QUOTE_COLUMNS), result)
    return final.select(
        "file_path", "line_no", "layout", "raw", "text", "tokens", *[F.col(name).alias(name[1:]) for name in result]
    )


def extract_quotes(read: DataFrame) -> DataFrame:
    """The quotes (file_path, line_no and the eleven columns) among lines that were read."""
    return read.where("reason is null").select("file_path", "line_no", *QUOTE_COLUMNS)


def lost_lines(read: DataFrame) -> DataFrame:
    """Lines that look like quotes but give none, each with the first reason and its bytes.

    A bulletin line looks like a quote when it starts with a day, a month and a year; a CSV
    line when it is neither the first of its file nor blank.
    """
    is_csv = F.col("layout") == LAYOUT_CSV
    like_quote = F.when(is_csv, strip_ws(F.col("text")) != "").otherwise(F.col("text").rlike(DATED_LINE_PATTERN))
    lost = F.col("reason").isNotNull() & (F.col("reason") != NO_DATA)
    return read.where(lost & like_quote).select("file_path", "line_no", "layout", "reason", "raw")


def recover_shifted_quotes(read: DataFrame) -> DataFrame:
    """Quotes of bulletins read again from the right end, where that gives another name.

    The standard reading ends a name at its first number, so ``FUND 21`` loses its 21 and
    every measure moves one place. Here the last seven words up to the line's last number
    are the measures, and all words between the code and them are the name. Lines with fewer
    than nine such words, or with a price that is no number, are left out.
    """
    quotes = read.where((F.col("reason").isNull()) & (F.col("layout") != LAYOUT_CSV))
    words = F.split(F.rtrim(F.regexp_extract("tokens", UP_TO_LAST_NUMBER, 0)), " ")
    again = quotes.select("file_path", "line_no", "SEANCE", "GROUPE", "CODE", F.col("VALEUR").alias("_first"), "tokens")
    again = with_columns_once(again, {"_words": words})
    name = F.size("_words") - (MEASURE_TOKENS + 2)
    again = again.where(name >= 0).select(
        "*",
        F.array_join(F.slice("_words", F.lit(3), name), " ").alias("VALEUR"),
        F.slice("_words", name + 3, F.lit(MEASURE_TOKENS)).alias("_measures"),
    )
    prices = F.slice("_measures", 1, len(PRICE_COLUMNS))
    shifted = again.where((F.col("VALEUR") != F.col("_first")) & F.forall(prices, lambda t: t.rlike(ANY_NUMBER_TOKEN)))
    typed = shifted.withColumn("_values", typed_measures(F.col("_measures"), F.lit(False)))
    return typed.withColumns(measure_columns(F.col("_values"))).select("file_path", "line_no", *QUOTE_COLUMNS)
