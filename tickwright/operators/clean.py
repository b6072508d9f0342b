"""Projections, filters and cleaning of a quote table.

Each function is a ``DataFrame -> DataFrame`` transformation that chains with
``DataFrame.transform``. None of them shuffles except :func:`dedupe_quotes`
(a hash aggregation with map-side combining) and the sorts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.dates import strict_dmy_date
from tickwright.functions.text import strip_ws
from tickwright.schema import ANALYSIS_COLUMNS, IDENTIFIER_COLUMNS, PRICE_COLUMNS, QUOTE_COLUMNS

FILLED_TEXT = "0.0"


def load_quote_history(quotes: DataFrame) -> DataFrame:
    """Type SEANCE strictly as day/month/year (null otherwise); nothing else changes."""
    return quotes.withColumn("SEANCE", strict_dmy_date(F.col("SEANCE")))


def quote_table_shape(quotes: DataFrame) -> tuple[int, int]:
    """Row and column count of a table, as the loading step reports them."""
    return quotes.count(), len(quotes.columns)


def select_analysis_columns(quotes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Project onto the analysis columns; fail listing what is available when one is missing."""
    columns = columns or ANALYSIS_COLUMNS
    missing = [c for c in columns if c not in quotes.columns]
    if missing:
        raise ValueError(
            f"missing column(s) {missing}; available columns: {list(quotes.columns)}"
        )
    return quotes.select(*columns)


def drop_invalid_dates(quotes: DataFrame) -> DataFrame:
    """Keep rows whose SEANCE is a real day/month/year date, typed as a date."""
    return quotes.withColumn("SEANCE", strict_dmy_date(F.col("SEANCE"))).where(F.col("SEANCE").isNotNull())


def has_any_price(prices: list[str] | None = None) -> Column:
    prices = prices or PRICE_COLUMNS
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(p), F.lit(0.0)) != 0 for p in prices])


def drop_priceless_quotes(quotes: DataFrame) -> DataFrame:
    """Drop rows whose four prices are all zero or null, whatever their volume."""
    return quotes.where(has_any_price())


def drop_incomplete_quotes(quotes: DataFrame) -> DataFrame:
    """Drop all-null rows, then rows without CODE or VALEUR (empty strings stay)."""
    return quotes.dropna(how="all").dropna(subset=["CODE", "VALEUR"])


def trim_identifiers(quotes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip surrounding Unicode white space from VALEUR, CODE and GROUPE; null stays null."""
    columns = columns or IDENTIFIER_COLUMNS
    return quotes.withColumns({c: strip_ws(F.col(c).cast("string")) for c in columns})


def dedupe_quotes(quotes: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, null equal to null.

    A hash aggregation: each task first removes the repeats it holds, so a group
    of copies, however large, shrinks to one row per task before the shuffle.
    """
    return quotes.dropDuplicates()


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """The consolidation's validation: drop incomplete rows, de-duplicate, then strip.

    Stripping comes last, so rows that differed only by padding both remain.
    """
    return quotes.transform(drop_incomplete_quotes).transform(dedupe_quotes).transform(trim_identifiers)


def fill_missing_values(quotes: DataFrame) -> DataFrame:
    """The four analysis columns with every null replaced by zero (text "0.0")."""
    return quotes.select(
        *[F.coalesce(F.col(c), F.lit(FILLED_TEXT)).alias(c) for c in ("SEANCE", "CODE", "VALEUR")],
        F.coalesce(F.col("CLOTURE"), F.lit(0.0)).alias("CLOTURE"),
    )


def profile_rows(quotes: DataFrame) -> DataFrame:
    """Rows of the whole-history profile: SEANCE, CODE, VALEUR as stored, CLOTURE filled."""
    return quotes.select("SEANCE", "CODE", "VALEUR", F.coalesce(F.col("CLOTURE"), F.lit(0.0)).alias("CLOTURE"))


def quote_calendar(quotes: DataFrame) -> DataFrame:
    """Filled analysis rows with SEANCE typed strictly and its year and month; none dropped."""
    filled = fill_missing_values(quotes).withColumn("SEANCE", strict_dmy_date(F.col("SEANCE")))
    return filled.withColumns(
        {"ANNEE": F.year("SEANCE").cast("int"), "MOIS": F.month("SEANCE").cast("int")}
    )


def analysis_rows(quotes: DataFrame) -> DataFrame:
    """Rows of the yearly analysis: filled, valid dates only, with ANNEE (no month)."""
    filled = fill_missing_values(quotes).withColumn("SEANCE", strict_dmy_date(F.col("SEANCE")))
    return filled.where(F.col("SEANCE").isNotNull()).withColumn("ANNEE", F.year("SEANCE").cast("int"))


def slice_year(rows: DataFrame, year: int) -> DataFrame:
    """One year's analysis rows."""
    return rows.where(F.col("ANNEE") == F.lit(year))


def session_day(quotes: DataFrame) -> Column:
    """SEANCE as a date: itself when already typed, else by the strict day/month/year rule."""
    from pyspark.sql import types as T

    if isinstance(quotes.schema["SEANCE"].dataType, T.DateType):
        return F.col("SEANCE")
    return strict_dmy_date(F.col("SEANCE"))


def history_sort_keys(quotes: DataFrame) -> list[Column]:
    """Real date, then name by code point, then the other columns in table order; nulls last."""
    keys = [session_day(quotes).asc_nulls_last(), F.col("VALEUR").asc_nulls_last()]
    keys += [F.col(c).asc_nulls_last() for c in quotes.columns if c != "VALEUR"]
    return keys


def with_positions(sorted_df: DataFrame, name: str = "position") -> DataFrame:
    """Number the rows of a sorted DataFrame 1..n without a single-partition window.

    Rows keep their sorted order inside each range partition, so each row's
    position is the number of rows in earlier partitions plus its index inside
    its own partition. The per-partition counts are a tiny aggregate.
    """
    from tickwright.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(sorted_df.sparkSession)
    # Written once to the shared checkpoint folder: the counts and the numbering
    # then read the same rows in the same partitions, even after a lost executor.
    tagged = sorted_df.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    from pyspark.sql.window import Window

    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset", "_first")
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    )
    return out.drop("_pid", "_mid", "_offset", "_first")


def sort_quotes(quotes: DataFrame) -> DataFrame:
    """The history in real-date then name order, with its 1-based position."""
    ordered = quotes.sort(*history_sort_keys(quotes))
    return with_positions(ordered).select("position", *quotes.columns)


def preview_quotes(quotes: DataFrame, n: int = 3) -> DataFrame:
    """The first n rows in history order: date, name cut to 30 characters, close, volume."""
    head = quotes.sort(*history_sort_keys(quotes)).limit(n)
    from pyspark.sql.window import Window

    return head.select(
        F.row_number().over(Window.orderBy(*history_sort_keys(quotes))).cast("bigint").alias("position"),
        "SEANCE",
        F.coalesce(F.substring("VALEUR", 1, 30), F.lit("N/A")).alias("VALEUR"),
        "CLOTURE",
        "QUANTITE_NEGOCIEE",
    )


def canonical(quotes: DataFrame) -> DataFrame:
    """Keep the eleven canonical columns in canonical order."""
    return quotes.select(*QUOTE_COLUMNS)


# Reference SQL (DuckDB, over a view named daily_quotes) stating what the
# cleaning jobs return; the tests compare the jobs with it.

STRICT_DATE_SQL = (
    r"CASE WHEN regexp_full_match(SEANCE, '\d{1,2}/\d{1,2}/\d{4}') "
    r"THEN try_strptime(SEANCE, '%d/%m/%Y')::DATE END"
)
_WS_SQL = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


LOAD_QUOTE_HISTORY_SQL = f"""
SELECT {STRICT_DATE_SQL} AS SEANCE, GROUPE, CODE, VALEUR, OUVERTURE, CLOTURE, PLUS_BAS, PLUS_HAUT,
       QUANTITE_NEGOCIEE, NB_TRANSACTION, CAPITAUX
FROM daily_quotes
"""

SELECT_ANALYSIS_COLUMNS_SQL = "SELECT SEANCE, CODE, VALEUR, CLOTURE FROM daily_quotes"

DROP_INVALID_DATES_SQL = f"SELECT * FROM ({LOAD_QUOTE_HISTORY_SQL}) WHERE SEANCE IS NOT NULL"

DROP_PRICELESS_QUOTES_SQL = """
SELECT * FROM daily_quotes
WHERE coalesce(OUVERTURE, 0) <> 0 OR coalesce(CLOTURE, 0) <> 0
   OR coalesce(PLUS_BAS, 0) <> 0 OR coalesce(PLUS_HAUT, 0) <> 0
"""

DROP_INCOMPLETE_QUOTES_SQL = "SELECT * FROM daily_quotes WHERE CODE IS NOT NULL AND VALEUR IS NOT NULL"

TRIM_IDENTIFIERS_SQL = f"""
SELECT SEANCE, {_strip_sql('GROUPE')} AS GROUPE, {_strip_sql('CODE')} AS CODE, {_strip_sql('VALEUR')} AS VALEUR,
       OUVERTURE, CLOTURE, PLUS_BAS, PLUS_HAUT, QUANTITE_NEGOCIEE, NB_TRANSACTION, CAPITAUX
FROM daily_quotes
"""

DEDUPE_QUOTES_SQL = "SELECT DISTINCT * FROM daily_quotes"

VALIDATE_QUOTES_SQL = f"""
SELECT SEANCE, {_strip_sql('GROUPE')} AS GROUPE, {_strip_sql('CODE')} AS CODE, {_strip_sql('VALEUR')} AS VALEUR,
       OUVERTURE, CLOTURE, PLUS_BAS, PLUS_HAUT, QUANTITE_NEGOCIEE, NB_TRANSACTION, CAPITAUX
FROM (SELECT DISTINCT * FROM daily_quotes WHERE CODE IS NOT NULL AND VALEUR IS NOT NULL)
"""

FILL_MISSING_VALUES_SQL = """
SELECT coalesce(SEANCE, '0.0') AS SEANCE, coalesce(CODE, '0.0') AS CODE, coalesce(VALEUR, '0.0') AS VALEUR,
       coalesce(CLOTURE, 0.0) AS CLOTURE
FROM daily_quotes
"""

QUOTE_CALENDAR_SQL = f"""
SELECT d AS SEANCE, CODE, VALEUR, CLOTURE, year(d)::INT AS ANNEE, month(d)::INT AS MOIS
FROM (SELECT {STRICT_DATE_SQL.replace('SEANCE', 'f.SEANCE')} AS d, f.* EXCLUDE (SEANCE)
      FROM ({FILL_MISSING_VALUES_SQL}) f)
"""

ANALYSIS_ROWS_SQL = f"""
SELECT SEANCE, CODE, VALEUR, CLOTURE, ANNEE FROM ({QUOTE_CALENDAR_SQL}) WHERE SEANCE IS NOT NULL
"""

QUOTES_FOR_YEAR_SQL = f"SELECT * FROM ({ANALYSIS_ROWS_SQL}) WHERE ANNEE = 2019"

SORT_QUOTES_SQL = f"""
SELECT row_number() OVER (ORDER BY {STRICT_DATE_SQL} ASC NULLS LAST, VALEUR ASC NULLS LAST,
         SEANCE, GROUPE, CODE, OUVERTURE, CLOTURE, PLUS_BAS, PLUS_HAUT, QUANTITE_NEGOCIEE, NB_TRANSACTION, CAPITAUX
         NULLS LAST)::BIGINT AS position, *
FROM daily_quotes
"""

PREVIEW_QUOTES_SQL = f"""
SELECT position, SEANCE, coalesce(substring(VALEUR, 1, 30), 'N/A') AS VALEUR, CLOTURE, QUANTITE_NEGOCIEE
FROM ({SORT_QUOTES_SQL}) WHERE position <= 3
"""
