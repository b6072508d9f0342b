"""Data-quality reports of a quote history.

Each report is a single aggregation (one scan, partial aggregation on every
task, a one-row or per-year result); exact distinct counts are planned by Spark
as an expand-and-aggregate that is also combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwright.operators.clean import STRICT_DATE_SQL
from tickwright.schema import ANALYSIS_COLUMNS


def null_profile(quotes: DataFrame, columns: list[str] | None = None, filled: tuple[str, ...] = ("CLOTURE",)) -> DataFrame:
    """Null count and percent per column, before and after the closes are filled."""
    columns = columns or ANALYSIS_COLUMNS
    counts = quotes.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("bigint").alias("nulls"),
            F.when(F.col("_rows") > 0, 100.0 * F.col(c) / F.col("_rows")).otherwise(F.lit(0.0)).alias("null_pct"),
            (F.lit(0) if c in filled else F.col(c)).cast("bigint").alias("nulls_after_fill"),
        )
        for c in columns
    ]
    return counts.select(F.inline(F.array(*entries)))


def price_quality(quotes: DataFrame) -> DataFrame:
    """Zero closes and missing closes, counted apart."""
    return quotes.agg(
        F.count_if(F.col("CLOTURE") == 0).cast("bigint").alias("zero_closes"),
        F.count_if(F.col("CLOTURE").isNull()).cast("bigint").alias("null_closes"),
    )


def _valid(quotes: DataFrame) -> DataFrame:
    from tickwright.operators.clean import session_day

    return quotes.withColumn("_date", session_day(quotes))


def date_validity(quotes: DataFrame) -> DataFrame:
    """Valid and invalid strict day/month/year dates and the valid percent."""
    c = _valid(quotes).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_date").alias("valid_dates"),
    )
    return c.select(
        F.col("rows").cast("bigint"),
        F.col("valid_dates").cast("bigint"),
        (F.col("rows") - F.col("valid_dates")).cast("bigint").alias("invalid_dates"),
        F.try_divide(100.0 * F.col("valid_dates"), F.col("rows")).alias("pct_valid"),
    )


def _overview_aggs() -> list:
    return [
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
        F.count_distinct("_date").alias("trading_days"),
        F.count_distinct("VALEUR").alias("companies"),
        F.sum("QUANTITE_NEGOCIEE").cast("bigint").alias("total_volume"),
        F.sum("NB_TRANSACTION").cast("bigint").alias("total_trades"),
    ]


def dataset_overview(quotes: DataFrame) -> DataFrame:
    """First and last valid date, trading days, distinct names, total volume and trades."""
    return _valid(quotes).agg(*_overview_aggs()).select(
        "first_date",
        "last_date",
        F.col("trading_days").cast("bigint"),
        F.col("companies").cast("bigint"),
        "total_volume",
        "total_trades",
    )


def year_distribution(quotes: DataFrame) -> DataFrame:
    """Rows per year of valid date, with each year's share of the valid rows."""
    years = (
        _valid(quotes)
        .where(F.col("_date").isNotNull())
        .groupBy(F.year("_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The total is a window over the per-year result (fewer than 10,000 rows).
    total = F.sum("rows").over(Window.partitionBy())
    return years.select("year", "rows", (100.0 * F.col("rows") / total).alias("pct_of_valid"))


def quality_report(quotes: DataFrame) -> DataFrame:
    """One data-quality row: dates, coverage, totals, missing keys, zero closes, repeats."""
    distinct_rows = quotes.dropDuplicates().agg(F.count(F.lit(1)).alias("n")).scalar()
    c = _valid(quotes).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_date").alias("valid_dates"),
        *_overview_aggs(),
        F.count_if(F.col("SEANCE").isNull()).alias("null_seance"),
        F.count_if(F.col("CODE").isNull()).alias("null_code"),
        F.count_if(F.col("VALEUR").isNull()).alias("null_valeur"),
        F.count_if(F.col("CLOTURE").isNull()).alias("null_cloture"),
        F.count_if(F.col("CLOTURE") == 0).alias("zero_closes"),
    )
    return c.select(
        F.col("rows").cast("bigint"),
        F.col("valid_dates").cast("bigint"),
        F.try_divide(100.0 * F.col("valid_dates"), F.col("rows")).alias("pct_valid"),
        "first_date",
        "last_date",
        F.col("trading_days").cast("bigint"),
        F.col("companies").cast("bigint"),
        "total_volume",
        "total_trades",
        *[F.col(n).cast("bigint") for n in ("null_seance", "null_code", "null_valeur", "null_cloture", "zero_closes")],
        (F.col("rows") - distinct_rows).cast("bigint").alias("repeated_rows"),
    )


# Reference SQL (DuckDB, over a view named daily_quotes).

NULL_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n, count_if(SEANCE IS NULL) AS s, count_if(CODE IS NULL) AS c,
         count_if(VALEUR IS NULL) AS v, count_if(CLOTURE IS NULL) AS k
  FROM daily_quotes)
SELECT 'SEANCE' AS column_name, s AS nulls, CASE WHEN n > 0 THEN 100.0 * s / n ELSE 0 END AS null_pct, s AS nulls_after_fill FROM c
UNION ALL SELECT 'CODE', c, CASE WHEN n > 0 THEN 100.0 * c / n ELSE 0 END, c FROM c
UNION ALL SELECT 'VALEUR', v, CASE WHEN n > 0 THEN 100.0 * v / n ELSE 0 END, v FROM c
UNION ALL SELECT 'CLOTURE', k, CASE WHEN n > 0 THEN 100.0 * k / n ELSE 0 END, 0 FROM c
"""

PRICE_QUALITY_SQL = "SELECT count_if(CLOTURE = 0) AS zero_closes, count_if(CLOTURE IS NULL) AS null_closes FROM daily_quotes"

DATE_VALIDITY_SQL = f"""
SELECT count(*) AS rows, count(d) AS valid_dates, count(*) - count(d) AS invalid_dates,
       CASE WHEN count(*) > 0 THEN 100.0 * count(d) / count(*) END AS pct_valid
FROM (SELECT {STRICT_DATE_SQL} AS d FROM daily_quotes)
"""

DATASET_OVERVIEW_SQL = f"""
SELECT min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS trading_days,
       count(DISTINCT VALEUR) AS companies, sum(QUANTITE_NEGOCIEE)::BIGINT AS total_volume,
       sum(NB_TRANSACTION)::BIGINT AS total_trades
FROM (SELECT {STRICT_DATE_SQL} AS d, * FROM daily_quotes)
"""

YEAR_DISTRIBUTION_SQL = f"""
SELECT year(d)::INT AS year, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct_of_valid
FROM (SELECT {STRICT_DATE_SQL} AS d FROM daily_quotes) WHERE d IS NOT NULL GROUP BY 1
"""

QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows, count(d) AS valid_dates,
       CASE WHEN count(*) > 0 THEN 100.0 * count(d) / count(*) END AS pct_valid,
       min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS trading_days,
       count(DISTINCT VALEUR) AS companies, sum(QUANTITE_NEGOCIEE)::BIGINT AS total_volume,
       sum(NB_TRANSACTION)::BIGINT AS total_trades,
       count_if(SEANCE IS NULL) AS null_seance, count_if(CODE IS NULL) AS null_code,
       count_if(VALEUR IS NULL) AS null_valeur, count_if(CLOTURE IS NULL) AS null_cloture,
       count_if(CLOTURE = 0) AS zero_closes,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_quotes)) AS repeated_rows
FROM (SELECT {STRICT_DATE_SQL} AS d, * FROM daily_quotes)
"""
