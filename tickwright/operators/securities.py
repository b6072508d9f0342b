"""Histories of single securities: coverage, renames and monthly price bars.

All jobs take the quote history with a typed session date and ignore rows without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.text import strip_ws
from tickwright.operators.clean import LOAD_QUOTE_HISTORY_SQL, _strip_sql
from tickwright.schema import COUNT_COLUMNS, FLOAT_COLUMNS


def _dated(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("SEANCE").isNotNull()).withColumn("CODE", strip_ws(F.col("CODE")))


def yearly_code_coverage(quotes: DataFrame) -> DataFrame:
    """Per year and code: first and last session, and on which share of the year's sessions it traded.

    Rows are first reduced to one per code and session, so repeats change nothing.
    """
    days = (
        _dated(quotes)
        .groupBy(F.year("SEANCE").alias("ANNEE"), "CODE", "SEANCE")
        .agg(F.coalesce(F.max(F.col("QUANTITE_NEGOCIEE") > 0), F.lit(False)).alias("traded"))
    )
    per_code = days.groupBy("ANNEE", "CODE").agg(
        F.min("SEANCE").alias("first_session"),
        F.max("SEANCE").alias("last_session"),
        F.count("*").alias("quoted_days"),
        F.count_if("traded").alias("traded_days"),
    )
    per_year = days.select("ANNEE", "SEANCE").distinct().groupBy("ANNEE").agg(F.count("*").alias("trading_days"))
    # At most 9,999 years, so this side is always small.
    return per_code.join(F.broadcast(per_year), "ANNEE").select(
        "ANNEE", "CODE", "first_session", "last_session", "quoted_days", "traded_days", "trading_days",
        (F.col("traded_days") / F.col("trading_days")).alias("traded_share"),
    )


def renamed_securities(quotes: DataFrame) -> DataFrame:
    """One row per session on which a code's name differs from that of its previous session.

    A window per code sees one row per session, which calendar days bound.
    """
    names = _dated(quotes).withColumn("name", strip_ws(F.col("VALEUR"))).where("name <> '' and CODE is not null")
    daily = names.groupBy("CODE", "SEANCE").agg(F.min("name").alias("new_name"))
    before = F.lag("new_name").over(Window.partitionBy("CODE").orderBy("SEANCE"))
    return daily.withColumn("old_name", before).where("old_name <> new_name").select(
        "CODE", F.col("SEANCE").alias("changed_on"), "old_name", "new_name"
    )


def monthly_price_bars(quotes: DataFrame) -> DataFrame:
    """Open, high, low, close, volume, trades and turnover per code and month.

    Rows with equal session, code and figures count once; a price of null or 0 is missing.
    The open comes from the first session that has one, the close from the last.
    """
    rows = _dated(quotes).select("SEANCE", "CODE", *FLOAT_COLUMNS, *COUNT_COLUMNS).distinct()

    def price(name: str) -> Column:
        return F.when(F.col(name) != 0, F.col(name))

    def at(name: str, days: Column) -> Column:
        return F.when(price(name).isNotNull(), F.struct(days.alias("day"), price(name).alias("price")))

    day = F.unix_date("SEANCE")
    return rows.groupBy("CODE", F.year("SEANCE").alias("ANNEE"), F.month("SEANCE").alias("MOIS")).agg(
        F.max(at("OUVERTURE", -day))["price"].alias("open"),
        F.max(price("PLUS_HAUT")).alias("high"),
        F.min(price("PLUS_BAS")).alias("low"),
        F.max(at("CLOTURE", day))["price"].alias("close"),
        F.sum("QUANTITE_NEGOCIEE").alias("volume"),
        F.sum("NB_TRANSACTION").alias("trades"),
        F.sum(F.coalesce("CAPITAUX", F.lit(0.0))).alias("turnover"),
        F.count_distinct("SEANCE").alias("sessions"),
    )


_DATED_SQL = f"SELECT * REPLACE ({_strip_sql('CODE')} AS CODE) FROM ({LOAD_QUOTE_HISTORY_SQL}) WHERE SEANCE IS NOT NULL"

YEARLY_CODE_COVERAGE_SQL = f"""
WITH q AS (SELECT *, year(SEANCE) AS ANNEE FROM ({_DATED_SQL}))
SELECT ANNEE, CODE, min(SEANCE), max(SEANCE), count(DISTINCT SEANCE) AS quoted_days,
       count(DISTINCT SEANCE) FILTER (QUANTITE_NEGOCIEE > 0) AS traded_days, any_value(n) AS trading_days,
       count(DISTINCT SEANCE) FILTER (QUANTITE_NEGOCIEE > 0) / any_value(n) AS traded_share
FROM q JOIN (SELECT ANNEE, count(DISTINCT SEANCE) AS n FROM q GROUP BY ANNEE) USING (ANNEE)
GROUP BY ANNEE, CODE
"""

RENAMED_SECURITIES_SQL = f"""
SELECT CODE, SEANCE AS changed_on, old_name, new_name
FROM (
  SELECT CODE, SEANCE, new_name, lag(new_name) OVER (PARTITION BY CODE ORDER BY SEANCE) AS old_name
  FROM (
    SELECT CODE, SEANCE, min(name) AS new_name
    FROM (SELECT *, {_strip_sql('VALEUR')} AS name FROM ({_DATED_SQL}))
    WHERE name <> '' GROUP BY CODE, SEANCE
  )
)
WHERE old_name <> new_name
"""

MONTHLY_PRICE_BARS_SQL = f"""
SELECT CODE, year(SEANCE) AS ANNEE, month(SEANCE) AS MOIS,
       (arg_min(o, (SEANCE, -o)) FILTER (o IS NOT NULL)) AS open, max(nullif(PLUS_HAUT, 0)) AS high, min(nullif(PLUS_BAS, 0)) AS low,
       (arg_max(c, (SEANCE, c)) FILTER (c IS NOT NULL)) AS close, sum(QUANTITE_NEGOCIEE)::BIGINT AS volume,
       sum(NB_TRANSACTION)::BIGINT AS trades, sum(coalesce(CAPITAUX, 0)) AS turnover, count(DISTINCT SEANCE) AS sessions
FROM (
  SELECT DISTINCT SEANCE, CODE, OUVERTURE, CLOTURE, PLUS_BAS, PLUS_HAUT, QUANTITE_NEGOCIEE, NB_TRANSACTION, CAPITAUX,
         nullif(OUVERTURE, 0) AS o, nullif(CLOTURE, 0) AS c
  FROM ({_DATED_SQL})
)
GROUP BY ALL
"""
