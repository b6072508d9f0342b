"""Returns of single securities and of the whole market, and what is built on them.

All jobs take the quote history with a typed session date. A security's close on a session
is the mean of its different closes that day, so repeated rows change nothing. Its return is
that close over its previous one; after a gap of more than :data:`MAX_GAP_DAYS` there is
none, which keeps misread dates apart.

Windows per security see one row per session, which calendar days bound. Windows over the
whole market see one row per session of the history, a few hundred a year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.text import strip_ws
from tickwright.operators.clean import LOAD_QUOTE_HISTORY_SQL, _strip_sql
from tickwright.schema import COUNT_COLUMNS, FLOAT_COLUMNS

MAX_GAP_DAYS = 365
INDEX_START = 100.0


def _dated(quotes: DataFrame) -> DataFrame:
    return quotes.where("SEANCE is not null").withColumn("CODE", strip_ws(F.col("CODE")))


def session_closes(quotes: DataFrame) -> DataFrame:
    """(CODE, SEANCE, close): one close per security and session that has one."""
    closes = _dated(quotes).where("CLOTURE > 0").select("CODE", "SEANCE", "CLOTURE").distinct()
    return closes.groupBy("CODE", "SEANCE").agg(F.avg("CLOTURE").alias("close"))


def session_returns(quotes: DataFrame) -> DataFrame:
    """(CODE, SEANCE, close, previous, change): every return with the closes behind it."""
    sessions = Window.partitionBy("CODE").orderBy("SEANCE")
    closes = session_closes(quotes).withColumns(
        {"previous": F.lag("close").over(sessions), "gap": F.date_diff("SEANCE", F.lag("SEANCE").over(sessions))}
    )
    near = closes.where(F.col("gap") <= MAX_GAP_DAYS)
    return near.select("CODE", "SEANCE", "close", "previous", (F.col("close") / F.col("previous") - 1).alias("change"))


def daily_return_profile(quotes: DataFrame) -> DataFrame:
    """Per security and year of the later session: number, mean, volatility and extremes of returns."""
    return session_returns(quotes).groupBy("CODE", F.year("SEANCE").alias("ANNEE")).agg(
        F.count("*").alias("returns"),
        F.avg("change").alias("mean_return"),
        F.stddev_samp("change").alias("volatility"),
        F.min("change").alias("min_return"),
        F.max("change").alias("max_return"),
    )


def daily_market_summary(quotes: DataFrame) -> DataFrame:
    """Per session: securities quoted and traded, risers and fallers, mean return, volume, turnover.

    Rows with equal session, code and figures count once.
    """
    rows = _dated(quotes).select("SEANCE", "CODE", *FLOAT_COLUMNS, *COUNT_COLUMNS).distinct()
    codes = rows.groupBy("SEANCE", "CODE").agg(
        F.max("QUANTITE_NEGOCIEE").alias("most"), F.sum("QUANTITE_NEGOCIEE").alias("volume"), F.sum("CAPITAUX").alias("turnover")
    )
    trade = codes.groupBy("SEANCE").agg(
        F.count("CODE").alias("quoted"),
        F.count_if(F.col("CODE").isNotNull() & (F.col("most") > 0)).alias("traded"),
        F.sum("volume").alias("volume"),
        F.coalesce(F.sum("turnover"), F.lit(0.0)).alias("turnover"),
    )
    moves = session_returns(quotes).groupBy("SEANCE").agg(
        F.count_if(F.col("close") > F.col("previous")).alias("risers"),
        F.count_if(F.col("close") < F.col("previous")).alias("fallers"),
        F.count_if(F.col("close") == F.col("previous")).alias("unchanged"),
        F.avg("change").alias("mean_return"),
    )
    moved = [F.coalesce(c, F.lit(0)).alias(c) for c in ("risers", "fallers", "unchanged")]
    return trade.join(moves, "SEANCE", "left").select("SEANCE", "quoted", "traded", *moved, "mean_return", "volume", "turnover")


def gapless_close_panel(quotes: DataFrame) -> DataFrame:
    """A close for each security on every market session of its life, carried over gaps.

    Sessions are numbered, so each close knows on how many later sessions it still stands:
    up to the next close, and for :data:`MAX_GAP_DAYS` at most. The rows are laid out from
    these numbers; no security is compared with all sessions.
    """
    by_day = Window.orderBy("day")
    days = _dated(quotes).select("SEANCE").distinct().withColumn("day", F.unix_date("SEANCE"))
    sessions = days.select(
        "SEANCE",
        F.row_number().over(by_day).alias("number"),
        F.count("*").over(by_day.rangeBetween(Window.unboundedPreceding, MAX_GAP_DAYS)).cast("int").alias("reach"),
    )
    closes = session_closes(quotes).join(sessions, "SEANCE")
    following = F.lead("number").over(Window.partitionBy("CODE").orderBy("number"))
    until = F.least(F.coalesce(following - 1, F.col("number")), "reach")
    standing = closes.select("CODE", "close", F.col("SEANCE").alias("close_date"), "number", until.alias("until"))
    panel = standing.select("CODE", "close", "close_date", F.explode(F.sequence("number", "until")).alias("number"))
    return panel.join(sessions.select("SEANCE", "number"), "number").select(
        "SEANCE", "CODE", "close", "close_date", (F.col("close_date") < F.col("SEANCE")).alias("carried")
    )


def _running(column: Column, by: str | None = None) -> Column:
    window = Window.partitionBy(by).orderBy("SEANCE") if by else Window.orderBy("SEANCE")
    return column.over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def market_price_index(summary: DataFrame) -> DataFrame:
    """The market's mean returns chained into one index.

    It starts at :data:`INDEX_START` on the first session and again after every gap of more
    than :data:`MAX_GAP_DAYS`; ``base_date`` is that session and ``peak`` the highest value since.
    """
    gap = F.date_diff("SEANCE", F.lag("SEANCE").over(Window.orderBy("SEANCE")))
    starts = summary.select("SEANCE", "mean_return", F.coalesce(gap > MAX_GAP_DAYS, F.lit(True)).alias("starts"))
    based = starts.withColumn("base_date", _running(F.max(F.when(F.col("starts"), F.col("SEANCE")))))
    factor = F.when(F.col("starts"), 1.0).otherwise(1 + F.coalesce("mean_return", F.lit(0.0)))
    chained = based.withColumn("index_value", INDEX_START * _running(F.product(factor), "base_date"))
    return chained.select("SEANCE", "index_value", "base_date", _running(F.max("index_value"), "base_date").alias("peak"))


_CLOSES_SQL = f"""
SELECT {_strip_sql('CODE')} AS CODE, SEANCE, avg(DISTINCT CLOTURE) AS close
FROM ({LOAD_QUOTE_HISTORY_SQL}) WHERE SEANCE IS NOT NULL AND CLOTURE > 0 GROUP BY ALL
"""

_RETURNS_SQL = f"""
SELECT *, close / previous - 1 AS change
FROM (SELECT *, lag(close) OVER w AS previous, lag(SEANCE) OVER w AS before FROM ({_CLOSES_SQL})
      WINDOW w AS (PARTITION BY CODE ORDER BY SEANCE))
WHERE SEANCE - before <= {MAX_GAP_DAYS}
"""

DAILY_RETURN_PROFILE_SQL = f"""
SELECT CODE, year(SEANCE) AS ANNEE, count(*) AS returns, avg(change), stddev_samp(change), min(change), max(change)
FROM ({_RETURNS_SQL}) GROUP BY ALL
"""

DAILY_MARKET_SUMMARY_SQL = f"""
WITH q AS (
  SELECT DISTINCT SEANCE, {_strip_sql('CODE')} AS CODE, OUVERTURE, CLOTURE, PLUS_BAS, PLUS_HAUT, QUANTITE_NEGOCIEE, NB_TRANSACTION, CAPITAUX
  FROM ({LOAD_QUOTE_HISTORY_SQL}) WHERE SEANCE IS NOT NULL),
r AS (
  SELECT SEANCE, count(*) FILTER (change > 0) AS risers, count(*) FILTER (change < 0) AS fallers,
         count(*) FILTER (change = 0) AS unchanged, avg(change) AS mean_return
  FROM ({_RETURNS_SQL}) GROUP BY ALL)
SELECT SEANCE, count(DISTINCT CODE) AS quoted, count(DISTINCT CODE) FILTER (QUANTITE_NEGOCIEE > 0) AS traded,
       coalesce(any_value(risers), 0), coalesce(any_value(fallers), 0), coalesce(any_value(unchanged), 0), any_value(mean_return) AS mean_return,
       sum(QUANTITE_NEGOCIEE)::BIGINT AS volume, coalesce(sum(CAPITAUX), 0) AS turnover
FROM q LEFT JOIN r USING (SEANCE) GROUP BY SEANCE
"""

GAPLESS_CLOSE_PANEL_SQL = f"""
WITH c AS (SELECT *, max(SEANCE) OVER (PARTITION BY CODE) AS last FROM ({_CLOSES_SQL})),
s AS (SELECT DISTINCT SEANCE FROM ({LOAD_QUOTE_HISTORY_SQL}) WHERE SEANCE IS NOT NULL),
life AS (SELECT s.SEANCE, CODE FROM s JOIN (SELECT CODE, min(SEANCE) AS a, max(SEANCE) AS b FROM c GROUP BY CODE) ON SEANCE BETWEEN a AND b)
SELECT life.SEANCE, life.CODE, close, c.SEANCE AS close_date, c.SEANCE < life.SEANCE AS carried
FROM life ASOF JOIN c ON life.CODE = c.CODE AND life.SEANCE >= c.SEANCE
WHERE life.SEANCE - c.SEANCE <= {MAX_GAP_DAYS}
"""

MARKET_PRICE_INDEX_SQL = f"""
WITH RECURSIVE days AS (
  SELECT SEANCE, coalesce(mean_return, 0) AS r, row_number() OVER w AS n,
         coalesce(SEANCE - lag(SEANCE) OVER w > {MAX_GAP_DAYS}, true) AS starts
  FROM ({DAILY_MARKET_SUMMARY_SQL}) WINDOW w AS (ORDER BY SEANCE)),
chain AS (
  SELECT n, SEANCE, {INDEX_START}::DOUBLE AS index_value, SEANCE AS base_date, {INDEX_START}::DOUBLE AS peak FROM days WHERE n = 1
  UNION ALL
  SELECT n, SEANCE, v, CASE WHEN starts THEN SEANCE ELSE base_date END, CASE WHEN starts THEN v ELSE greatest(peak, v) END
  FROM (SELECT d.n, d.SEANCE, d.starts, c.base_date, c.peak, CASE WHEN d.starts THEN {INDEX_START} ELSE c.index_value * (1 + r) END AS v
        FROM chain c JOIN days d ON d.n = c.n + 1))
SELECT SEANCE, index_value, base_date, peak FROM chain
"""
