"""Closing-price statistics, trends and rankings.

Statistics are exact: mean, sample standard deviation, minimum, maximum and
linearly interpolated quantiles (``percentile``). One aggregation computes all
of them per group; Spark's partial aggregation keeps, per task, one buffer per
group whose quantile part holds one entry per distinct price, so the shuffle is
bounded by the number of distinct (group, price) pairs rather than by rows.

Groups are either the whole table (``by=[]``) or a low-cardinality key such as
the year; per-group side tables are therefore small enough to broadcast (a year
has four digits, so there are fewer than 10,000 of them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwright.operators.clean import ANALYSIS_ROWS_SQL, STRICT_DATE_SQL

QUARTILES = [0.25, 0.5, 0.75]


def round2(col: Column) -> Column:
    """Round to 2 decimals, half to even on the double x*100 (1.015 -> 1.01)."""
    return F.rint(col * 100) / 100


def attach_group_values(rows: DataFrame, per_group: DataFrame, by: list[str]) -> DataFrame:
    """Add per-group values (one row per group) to every row of its group.

    With a key, the per-group table is broadcast (groups are years, a bounded
    set). Without a key, the single row is read through a scalar subquery, so no
    cross join is planned.
    """
    if by:
        return rows.join(F.broadcast(per_group), on=by, how="inner")
    packed = per_group.select(F.struct(*per_group.columns).alias("_g")).scalar()
    return rows.withColumn("_g", packed).select(*rows.columns, *[F.col("_g")[c].alias(c) for c in per_group.columns])


def summary_aggregates(value: str, probs: list[float] | None = None, prefix: str = "") -> list[Column]:
    """count, mean, std (sample), min, max and exact quantiles of one column."""
    probs = probs if probs is not None else QUARTILES
    v = F.col(value)
    aggs = [
        F.count(v).alias(f"{prefix}count"),
        F.avg(v).alias(f"{prefix}mean"),
        F.stddev_samp(v).alias(f"{prefix}std"),
        F.min(v).alias(f"{prefix}min"),
        F.max(v).alias(f"{prefix}max"),
    ]
    if probs:
        aggs.append(F.percentile(v, F.array(*[F.lit(p) for p in probs])).alias(f"{prefix}quantiles"))
    return aggs


COUNT = "_rows"


def count_values(rows: DataFrame, by: list[str], value: str = "CLOTURE") -> DataFrame:
    """How often each value occurs per group; a table that is counted already stays as it is.

    Prices repeat, so this table is far smaller than the rows, and every statistic and
    distribution of the values follows from it without reading the rows again.
    """
    return rows if COUNT in rows.columns else rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias(COUNT))


def counted_summary(counted: DataFrame, by: list[str], value: str = "CLOTURE") -> DataFrame:
    """Per group of counted values: count, mean, std (sample), min, max and quartiles."""
    v, n = F.col(value).cast("double"), F.when(F.col(value).isNotNull(), F.col(COUNT))
    quartiles = F.percentile(v, F.array(*[F.lit(p) for p in QUARTILES]), F.col(COUNT))
    known = counted.groupBy(*by).agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("count"), (F.sum(v * n) / F.sum(n)).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"), quartiles.alias("quantiles")
    )
    # Deviations are squared around the mean, so large prices with small differences stay exact.
    away = attach_group_values(counted.select(*by, value, COUNT), known.select(*by, "mean"), by)
    squares = away.groupBy(*by).agg(F.sum(F.pow(v - F.col("mean"), 2.0) * n).alias("squares"))
    found = attach_group_values(known, squares, by)
    std = F.when(F.col("count") > 1, F.when(F.col("min") == F.col("max"), 0.0).otherwise(F.sqrt(F.col("squares") / (F.col("count") - 1))))
    return found.select(*by, "count", "mean", std.alias("std"), "min", "max", "quantiles")


def describe_counted(counted: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`describe` of columns of a table of counted values."""
    parts = [counted_summary(counted, [], c).select(F.struct("*").alias(c)) for c in columns]
    one = parts[0].select(*[F.col(f"{columns[0]}.{f}").alias(f"{columns[0]}__{f}") for f in parts[0].schema[0].dataType.names])
    for c, part in zip(columns[1:], parts[1:]):
        one = attach_group_values(one, part.select(*[F.col(f"{c}.{f}").alias(f"{c}__{f}") for f in part.schema[0].dataType.names]), [])
    return _described(one, columns)


def describe(rows: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, std, min, 25%, 50%, 75%, max of each column, rounded to 2 decimals.

    Eight rows keyed by ``statistic``, one value column per described column.
    """
    aggs = []
    for c in columns:
        aggs += summary_aggregates(c, prefix=f"{c}__")
    return _described(rows.select(*[F.col(c).cast("double").alias(c) for c in columns]).agg(*aggs), columns)


def _described(one: DataFrame, columns: list[str]) -> DataFrame:
    labels = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]

    def stat(c: str, label: str) -> Column:
        if label in ("25%", "50%", "75%"):
            idx = {"25%": 0, "50%": 1, "75%": 2}[label]
            return F.col(f"{c}__quantiles")[idx]
        return F.col(f"{c}__{label}").cast("double")

    entries = [
        F.struct(F.lit(label).alias("statistic"), *[round2(stat(c, label)).alias(c) for c in columns])
        for label in labels
    ]
    return one.select(F.inline(F.array(*entries)))


def close_summary(rows: DataFrame, value: str = "CLOTURE") -> DataFrame:
    """Mean, median, sample standard deviation, minimum and maximum, unrounded."""
    s = rows.agg(
        F.avg(value).alias("mean"),
        F.percentile(value, F.lit(0.5)).alias("median"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    return s


def grouped_close_stats(rows: DataFrame, by: list[str], value: str = "CLOTURE", rounded: bool = False) -> DataFrame:
    """Per group: mean, median, std, min, max and count of a column."""
    g = rows.groupBy(*by).agg(
        F.avg(value).alias("mean"),
        F.percentile(value, F.lit(0.5)).alias("median"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.count(F.lit(1)).alias("count"),
    )
    if rounded:
        g = g.withColumns({c: round2(F.col(c)) for c in ("mean", "median", "std", "min", "max")})
    return g


def yearly_close_range(profile: DataFrame) -> DataFrame:
    """Per year of valid date: mean, min, max and count of the filled close."""
    from tickwright.functions.dates import strict_dmy_date

    dated = profile.select(F.year(strict_dmy_date(F.col("SEANCE"))).cast("int").alias("year"), "CLOTURE")
    return (
        dated.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.avg("CLOTURE").alias("mean"),
            F.min("CLOTURE").alias("min"),
            F.max("CLOTURE").alias("max"),
            F.count(F.lit(1)).alias("count"),
        )
    )


def yearly_close_stats(analysis: DataFrame) -> DataFrame:
    """Per ANNEE: mean, median, std, min, max (rounded to 2 decimals) and count."""
    return grouped_close_stats(analysis, ["ANNEE"], rounded=True)


def yearly_mean_trend(analysis: DataFrame) -> DataFrame:
    """Mean close per year."""
    return analysis.groupBy("ANNEE").agg(F.avg("CLOTURE").alias("mean_close"))


def monthly_mean_trend(analysis: DataFrame) -> DataFrame:
    """Mean close per (year, month), with the year's month coverage and sufficiency flag."""
    monthly = analysis.withColumn("MOIS", F.month("SEANCE").cast("int")).groupBy("ANNEE", "MOIS").agg(
        F.avg("CLOTURE").alias("mean_close")
    )
    # A window over the small per-month result (at most 12 rows per year).
    months = F.count(F.lit(1)).over(Window.partitionBy("ANNEE")).cast("int")
    return monthly.withColumn("months_in_year", months).withColumn("sufficient", F.col("months_in_year") > 1)


def yearly_summary(analysis: DataFrame) -> DataFrame:
    """Per year: observations, mean, median, std, min, max and distinct codes."""
    return analysis.groupBy("ANNEE").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("CLOTURE").alias("mean"),
        F.percentile("CLOTURE", F.lit(0.5)).alias("median"),
        F.stddev_samp("CLOTURE").alias("std"),
        F.min("CLOTURE").alias("min"),
        F.max("CLOTURE").alias("max"),
        F.count_distinct("CODE").alias("distinct_codes"),
    )


def top_by_mean(rows: DataFrame, key: str, k: int = 10, value: str = "CLOTURE") -> DataFrame:
    """The k keys with the highest mean value (null keys left out); ties by key ascending.

    The group means are one hash aggregation; the top k is a TakeOrderedAndProject,
    which keeps only k rows per task.
    """
    means = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias("mean_close"))
    order = [F.col("mean_close").desc(), F.col(key).asc()]
    top = means.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "mean_close")


def top_by_mean_per_group(rows: DataFrame, group: str, key: str, k: int = 10, value: str = "CLOTURE") -> DataFrame:
    """Per group, the k keys with the highest mean value; ties by key ascending.

    ``row_number() <= k`` over the per-(group, key) means is planned with a
    group limit, so each task forwards at most k rows per group.
    """
    means = rows.groupBy(group, key).agg(F.avg(value).alias("mean_close"))
    w = Window.partitionBy(group).orderBy(F.col("mean_close").desc(), F.col(key).asc())
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(group, "rank", key, "mean_close")


def most_frequent(rows: DataFrame, key: str, k: int) -> DataFrame:
    """The k most frequent non-null keys with their row counts; ties by key ascending."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "rows")


def years_present(analysis: DataFrame) -> DataFrame:
    """Sorted distinct years with their position and first/last flags."""
    years = analysis.select("ANNEE").distinct()
    # Windows over the distinct years (fewer than 10,000 rows).
    w = Window.orderBy("ANNEE")
    return years.select(
        "ANNEE",
        F.row_number().over(w).cast("int").alias("position"),
    ).withColumns(
        {
            "is_first": F.col("position") == 1,
            "is_last": F.col("position") == F.count(F.lit(1)).over(Window.partitionBy()),
        }
    )


# Reference SQL (DuckDB, over a view named daily_quotes).

PROFILE_ROWS_SQL = "SELECT SEANCE, CODE, VALEUR, coalesce(CLOTURE, 0.0) AS CLOTURE FROM daily_quotes"


def _round2_sql(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


def _describe_sql(source: str, columns: list[str]) -> str:
    stats = [
        ("count", "count({c})::DOUBLE"),
        ("mean", "avg({c})"),
        ("std", "stddev_samp({c})"),
        ("min", "min({c})::DOUBLE"),
        ("25%", "quantile_cont({c}, 0.25)"),
        ("50%", "quantile_cont({c}, 0.5)"),
        ("75%", "quantile_cont({c}, 0.75)"),
        ("max", "max({c})::DOUBLE"),
    ]
    parts = []
    for label, expr in stats:
        values = ", ".join(f"{_round2_sql(expr.format(c=c))} AS {c}" for c in columns)
        parts.append(f"SELECT '{label}' AS statistic, {values} FROM ({source})")
    return "\nUNION ALL ".join(parts)


DESCRIBE_CLOSES_SQL = _describe_sql(PROFILE_ROWS_SQL, ["CLOTURE"])

CLOSE_PRICE_SUMMARY_SQL = f"""
SELECT avg(CLOTURE) AS mean, quantile_cont(CLOTURE, 0.5) AS median, stddev_samp(CLOTURE) AS std,
       min(CLOTURE) AS min, max(CLOTURE) AS max
FROM ({PROFILE_ROWS_SQL})
"""


def _top_by_mean_sql(source: str, key: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY mean_close DESC, {key})::INT AS rank, {key}, mean_close
FROM (SELECT {key}, avg(CLOTURE) AS mean_close FROM ({source}) WHERE {key} IS NOT NULL GROUP BY {key})
ORDER BY rank LIMIT 10
"""


TOP_CODES_BY_MEAN_CLOSE_SQL = _top_by_mean_sql(PROFILE_ROWS_SQL, "CODE")
TOP_NAMES_BY_MEAN_CLOSE_SQL = _top_by_mean_sql(PROFILE_ROWS_SQL, "VALEUR")

YEARLY_CLOSE_RANGE_SQL = f"""
SELECT year(d)::INT AS year, avg(CLOTURE) AS mean, min(CLOTURE) AS min, max(CLOTURE) AS max, count(*) AS count
FROM (SELECT {STRICT_DATE_SQL} AS d, CLOTURE FROM ({PROFILE_ROWS_SQL}))
WHERE d IS NOT NULL GROUP BY 1
"""


def _most_frequent_sql(source: str, key: str, k: int) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY rows DESC, {key})::INT AS rank, {key}, rows
FROM (SELECT {key}, count(*) AS rows FROM ({source}) WHERE {key} IS NOT NULL GROUP BY {key})
ORDER BY rank LIMIT {k}
"""


MOST_FREQUENT_NAMES_SQL = _most_frequent_sql("SELECT * FROM daily_quotes", "VALEUR", 10)
MOST_FREQUENT_CODES_SQL = _most_frequent_sql(ANALYSIS_ROWS_SQL, "CODE", 20)

DESCRIBE_YEAR_COLUMNS_SQL = _describe_sql(
    f"SELECT CLOTURE, ANNEE::DOUBLE AS ANNEE FROM ({ANALYSIS_ROWS_SQL})", ["CLOTURE", "ANNEE"]
)

YEARLY_CLOSE_STATS_SQL = f"""
SELECT ANNEE, {_round2_sql('avg(CLOTURE)')} AS mean, {_round2_sql('quantile_cont(CLOTURE, 0.5)')} AS median,
       {_round2_sql('stddev_samp(CLOTURE)')} AS std, {_round2_sql('min(CLOTURE)')} AS min,
       {_round2_sql('max(CLOTURE)')} AS max, count(*) AS count
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ANNEE
"""

YEARLY_MEAN_TREND_SQL = f"SELECT ANNEE, avg(CLOTURE) AS mean_close FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ANNEE"

MONTHLY_MEAN_TREND_SQL = f"""
SELECT ANNEE, MOIS, mean_close, (count(*) OVER (PARTITION BY ANNEE))::INT AS months_in_year,
       count(*) OVER (PARTITION BY ANNEE) > 1 AS sufficient
FROM (SELECT ANNEE, month(SEANCE)::INT AS MOIS, avg(CLOTURE) AS mean_close
      FROM ({ANALYSIS_ROWS_SQL}) GROUP BY 1, 2)
"""

YEARLY_SUMMARY_SQL = f"""
SELECT ANNEE, count(*) AS observations, avg(CLOTURE) AS mean, quantile_cont(CLOTURE, 0.5) AS median,
       stddev_samp(CLOTURE) AS std, min(CLOTURE) AS min, max(CLOTURE) AS max, count(DISTINCT CODE) AS distinct_codes
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ANNEE
"""

TOP_CODES_BY_MEAN_CLOSE_PER_YEAR_SQL = f"""
SELECT ANNEE, rank, CODE, mean_close FROM (
  SELECT ANNEE, (row_number() OVER (PARTITION BY ANNEE ORDER BY mean_close DESC, CODE))::INT AS rank, CODE, mean_close
  FROM (SELECT ANNEE, CODE, avg(CLOTURE) AS mean_close FROM ({ANALYSIS_ROWS_SQL}) GROUP BY 1, 2))
WHERE rank <= 10
"""

YEARS_PRESENT_SQL = f"""
SELECT ANNEE, (row_number() OVER (ORDER BY ANNEE))::INT AS position,
       ANNEE = min(ANNEE) OVER () AS is_first, ANNEE = max(ANNEE) OVER () AS is_last
FROM (SELECT DISTINCT ANNEE FROM ({ANALYSIS_ROWS_SQL}))
"""
