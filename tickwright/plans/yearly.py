"""Year-by-year closing-price analysis.

Analysis rows: the four analysis columns with every null filled with zero, only
rows whose SEANCE is a real day/month/year date, and the year ANNEE. Two aggregations
read them: the number of rows per year and close, and the closes of each security per month.
Every report but the list of outliers follows from these two small tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators import clean, distribution, quality, stats
from tickwright.operators.clean import ANALYSIS_ROWS_SQL
from tickwright.operators.distribution import YEARLY_BOX_STATS_SQL
from tickwright.operators.stats import TOP_CODES_BY_MEAN_CLOSE_PER_YEAR_SQL, YEARLY_SUMMARY_SQL
from tickwright.plans import write_reports
from tickwright.schema import ANALYSIS_COLUMNS
from tickwright.session import stored
from tickwright.sources.csv_sink import write_csv

log = logging.getLogger(__name__)

TOP_CODES_PER_YEAR = 10
TOP_CODES_OVERALL = 20


@dataclass
class YearlyAnalysis:
    export: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


@dataclass
class YearlyFacts:
    """What the yearly reports are made from, written once.

    ``closes``: rows per year and close. ``codes``: rows and summed closes per year, month and
    security. ``summary``: statistics per year.
    """

    closes: DataFrame
    codes: DataFrame
    summary: DataFrame


def yearly_facts(analysis: DataFrame) -> YearlyFacts:
    closes = stored(stats.count_values(analysis, ["ANNEE"]), "year-closes")
    by_code = analysis.groupBy("ANNEE", F.month("SEANCE").alias("MOIS"), "CODE")
    codes = stored(by_code.agg(F.count("*").alias("rows"), F.sum("CLOTURE").alias("total")), "year-codes")
    counts = codes.groupBy("ANNEE").agg(
        F.count_distinct("CODE").alias("distinct_codes"), F.count_distinct("MOIS").cast("int").alias("months")
    )
    summary = stats.counted_summary(closes, ["ANNEE"]).withColumn("median", F.col("quantiles")[1])
    return YearlyFacts(closes, codes, stored(summary.join(counts, "ANNEE"), "year-summary"))


STATISTICS = ["mean", "median", "std", "min", "max"]


def _code_means(facts: YearlyFacts) -> DataFrame:
    sums = facts.codes.groupBy("ANNEE", "CODE").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    return sums.select("ANNEE", "CODE", "rows", (F.col("total") / F.col("rows")).alias("mean_close"))


def top_codes(facts: YearlyFacts, k: int) -> DataFrame:
    """Per year, the k codes with the highest mean close; ties by code."""
    best = Window.partitionBy("ANNEE").orderBy(F.desc("mean_close"), "CODE")
    ranked = _code_means(facts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("ANNEE", "rank", "CODE", "mean_close")


def frequent_codes(facts: YearlyFacts, k: int) -> DataFrame:
    """The k codes with the most rows; ties by code."""
    counts = facts.codes.groupBy("CODE").agg(F.sum("rows").alias("rows"))
    most = [F.desc("rows"), F.col("CODE")]
    return counts.orderBy(*most).limit(k).select(F.row_number().over(Window.orderBy(*most)).alias("rank"), "CODE", "rows")


def monthly_trend(facts: YearlyFacts) -> DataFrame:
    """Mean close per year and month, and whether the year has more than one month."""
    monthly = facts.codes.groupBy("ANNEE", "MOIS").agg((F.sum("total") / F.sum("rows")).alias("mean_close"))
    months = facts.summary.select("ANNEE", F.col("months").alias("months_in_year"), (F.col("months") > 1).alias("sufficient"))
    return monthly.join(months, "ANNEE")


def yearly_report(analysis: DataFrame, facts: YearlyFacts | None = None) -> DataFrame:
    """One row per year: observations, statistics, codes, months, top and busiest code, outliers."""
    facts = facts or yearly_facts(analysis)

    def first(*order: Column) -> Column:
        return F.row_number().over(Window.partitionBy("ANNEE").orderBy(*order)) == 1

    # One window over a year's securities finds both codes.
    means = _code_means(facts).withColumns({"top": first(F.desc("mean_close"), F.col("CODE")), "busiest": first(F.desc("rows"), F.col("CODE"))})
    codes = means.groupBy("ANNEE").agg(
        F.max(F.when(F.col("top"), F.struct("CODE", "mean_close"))).alias("top"), F.max(F.when(F.col("busiest"), F.struct("CODE", "rows"))).alias("busiest")
    )
    outliers = distribution.box_stats(facts.closes, by=["ANNEE"]).select("ANNEE", "outliers")
    # Every input is one row per year (a bounded set), so these joins are small.
    return facts.summary.join(codes, "ANNEE").join(outliers, "ANNEE").select(
        "ANNEE",
        F.col("count").alias("observations"),
        *STATISTICS,
        "distinct_codes",
        "months",
        (F.col("months") > 1).alias("sufficient"),
        F.col("top.CODE").alias("top_code"),
        F.col("top.mean_close").alias("top_mean_close"),
        F.col("busiest.CODE").alias("busiest_code"),
        F.col("busiest.rows").alias("busiest_rows"),
        "outliers",
    )


def analyze_years(quotes: DataFrame, export_path: str | None = None, report_dir: str | None = None) -> YearlyAnalysis:
    """Run the yearly analysis; write the export (rows with ANNEE) as CSV and the
    reports as Parquet when paths are given."""
    selected = clean.select_analysis_columns(quotes)
    rows = stored(clean.analysis_rows(selected), "analysis-rows")
    facts, by = yearly_facts(rows), ["ANNEE"]
    figures = facts.summary.select("ANNEE", *STATISTICS, "count", "distinct_codes")
    reports = {
        "null_profile": quality.null_profile(selected, filled=tuple(ANALYSIS_COLUMNS)),
        "describe_year_columns": stats.describe_counted(facts.closes, ["CLOTURE", "ANNEE"]),
        "yearly_close_stats": figures.select("ANNEE", *[stats.round2(F.col(c)).alias(c) for c in STATISTICS], "count"),
        "yearly_mean_trend": figures.select("ANNEE", F.col("mean").alias("mean_close")),
        "monthly_mean_trend": monthly_trend(facts),
        "yearly_close_histogram": distribution.histogram(facts.closes, by=by),
        "yearly_close_density": distribution.density(facts.closes, by=by),
        "yearly_box_stats": distribution.box_stats(facts.closes, by=by),
        "yearly_box_outliers": distribution.box_outliers(rows, by=by, counted=facts.closes),
        "top_codes_by_mean_close_per_year": top_codes(facts, TOP_CODES_PER_YEAR),
        "most_frequent_codes": frequent_codes(facts, TOP_CODES_OVERALL),
        "yearly_summary": figures.withColumnRenamed("count", "observations"),
        "years_present": stats.years_present(facts.summary),
    }
    if report_dir:
        write_reports(reports, report_dir)
    if export_path:
        write_csv(rows, export_path)
        log.info("yearly export written to %s", export_path)
    return YearlyAnalysis(export=rows, reports=reports)


# Reference SQL (DuckDB, over a view named daily_quotes).
YEARLY_REPORT_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
s AS ({YEARLY_SUMMARY_SQL}),
m AS (SELECT ANNEE, count(DISTINCT month(SEANCE))::INT AS months FROM a GROUP BY ANNEE),
t AS (SELECT ANNEE, CODE AS top_code, mean_close AS top_mean_close FROM ({TOP_CODES_BY_MEAN_CLOSE_PER_YEAR_SQL}) WHERE rank = 1),
c AS (SELECT ANNEE, CODE AS busiest_code, rows AS busiest_rows FROM (
        SELECT ANNEE, CODE, count(*) AS rows, row_number() OVER (PARTITION BY ANNEE ORDER BY count(*) DESC, CODE) AS r
        FROM a GROUP BY ANNEE, CODE) WHERE r = 1),
o AS (SELECT ANNEE, outliers FROM ({YEARLY_BOX_STATS_SQL}))
SELECT ANNEE, observations, mean, median, std, min, max, distinct_codes, months, months > 1 AS sufficient,
       top_code, top_mean_close, busiest_code, busiest_rows, outliers
FROM s JOIN m USING (ANNEE) JOIN t USING (ANNEE) JOIN c USING (ANNEE) JOIN o USING (ANNEE)
"""

ANALYZE_YEARS_SQL = ANALYSIS_ROWS_SQL
