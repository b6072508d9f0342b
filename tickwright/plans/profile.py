"""Whole-history closing-price profile.

Profile rows are every quote with SEANCE, CODE and VALEUR as stored and the
close filled with zero; rows with invalid dates stay. The statistics and distributions
of the close follow from one small table, the number of rows per close.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.dates import strict_dmy_date
from tickwright.operators import clean, distribution, quality, stats
from tickwright.operators.clean import STRICT_DATE_SQL
from tickwright.plans import write_reports
from tickwright.session import stored
from tickwright.sources.csv_sink import write_csv

log = logging.getLogger(__name__)

# Reference SQL (DuckDB, over a view named daily_quotes): the profile's export.
PROFILE_EXPORT_SQL = f"SELECT {STRICT_DATE_SQL} AS SEANCE, CODE, VALEUR, coalesce(CLOTURE, 0.0) AS CLOTURE FROM daily_quotes"


@dataclass
class PriceProfile:
    export: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def profile_export(profile: DataFrame) -> DataFrame:
    """The cleaned four-column export: SEANCE typed strictly, CLOTURE filled."""
    return profile.select(strict_dmy_date(F.col("SEANCE")).alias("SEANCE"), "CODE", "VALEUR", "CLOTURE")


def profile_close_prices(quotes: DataFrame, export_path: str | None = None, report_dir: str | None = None) -> PriceProfile:
    """Run the whole-history profile; write the export as CSV and the reports as
    Parquet when paths are given."""
    selected = clean.select_analysis_columns(quotes)
    rows = stored(clean.profile_rows(selected), "profile-rows")
    closes = stored(stats.count_values(rows, []), "closes")
    summary = stored(stats.counted_summary(closes, []), "close-summary")
    reports = {
        "null_profile": quality.null_profile(selected),
        "describe_closes": stats.describe_counted(closes, ["CLOTURE"]),
        "close_price_summary": summary.select("mean", F.col("quantiles")[1].alias("median"), "std", "min", "max"),
        "close_histogram": distribution.histogram(closes),
        "close_density": distribution.density(closes),
        "close_box_stats": distribution.box_stats(closes),
        "close_box_outliers": distribution.box_outliers(rows, counted=closes),
        "top_codes_by_mean_close": stats.top_by_mean(rows, "CODE"),
        "top_names_by_mean_close": stats.top_by_mean(rows, "VALEUR"),
        "yearly_close_range": stats.yearly_close_range(rows),
    }
    export = profile_export(rows)
    if report_dir:
        write_reports(reports, report_dir)
    if export_path:
        write_csv(export, export_path)
        log.info("profile export written to %s", export_path)
    return PriceProfile(export=export, reports=reports)
