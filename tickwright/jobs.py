"""Named jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet
(``daily_quotes``, ``archive_files``, ``archive_lines``). Every function
returns a lazy DataFrame; jobs that write output or keep state write below the
session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import approx, clean, deliveries, distribution, extract, quality, returns, securities, stats
from tickwright.plans import profile as profile_plan
from tickwright.plans import yearly as yearly_plan
from tickwright.sources import tables

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- quote history


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.daily_quotes(spark, data_dir)


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.profile_rows(clean.select_analysis_columns(_quotes(spark, data_dir)))


def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.analysis_rows(clean.select_analysis_columns(_quotes(spark, data_dir)))


def load_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with SEANCE typed strictly as day/month/year; reports its shape."""
    quotes = _quotes(spark, data_dir)
    rows, cols = clean.quote_table_shape(quotes)
    log.info("loaded quote history: %d rows, %d columns", rows, cols)
    return clean.load_quote_history(quotes)


def select_analysis_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.select_analysis_columns(_quotes(spark, data_dir))


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_invalid_dates(_quotes(spark, data_dir))


def drop_priceless_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_priceless_quotes(_quotes(spark, data_dir))


def drop_incomplete_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_incomplete_quotes(_quotes(spark, data_dir))


def trim_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.trim_identifiers(_quotes(spark, data_dir))


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedupe_quotes(_quotes(spark, data_dir))


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.validate_quotes(_quotes(spark, data_dir))


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.fill_missing_values(_quotes(spark, data_dir))


def quote_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.quote_calendar(_quotes(spark, data_dir))


def quotes_for_year(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """One year's analysis rows (2019 unless another year is given)."""
    return clean.slice_year(_analysis(spark, data_dir), year)


def sort_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.sort_quotes(_quotes(spark, data_dir))


def preview_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.preview_quotes(_quotes(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(clean.select_analysis_columns(_quotes(spark, data_dir)))


def price_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_quality(_quotes(spark, data_dir))


def date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_validity(_quotes(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_overview(_quotes(spark, data_dir))


def year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.year_distribution(_quotes(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_quotes(spark, data_dir))


# ------------------------------------------------------- whole-history profile


def profile_close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile's export; the reports are built alongside (see plans.profile)."""
    from tickwright.session import new_run_dir

    run = new_run_dir(spark, "profile")
    result = profile_plan.profile_close_prices(_quotes(spark, data_dir), export_path=f"{run}/export", report_dir=f"{run}/reports")
    return result.export


def describe_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe(_profile(spark, data_dir), ["CLOTURE"])


def close_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.close_summary(_profile(spark, data_dir))


def close_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.histogram(_profile(spark, data_dir))


def close_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.density(_profile(spark, data_dir))


def close_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.box_stats(_profile(spark, data_dir))


def close_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.box_outliers(_profile(spark, data_dir))


def top_codes_by_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_by_mean(_profile(spark, data_dir), "CODE")


def top_names_by_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_by_mean(_profile(spark, data_dir), "VALEUR")


def yearly_close_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.yearly_close_range(_profile(spark, data_dir))


def most_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.most_frequent(_quotes(spark, data_dir), "VALEUR", 10)


# ------------------------------------------------------------ yearly analysis


def analyze_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly analysis' export (rows with ANNEE); reports built alongside."""
    from tickwright.session import new_run_dir

    run = new_run_dir(spark, "yearly")
    result = yearly_plan.analyze_years(_quotes(spark, data_dir), export_path=f"{run}/export", report_dir=f"{run}/reports")
    return result.export


def describe_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe(_analysis(spark, data_dir), ["CLOTURE", "ANNEE"])


def yearly_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.yearly_close_stats(_analysis(spark, data_dir))


def yearly_mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.yearly_mean_trend(_analysis(spark, data_dir))


def monthly_mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_mean_trend(_analysis(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.yearly_summary(_analysis(spark, data_dir)).select(
        "ANNEE",
        F.col("observations").cast("bigint"),
        "mean",
        "median",
        "std",
        "min",
        "max",
        F.col("distinct_codes").cast("bigint"),
    )


def yearly_close_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.histogram(_analysis(spark, data_dir), by=["ANNEE"])


def yearly_close_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.density(_analysis(spark, data_dir), by=["ANNEE"])


def yearly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.box_stats(_analysis(spark, data_dir), by=["ANNEE"])


def yearly_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.box_outliers(_analysis(spark, data_dir), by=["ANNEE"])


def top_codes_by_mean_close_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_by_mean_per_group(_analysis(spark, data_dir), "ANNEE", "CODE", k=10)


def most_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.most_frequent(_analysis(spark, data_dir), "CODE", 20)


def years_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.years_present(_analysis(spark, data_dir))


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_plan.yearly_report(_analysis(spark, data_dir))


# ---------------------------------------------------------- approximate forms


def approx_close_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quartiles(_profile(spark, data_dir)).select("q1", "median", "q3")


def approx_yearly_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quartiles(_analysis(spark, data_dir), by=["ANNEE"])


def approx_yearly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_box_stats(_analysis(spark, data_dir), by=["ANNEE"])


def approx_distinct_codes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct(_analysis(spark, data_dir), "CODE", ["ANNEE"], name="distinct_codes_estimate")


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.frequent_keys(_quotes(spark, data_dir), "CODE")


# ------------------------------------------------------------- source archive


def _archive(spark: SparkSession, data_dir: str):
    return tables.archive_files(spark, data_dir), tables.archive_lines(spark, data_dir)


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.sources import archive

    files, _ = _archive(spark, data_dir)
    return archive.route_sources(files)


def _extraction(spark: SparkSession, data_dir: str):
    from tickwright.plans import consolidate as plan

    files, lines = _archive(spark, data_dir)
    from tickwright.sources import archive

    routes = archive.route_sources(files)
    return plan.extract_archive(routes, lines)


def list_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed .txt and .csv files; fails when there is none."""
    from tickwright.sources import archive

    files, _ = _archive(spark, data_dir)
    return archive.require_sources(archive.list_sources(files))


def route_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return _routes(spark, data_dir)


def decode_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).decoded.select("file_path", "line_no", "text")


def filter_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).data_lines


def extract_legacy_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.schema import LAYOUT_LEGACY

    return _extraction(spark, data_dir).quotes([LAYOUT_LEGACY])


def extract_revised_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.schema import LAYOUT_REVISED

    return _extraction(spark, data_dir).quotes([LAYOUT_REVISED])


def detect_file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).dialects.select("file_path", "encoding", "separator", "header", "columns")


def map_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.operators import delimited

    return delimited.map_csv_headers(_extraction(spark, data_dir).dialects)


def extract_csv_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.schema import LAYOUT_CSV

    return _extraction(spark, data_dir).quotes([LAYOUT_CSV])


def parse_text_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.operators import text_quotes

    return text_quotes.parse_text_numbers(_extraction(spark, data_dir).decoded)


def coerce_csv_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.operators import delimited

    ex = _extraction(spark, data_dir)
    return delimited.coerce_csv_numbers(ex.csv_lines, ex.csv_plans)


def normalize_session_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored session text with its normalized date."""
    from tickwright.functions.dates import session_date

    raw = _quotes(spark, data_dir).select(F.col("SEANCE").alias("raw")).distinct()
    return raw.select("raw", session_date(F.col("raw")).alias("seance"))


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.operators import ingest

    ex = _extraction(spark, data_dir)
    return ingest.ingest_ledger(ex.routes, ex.line_counts(), ex.extracted(), ex.csv_plans)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.plans import consolidate as plan

    files, lines = _archive(spark, data_dir)
    return plan.consolidate(spark, files, lines, write_export=False).audit


def consolidate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated, de-duplicated, sorted quote table (also written as CSV)."""
    from tickwright.plans import consolidate as plan

    files, lines = _archive(spark, data_dir)
    return plan.consolidate(spark, files, lines, write_report_tables=True).quotes


def consolidate_archive_unvalidated(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.plans import consolidate as plan

    files, lines = _archive(spark, data_dir)
    return plan.consolidate(spark, files, lines, validate=False, write_report_tables=True).quotes


def export_consolidated_quotes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the consolidated table as CSV and return it as read back.

    Every run writes into a new folder below ``output_dir`` (by default the shared one), so
    an export can be repeated there and earlier ones stay whole while they are read.
    """
    from tickwright.plans import consolidate as plan
    from tickwright.sources.csv_sink import read_csv

    files, lines = _archive(spark, data_dir)
    run_dir = f"{output_dir.rstrip('/')}/export-{uuid.uuid4().hex}" if output_dir else None
    result = plan.consolidate(spark, files, lines, run_dir=run_dir)
    return read_csv(spark, result.csv_path)


# ---------------------------------------------------------------- securities


def yearly_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and security: first and last session and share of trading days traded."""
    return securities.yearly_code_coverage(clean.load_quote_history(_quotes(spark, data_dir)))


def renamed_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a security's name, with the session on which the new name appears."""
    return securities.renamed_securities(clean.load_quote_history(_quotes(spark, data_dir)))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One open, high, low, close and volume bar per security and month."""
    return securities.monthly_price_bars(clean.load_quote_history(_quotes(spark, data_dir)))


def daily_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and year: mean, volatility and extremes of its returns."""
    return returns.daily_return_profile(clean.load_quote_history(_quotes(spark, data_dir)))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session for the whole market: breadth, mean return, volume and turnover."""
    return returns.daily_market_summary(clean.load_quote_history(_quotes(spark, data_dir)))


def gapless_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A close for each security on every session of its life, the last one carried over gaps."""
    return returns.gapless_close_panel(clean.load_quote_history(_quotes(spark, data_dir)))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market's mean returns chained into one price index."""
    return returns.market_price_index(daily_market_summary(spark, data_dir))


# ----------------------------------------------------- deliveries and repairs


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    files, _ = _archive(spark, data_dir)
    return deliveries.delivered_quotes(_extraction(spark, data_dir).extracted(), files)


def latest_delivered_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quote per session and security from the whole archive: the latest delivery counts."""
    return deliveries.latest_delivered_quotes(_delivered(spark, data_dir))


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later delivered file that changes a close delivered before."""
    return deliveries.quote_revisions(_delivered(spark, data_dir))


def complete_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and exported history merged into one written table, one quote per session and security."""
    from tickwright.session import stored

    history = clean.load_quote_history(_quotes(spark, data_dir))
    return stored(deliveries.complete_quote_history(_delivered(spark, data_dir), history), "complete-history")


def archive_history_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which quotes the consolidated archive and the exported history share, and which only one has."""
    from tickwright.plans import consolidate as plan

    consolidated = plan.validate_extracted(_extraction(spark, data_dir).extracted())
    return deliveries.archive_history_overlap(consolidated, clean.load_quote_history(_quotes(spark, data_dir)))


def quarantine_inconsistent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive quotes whose prices contradict each other; the others are written as a table of their own."""
    from tickwright.plans.quarantine import quarantine_quotes
    from tickwright.session import new_run_dir

    return quarantine_quotes(_extraction(spark, data_dir).extracted(), new_run_dir(spark, "quarantine")).quarantined


def lost_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines that look like quotes but give none, with the reason."""
    return extract.lost_lines(_extraction(spark, data_dir).read())


def recover_shifted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulletin quotes whose name holds a number, read again so that the name keeps it."""
    from tickwright.schema import LAYOUT_LEGACY, LAYOUT_REVISED

    return extract.recover_shifted_quotes(_extraction(spark, data_dir).read([LAYOUT_LEGACY, LAYOUT_REVISED]))


# ---------------------------------------------------------------- loose merge


def detect_loose_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.operators import loose

    return loose.detect_loose_key_columns(_extraction(spark, data_dir).all_dialects).select(
        "file_path", "date_column", "name_column", "accepted"
    )


def loose_session_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwright.operators import loose

    ex = _extraction(spark, data_dir)
    return loose.loose_session_dates(ex.lines, ex.all_dialects)


def merge_loose_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loose merge of every delimited file, sorted by repaired date."""
    from tickwright.operators import loose

    ex = _extraction(spark, data_dir)
    return loose.merge_loose_exports(ex.lines, ex.all_dialects)


# ------------------------------------------------- incremental and streaming


def consolidate_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental run over the current listing into a fresh state folder."""
    from tickwright.session import new_run_dir
    from tickwright.streaming import incremental

    files, lines = _archive(spark, data_dir)
    return incremental.consolidate_new_files(spark, files, lines, new_run_dir(spark, "incremental"))


def stream_consolidate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive lines to completion, then return the consolidated table."""
    from tickwright.schema import ARCHIVE_LINES_SCHEMA
    from tickwright.session import new_run_dir
    from tickwright.streaming import archive_stream
    from tickwright.streaming.sources import stream_table

    state = new_run_dir(spark, "line-stream")
    files, _ = _archive(spark, data_dir)
    archive_stream.run_line_stream(spark, stream_table(spark, data_dir, "archive_lines", ARCHIVE_LINES_SCHEMA), files, state)
    return archive_stream.streamed_quotes(spark, state)


def stream_ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive lines to completion, then return the per-file ledger."""
    from tickwright.schema import ARCHIVE_LINES_SCHEMA
    from tickwright.session import new_run_dir
    from tickwright.streaming import archive_stream
    from tickwright.streaming.sources import stream_table

    state = new_run_dir(spark, "ledger-stream")
    files, _ = _archive(spark, data_dir)
    archive_stream.run_line_stream(spark, stream_table(spark, data_dir, "archive_lines", ARCHIVE_LINES_SCHEMA), files, state)
    return archive_stream.streamed_ledger(spark, files, state)


def stream_yearly_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote history to completion, then return the per-year statistics."""
    from tickwright.schema import RAW_QUOTE_SCHEMA
    from tickwright.session import new_run_dir
    from tickwright.streaming import quotes_stream
    from tickwright.streaming.sources import stream_table

    state = new_run_dir(spark, "yearly-stream")
    quotes_stream.run_yearly_close_stats(spark, stream_table(spark, data_dir, "daily_quotes", RAW_QUOTE_SCHEMA), state)
    return quotes_stream.yearly_close_stats_result(spark, state)


def stream_dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote history to completion, then return each distinct row once."""
    from tickwright.schema import RAW_QUOTE_SCHEMA
    from tickwright.session import new_run_dir
    from tickwright.streaming import quotes_stream
    from tickwright.streaming.sources import stream_table

    state = new_run_dir(spark, "dedupe-stream")
    quotes_stream.run_dedupe(spark, stream_table(spark, data_dir, "daily_quotes", RAW_QUOTE_SCHEMA), state)
    return quotes_stream.dedupe_result(spark, state, RAW_QUOTE_SCHEMA)
