"""Consolidation of the source archive into one validated quote table.

Stages (each a Spark job over the whole archive, with no per-file loop):

1. route: the listing becomes a per-file routing table (year, layout);
2. profile: one aggregation over the lines gives each file's line count and,
   for CSV files, the encoding and header (the dialect);
3. extract: one map-only pass over the lines decodes, filters and parses each
   line by its file's layout (text bulletins by a regular expression per layout,
   CSV lines split by their file's dialect and bound by header name);
4. materialize the extracted rows (Parquet below the work folder), which cuts
   the lineage and lets every report reuse them;
5. validate (drop incomplete rows, de-duplicate, strip identifiers), sort once and write
   the table; the CSV export, the reports and the caller read it in that order.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import clean, delimited, extract, ingest, quality, stats, text_quotes
from tickwright.schema import LAYOUT_CSV, QUOTE_COLUMNS
from tickwright.plans import write_reports
from tickwright.session import ensure_checkpoint_dir, new_run_dir, stored
from tickwright.sources import archive
from tickwright.sources.csv_sink import write_csv

log = logging.getLogger(__name__)


class NoRowsExtracted(RuntimeError):
    """Raised when no file of the archive yields a quote."""


class ArchiveExtraction:
    """The stages of an archive extraction, each built on first use.

    The per-file tables are written when first needed, so the planner knows their
    size; the heavy work runs when a result is consumed.
    """

    def __init__(self, routes: DataFrame, lines: DataFrame):
        self.routes = routes
        self.lines = lines

    @cached_property
    def file_profile(self) -> DataFrame:
        """Per routed file, from one aggregation over all lines: layout, line count,
        UTF-8 validity and first line. It serves the ledger's line counts and the
        dialects of CSV files and of the loose merge (one row per file, written)."""
        tagged = archive.routed_lines(self.routes, self.lines)
        return stored(delimited.profile_files(tagged, by=["layout"]), "file-profile")

    @cached_property
    def line_profile(self) -> DataFrame:
        return self.file_profile.select("file_path", "layout", "lines")

    def line_counts(self) -> DataFrame:
        return self.line_profile.select("file_path", "lines")

    @cached_property
    def decoded(self) -> DataFrame:
        return archive.decode_archive_lines(self.routes, self.lines)

    @cached_property
    def data_lines(self) -> DataFrame:
        return text_quotes.filter_data_lines(self.decoded)

    @cached_property
    def csv_lines(self) -> DataFrame:
        return archive.routed_lines(self.routes, self.lines, layouts=[LAYOUT_CSV]).select(
            "file_path", "line_no", "raw"
        )

    @cached_property
    def dialects(self) -> DataFrame:
        return delimited.dialects_from_profile(self.file_profile.where(F.col("layout") == LAYOUT_CSV))

    @cached_property
    def all_dialects(self) -> DataFrame:
        """Dialects of every source file, text files read as delimited too."""
        return delimited.dialects_from_profile(self.file_profile)

    @cached_property
    def csv_plans(self) -> DataFrame:
        return stored(delimited.csv_file_plans(self.dialects), "csv-plans")

    def read(self, layouts: list[str] | None = None) -> DataFrame:
        """Every line of the files of the given layouts with its quote or the reason why it has none."""
        routed = archive.routed_lines(self.routes, self.lines, layouts=layouts)
        with_csv = layouts is None or LAYOUT_CSV in layouts
        return extract.read_lines(extract.tag_lines(routed, self.csv_plans if with_csv else None), with_csv)

    def quotes(self, layouts: list[str] | None = None) -> DataFrame:
        """Extracted rows (with file and line) of the files of the given layouts, in one pass."""
        return extract.extract_quotes(self.read(layouts))

    def extracted(self) -> DataFrame:
        """Every extracted row, with its file and line, before validation."""
        return self.quotes()


def extract_archive(routes: DataFrame, lines: DataFrame) -> ArchiveExtraction:
    """The extraction of every routed file (stages are built on first use)."""
    return ArchiveExtraction(routes, lines)


def consolidated_sort_keys(quotes: DataFrame):
    """SEANCE, then VALEUR, nulls last; remaining columns break ties deterministically."""
    keys = [F.col("SEANCE").asc_nulls_last(), F.col("VALEUR").asc_nulls_last()]
    return keys + [F.col(c).asc_nulls_last() for c in QUOTE_COLUMNS if c not in ("SEANCE", "VALEUR")]


def validate_extracted(extracted: DataFrame) -> DataFrame:
    """The validation stage on the canonical columns."""
    return clean.validate_quotes(extracted.select(*QUOTE_COLUMNS))


@dataclass
class Consolidation:
    quotes: DataFrame
    extracted: DataFrame
    ledger: DataFrame
    audit: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    csv_path: str | None = None


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet below the work folder and read it back."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def consolidate(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    validate: bool = True,
    run_dir: str | None = None,
    write_export: bool = True,
    write_report_tables: bool = False,
) -> Consolidation:
    """Consolidate an archive into one quote table with its ingest reports.

    The extracted rows are written once below ``run_dir`` (a fresh folder of
    the work folder by default), the sorted table once as a checkpoint; it is
    exported as CSV to ``run_dir/quotes_csv`` when ``write_export`` is set. Fails when the archive
    lists no quote file or no file yields a row.
    """
    run_dir = run_dir or new_run_dir(spark, "consolidation")
    routes = archive.require_sources(archive.route_sources(files))
    ex = extract_archive(routes, lines)
    extracted = materialize(spark, ex.extracted(), f"{run_dir}/extracted")
    if extracted.isEmpty():
        raise NoRowsExtracted("no file of the archive yielded a quote row")
    checked = validate_extracted(extracted) if validate else extracted.select(*QUOTE_COLUMNS)
    ensure_checkpoint_dir(spark)
    # A checkpoint keeps the order of its partitions, which a table of files does not.
    quotes = checked.sort(*consolidated_sort_keys(checked)).checkpoint(eager=True)
    csv_path = None
    if write_export:
        csv_path = f"{run_dir}/quotes_csv"
        write_csv(quotes, csv_path)
        log.info("consolidated quotes written to %s", csv_path)
    ledger = ingest.ingest_ledger(routes, ex.line_counts(), extracted, ex.csv_plans)
    audit = ingest.ingest_audit(ledger, quotes if validate else validate_extracted(extracted))
    reports = {
        "dataset_overview": quality.dataset_overview(quotes),
        "date_validity": quality.date_validity(quotes),
        "year_distribution": quality.year_distribution(quotes),
        "null_profile": quality.null_profile(quotes, columns=QUOTE_COLUMNS, filled=()),
        "price_quality": quality.price_quality(quotes),
        "preview_quotes": clean.preview_quotes(quotes),
        "most_frequent_names": stats.most_frequent(quotes, "VALEUR", 10),
    }
    if write_report_tables:
        write_reports({"ingest_ledger": ledger, "ingest_audit": audit, **reports}, f"{run_dir}/reports")
    return Consolidation(quotes=quotes, extracted=extracted, ledger=ledger, audit=audit, reports=reports, csv_path=csv_path)
