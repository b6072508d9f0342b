"""Incremental consolidation: keep the quote table current as files arrive.

Each run compares the archive listing with the (file_path, modified_at) pairs
already committed, extracts only new or changed files, and commits them as one
epoch of a :class:`SegmentStore`. The consolidated table is the validation stage
over each listed file's latest extraction, so de-duplication spans all
committed files, a re-delivered path replaces its earlier rows, and a run that
stops half-way leaves no trace: the next run redoes its epoch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import ingest
from tickwright.plans import consolidate as plan
from tickwright.schema import QUOTE_COLUMNS
from tickwright.session import stored
from tickwright.sources import archive
from tickwright.streaming.segments import COMPACT_EVERY, EXTRACTED, FILES, LEDGER, LISTING, SegmentStore

log = logging.getLogger(__name__)


def write_extraction(store: SegmentStore, epoch: int, routes: DataFrame, lines: DataFrame) -> None:
    """Extract the routed files once: write their rows, then the ledger of the written rows."""
    ex = plan.extract_archive(routes, lines)
    rows = store.write(EXTRACTED, epoch, ex.extracted())
    store.write(LEDGER, epoch, ingest.ingest_ledger(routes, ex.line_counts(), rows, ex.csv_plans))


def run_incremental(spark: SparkSession, files: DataFrame, lines: DataFrame, state_dir: str, compact_every: int = COMPACT_EVERY) -> int | None:
    """One run: commit the files whose (path, modified_at) is new. Returns the epoch, or None.

    Once ``compact_every`` epochs have gathered, they are written again as one table.
    """
    store = SegmentStore(spark, state_dir)
    listing = archive.require_sources(archive.list_sources(files))
    versions = store.file_versions()
    if versions is None:
        todo = listing
    else:
        todo = listing.join(versions.select("file_path", "modified_at"), ["file_path", "modified_at"], "left_anti")
    todo = stored(todo, "new-files")
    previous = store.latest(LISTING)
    listing_changed = previous is None or not (
        previous.select("file_path").exceptAll(listing.select("file_path")).isEmpty()
        and listing.select("file_path").exceptAll(previous.select("file_path")).isEmpty()
    )
    if todo.isEmpty() and not listing_changed:
        log.info("no new or changed file; nothing to commit")
        return None
    epoch = store.next_epoch()
    routes = archive.route_sources(todo.select("file_path", "modified_at"))
    touched_lines = lines.join(todo.select("file_path"), "file_path", "left_semi")
    write_extraction(store, epoch, routes, touched_lines)
    store.write(FILES, epoch, todo.select("file_path", "modified_at"))
    store.write(LISTING, epoch, listing.select("file_path"))
    store.commit(epoch)
    log.info("committed epoch %d", epoch)
    store.compact(added={LEDGER: None}, replaced={EXTRACTED: None, FILES: None}, every=compact_every)
    return epoch


def current_quotes(spark: SparkSession, state_dir: str, validate: bool = True) -> DataFrame:
    """The consolidated table over the files of the latest committed listing."""
    store = SegmentStore(spark, state_dir)
    rows = store.current(EXTRACTED)
    listing = store.latest(LISTING)
    if rows is None or listing is None:
        raise plan.NoRowsExtracted("nothing has been committed yet")
    rows = rows.join(listing, "file_path", "left_semi")
    quotes = plan.validate_extracted(rows) if validate else rows.select(*QUOTE_COLUMNS)
    return quotes.sort(*plan.consolidated_sort_keys(quotes))


def current_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ledger rows of every committed epoch, in commit order (the run history)."""
    return SegmentStore(spark, state_dir).committed(LEDGER)


def consolidate_new_files(spark: SparkSession, files: DataFrame, lines: DataFrame, state_dir: str) -> DataFrame:
    """Run once, then return the current consolidated table."""
    run_incremental(spark, files, lines, state_dir)
    return current_quotes(spark, state_dir)
