"""Consolidation and ingest ledger maintained while archive lines stream in.

Lines of a file may arrive in any order and over many micro-batches. Lines of text
bulletins stand alone: each is extracted once, with the batch that brings it, and its
quote is appended. A CSV line needs its file's header and encoding, which may arrive
later, so CSV lines are landed in buckets of their file path, and each batch extracts the
CSV files that it touched again from all their landed lines.

Every batch is one epoch of a :class:`SegmentStore`; with the stream's checkpoint this
makes restarts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import ingest
from tickwright.operators.delimited import REASON_NO_LINES
from tickwright.plans import consolidate as plan
from tickwright.schema import LAYOUT_CSV, LAYOUT_LEGACY, LAYOUT_REVISED, QUOTE_COLUMNS
from tickwright.sources import archive
from tickwright.streaming.incremental import write_extraction
from tickwright.streaming.segments import COMPACT_EVERY, EXTRACTED, FILES, LEDGER, SegmentStore

LANDING_BUCKETS = 256
LANDED = "landed_csv_lines"
TEXT_ROWS = "text_rows"
TEXT_LINES = "text_line_counts"


def _bucket(path_col):
    return F.pmod(F.xxhash64(path_col), F.lit(LANDING_BUCKETS)).cast("int")


def _routes(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The routing tables of the text bulletins and of the CSV files."""
    routes = archive.route_sources(files)
    return routes.where(F.col("layout") != LAYOUT_CSV), routes.where(F.col("layout") == LAYOUT_CSV)


def run_line_stream(
    spark: SparkSession,
    lines_stream: DataFrame,
    files: DataFrame,
    state_dir: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Start (and, with ``available_now``, finish) the archive-line stream.

    Once ``compact_every`` batches have gathered, they are written again as one table.
    """
    store = SegmentStore(spark, f"{state_dir}/store")
    text_routes, csv_routes = _routes(files)

    def process(batch: DataFrame, batch_id: int) -> None:
        text = plan.extract_archive(text_routes, batch)
        store.write(TEXT_ROWS, batch_id, text.quotes([LAYOUT_LEGACY, LAYOUT_REVISED]))
        counts = archive.routed_lines(text_routes, batch).groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
        store.write(TEXT_LINES, batch_id, counts)
        arrived = archive.routed_lines(csv_routes, batch)
        arrived = arrived.select("file_path", "line_no", "raw", _bucket(F.col("file_path")).alias("bucket"))
        arrived = store.write(LANDED, batch_id, arrived, partition_by="bucket")
        touched = arrived.select("file_path", "bucket").distinct().persist()
        buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
        if buckets:
            landed = store.committed(LANDED, pending=batch_id).where(F.col("bucket").isin(buckets))
            touched_files = touched.select("file_path")
            lines = landed.join(touched_files, "file_path", "left_semi").select("file_path", "line_no", "raw")
            write_extraction(store, batch_id, csv_routes.join(touched_files, "file_path", "left_semi"), lines)
            store.write(FILES, batch_id, touched_files.withColumn("modified_at", F.lit(None).cast("timestamp")))
        store.commit(batch_id)
        added = {TEXT_ROWS: None, TEXT_LINES: None, LANDED: "bucket"}
        store.compact(added, replaced={EXTRACTED: None, LEDGER: None, FILES: None}, every=compact_every)
        touched.unpersist()

    writer = lines_stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streamed_quotes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The consolidated (validated, sorted) table over the lines landed so far."""
    store = SegmentStore(spark, f"{state_dir}/store")
    text, csv = store.committed(TEXT_ROWS), store.current(EXTRACTED)
    if text is None:
        raise plan.NoRowsExtracted("no line has been processed yet")
    rows = text.select(*QUOTE_COLUMNS)
    if csv is not None:
        rows = rows.unionByName(csv.select(*QUOTE_COLUMNS))
    quotes = plan.validate_extracted(rows)
    return quotes.sort(*plan.consolidated_sort_keys(quotes))


def streamed_ledger(spark: SparkSession, files: DataFrame, state_dir: str) -> DataFrame:
    """The ingest ledger over the lines landed so far; files without a line are failed."""
    store = SegmentStore(spark, f"{state_dir}/store")
    text_routes, csv_routes = _routes(files)

    def or_empty(table: DataFrame | None, schema: str) -> DataFrame:
        return table if table is not None else spark.createDataFrame([], schema)

    counts = or_empty(store.committed(TEXT_LINES), "file_path string, lines long")
    text = ingest.ingest_ledger(
        text_routes,
        counts.groupBy("file_path").agg(F.sum("lines").alias("lines")),
        or_empty(store.committed(TEXT_ROWS), "file_path string"),
        spark.createDataFrame([], "file_path string, failure string"),
    )
    known = or_empty(store.current(LEDGER), "file_path string, rows long, status string, reason string")
    csv = csv_routes.select("file_path", "layout").join(known.select("file_path", "rows", "status", "reason"), "file_path", "left")
    csv = csv.select(
        "file_path",
        "layout",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("status"), F.lit(ingest.STATUS_FAILED)).alias("status"),
        F.when(F.col("status").isNull(), F.lit(REASON_NO_LINES)).otherwise(F.col("reason")).alias("reason"),
    )
    return text.unionByName(csv)
