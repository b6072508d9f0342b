"""Ingestion bookkeeping: the per-file ledger and the run audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.delimited import (
    REASON_NO_DATA_LINE,
    REASON_NO_LINES,
    REASON_NO_ROWS,
)
from tickwright.schema import LAYOUT_CSV

STATUS_PROCESSED = "processed"
STATUS_FAILED = "failed"


def ingest_ledger(routes: DataFrame, line_counts: DataFrame, extracted: DataFrame, csv_plans: DataFrame) -> DataFrame:
    """Per routed file: layout, rows extracted before validation, status and reason.

    ``line_counts`` is (file_path, lines); ``extracted`` carries file_path per
    extracted row; ``csv_plans`` carries the CSV failure reason per file. All
    inputs are reduced to one row per file before the joins, so the joins are
    between per-file tables.
    """
    rows = extracted.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    failures = csv_plans.select("file_path", "failure")
    joined = (
        routes.select("file_path", "layout")
        .join(line_counts, "file_path", "left")
        .join(rows, "file_path", "left")
        .join(failures, "file_path", "left")
    )
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    reason = (
        F.when(n > 0, F.lit(None).cast("string"))
        .when(F.coalesce(F.col("lines"), F.lit(0)) == 0, F.lit(REASON_NO_LINES))
        .when(F.col("failure").isNotNull(), F.col("failure"))
        .when(F.col("layout") == LAYOUT_CSV, F.lit(REASON_NO_ROWS))
        .otherwise(F.lit(REASON_NO_DATA_LINE))
    )
    return joined.select(
        "file_path",
        "layout",
        n.alias("rows"),
        F.when(n > 0, F.lit(STATUS_PROCESSED)).otherwise(F.lit(STATUS_FAILED)).alias("status"),
        reason.alias("reason"),
    )


def ingest_audit(ledger: DataFrame, cleaned_rows: DataFrame) -> DataFrame:
    """One row: files processed and failed, rows extracted, kept after cleaning, removed."""
    after = cleaned_rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    a = ledger.agg(
        F.count_if(F.col("status") == STATUS_PROCESSED).alias("files_processed"),
        F.count_if(F.col("status") == STATUS_FAILED).alias("files_failed"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_extracted"),
    )
    return a.select(
        F.col("files_processed").cast("bigint"),
        F.col("files_failed").cast("bigint"),
        F.col("rows_extracted").cast("bigint"),
        after.cast("bigint").alias("rows_after_cleaning"),
        (F.col("rows_extracted") - after).cast("bigint").alias("rows_removed"),
    )
