"""Load the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.schema import QUOTE_COLUMNS, RAW_QUOTE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive listing: one row per file (file_path, modified_at)."""
    return read_table(spark, data_dir, "archive_files").select("file_path", "modified_at")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every physical line of the archive's files (file_path, line_no, raw bytes)."""
    return read_table(spark, data_dir, "archive_lines").select("file_path", "line_no", "raw")


def daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated quote history as exported, in canonical column order."""
    df = read_table(spark, data_dir, "daily_quotes")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_QUOTE_SCHEMA.fields]
    ).select(*QUOTE_COLUMNS)
