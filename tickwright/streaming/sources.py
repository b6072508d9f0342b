"""Streaming readers of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwright.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files.

    A table stored as a folder is watched as that folder; a table stored as one
    file is watched through its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    is_single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if is_single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
