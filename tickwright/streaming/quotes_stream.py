"""Streaming jobs over arriving quote rows.

* yearly close statistics: a stateful aggregation keyed by year (sum, min,
  max, count), emitted in complete mode; each micro-batch writes a full
  snapshot as one committed epoch, so a replayed batch counts once and readers
  always see a complete snapshot.
* de-duplication: streaming ``dropDuplicates`` over all eleven columns (the
  state holds one key per distinct row, which a RocksDB state store keeps on
  disk) into an exactly-once Parquet file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.dates import strict_dmy_date
from tickwright.streaming.segments import SegmentStore, read_or_none

SNAPSHOT = "snapshot"


def yearly_close_aggregation(quotes: DataFrame) -> DataFrame:
    """Running per-year sums behind the yearly close range (valid dates only)."""
    dated = quotes.select(
        F.year(strict_dmy_date(F.col("SEANCE"))).cast("int").alias("year"),
        F.coalesce(F.col("CLOTURE"), F.lit(0.0)).alias("close"),
    ).where(F.col("year").isNotNull())
    return dated.groupBy("year").agg(
        F.sum("close").alias("sum"),
        F.min("close").alias("min"),
        F.max("close").alias("max"),
        F.count(F.lit(1)).alias("count"),
    )


def run_yearly_close_stats(spark: SparkSession, quotes_stream: DataFrame, state_dir: str, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the yearly statistics stream."""
    store = SegmentStore(spark, f"{state_dir}/output")

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(SNAPSHOT, batch_id, batch)
        store.commit(batch_id)

    writer = (
        yearly_close_aggregation(quotes_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def yearly_close_stats_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest committed snapshot as year, mean, min, max, count."""
    snap = SegmentStore(spark, f"{state_dir}/output").latest(SNAPSHOT)
    if snap is None:
        return spark.createDataFrame([], "year int, mean double, min double, max double, count bigint")
    return snap.select(
        "year", (F.col("sum") / F.col("count")).alias("mean"), "min", "max", F.col("count").cast("bigint")
    )


def run_dedupe(spark: SparkSession, quotes_stream: DataFrame, state_dir: str, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the de-duplicating stream."""
    writer = (
        quotes_stream.dropDuplicates()
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{state_dir}/output")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def dedupe_result(spark: SparkSession, state_dir: str, schema) -> DataFrame:
    """Rows emitted so far (the sink's metadata log lists only committed files)."""
    out = read_or_none(spark, f"{state_dir}/output")
    return out if out is not None else spark.createDataFrame([], schema)
