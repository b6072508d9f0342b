"""Streaming and incremental jobs: many batches, restarts, re-delivered files.

Inputs are the sf0.001 tables, cut into several files in a fresh folder so the
streams see them over many micro-batches and in a shuffled order.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwright import jobs
from tickwright.schema import ARCHIVE_LINES_SCHEMA, RAW_QUOTE_SCHEMA
from tickwright.sources import tables
from tickwright.streaming import archive_stream, incremental, quotes_stream, segments


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _write_parts(table: pa.Table, folder: str, parts: int, seed: int = 7):
    """Write a table as ``parts`` files with rows in a shuffled order."""
    import random

    os.makedirs(folder, exist_ok=True)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    shuffled = table.take(pa.array(idx))
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        piece = shuffled.slice(i * step, step)
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, name)
        names.append(name)
    return names


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tickwright-stream-")


def test_quote_streams_over_batches_and_restart(spark, sf0001, scratch):
    src = pq.read_table(os.path.join(sf0001, "daily_quotes.parquet"))
    staged = os.path.join(scratch, "staged")
    names = _write_parts(src, staged, 6)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    state_stats, state_dedupe = os.path.join(scratch, "stats"), os.path.join(scratch, "dedupe")
    # First half of the files, then a restart from the checkpoints with the rest.
    for batch in (names[:3], names[3:]):
        for n in batch:
            os.replace(n, os.path.join(incoming, os.path.basename(n)))
        stream = spark.readStream.schema(RAW_QUOTE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(incoming)
        quotes_stream.run_yearly_close_stats(spark, stream, state_stats)
        quotes_stream.run_dedupe(spark, stream, state_dedupe)
    got = {r.year: r for r in quotes_stream.yearly_close_stats_result(spark, state_stats).collect()}
    want = {r.year: r for r in jobs.yearly_close_range(spark, sf0001).collect()}
    assert set(got) == set(want)
    for y, w in want.items():
        g = got[y]
        assert g["count"] == w["count"] and g["min"] == w["min"] and g["max"] == w["max"]
        assert abs(g["mean"] - w["mean"]) <= 1e-9 * max(1.0, abs(w["mean"]))
    dedup = quotes_stream.dedupe_result(spark, state_dedupe, RAW_QUOTE_SCHEMA)
    assert _bag(dedup) == _bag(jobs.dedupe_quotes(spark, sf0001))


def test_line_stream_with_late_lines_and_restart(spark, sf0001, scratch):
    src = pq.read_table(os.path.join(sf0001, "archive_lines.parquet"))
    staged = os.path.join(scratch, "staged")
    names = _write_parts(src, staged, 5, seed=11)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    files = tables.archive_files(spark, sf0001)
    state = os.path.join(scratch, "state")
    for batch in (names[:2], names[2:]):
        for n in batch:
            os.replace(n, os.path.join(incoming, os.path.basename(n)))
        stream = spark.readStream.schema(ARCHIVE_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(incoming)
        archive_stream.run_line_stream(spark, stream, files, state, compact_every=2)
    assert os.path.isdir(f"{state}/store/_compactions")
    assert _bag(archive_stream.streamed_quotes(spark, state)) == _bag(jobs.consolidate_archive(spark, sf0001))
    assert _bag(archive_stream.streamed_ledger(spark, files, state)) == _bag(jobs.ingest_ledger(spark, sf0001))


def test_compacted_epochs_hold_what_counts(spark, scratch):
    rows = lambda epoch, *paths: spark.createDataFrame([(p, f"{p}{epoch}") for p in paths], "file_path string, value string")
    for epoch, paths in enumerate([("a", "b"), ("a",), ("c", "b"), ("b",), ("a", "c")]):
        store = segments.SegmentStore(spark, scratch)
        for kind in ("log", "rows", segments.FILES):
            store.write(kind, epoch, rows(epoch, *paths))
        store.commit(epoch)
        # An attempt that was never committed, and one that repeats the last epoch.
        segments.SegmentStore(spark, scratch).write("log", epoch + 1, rows(99, "a"))
        assert store.compact({"log": None}, {"rows": None, segments.FILES: None}, every=2) == {2: 1, 4: 3}.get(epoch)
        repeated = segments.SegmentStore(spark, scratch)
        repeated.write("log", epoch, rows(epoch, *paths))
        found = lambda df: sorted(r.value for r in df.collect())
        assert found(repeated.committed("log", pending=epoch)) == found(store.committed("log"))
    assert found(store.committed("log")) == ["a0", "a1", "a4", "b0", "b2", "b3", "c2", "c4"]
    assert found(store.current("rows")) == ["a4", "b3", "c4"]
    kept = spark.read.parquet(f"{scratch}/_compactions-rows/upto=3")
    assert found(kept) == ["b3"]


def test_incremental_runs_redelivery_and_idle_run(spark, sf0001, scratch):
    files = tables.archive_files(spark, sf0001).persist()
    lines = tables.archive_lines(spark, sf0001)
    state = os.path.join(scratch, "state")
    early = files.where(F.col("modified_at") < F.lit("2019-01-01 00:00:00").cast("timestamp"))
    assert incremental.run_incremental(spark, early, lines, state) == 0
    assert incremental.run_incremental(spark, files, lines, state) == 1
    want = _bag(jobs.consolidate_archive(spark, sf0001))
    assert _bag(incremental.current_quotes(spark, state)) == want
    # Nothing new: no epoch is committed and the table is unchanged.
    assert incremental.run_incremental(spark, files, lines, state) is None
    # A path delivered again later replaces its earlier rows instead of adding to them.
    redelivered = files.withColumn(
        "modified_at",
        F.when(F.col("file_path") == files.orderBy("file_path").first().file_path, F.col("modified_at") + F.expr("INTERVAL 1 DAY")).otherwise(F.col("modified_at")),
    )
    assert incremental.run_incremental(spark, redelivered, lines, state) == 2
    assert _bag(incremental.current_quotes(spark, state)) == want
