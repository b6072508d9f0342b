"""Read a folder of quote files into the two archive tables that the jobs take.

Spark's own file readers hide names that begin with a dot or an underscore and drop
byte-order marks, and an archive needs both. So files are listed and read here by Arrow's
file systems, inside Spark tasks: the folder is listed level by level, and large files are
cut into pieces that many tasks read. Any address that Arrow opens will do (a local or
mounted path, ``hdfs://``, ``s3://``, ``gs://``); every executor must reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwright.functions.paths import is_source_path
from tickwright.session import stored
from tickwright.sources.archive import NoSourceFiles
from tickwright.sources.tables import table_path

# Lines that begin within a piece of this size are read by one task, a block at a time.
PIECE_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20
PIECES_PER_TASK = 8
LINE_FEED = 10


def open_folder(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a folder and the folder's path on it."""
    address = urlparse(folder)
    if address.scheme in ("", "file"):
        return arrow_fs.LocalFileSystem(), (folder if not address.scheme else address.path).rstrip("/")
    system, path = arrow_fs.FileSystem.from_uri(folder)
    return system, path.rstrip("/")


def _list_level(folders: DataFrame, folder: str) -> DataFrame:
    """What the given folders hold, without what lies deeper."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for below in batch.column("path").to_pylist():
                found = system.get_file_info(arrow_fs.FileSelector(f"{root}/{below}"))
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": pa.array([f"{below}/{i.base_name}".lstrip("/") for i in found], pa.string()),
                        "is_folder": pa.array([i.type == arrow_fs.FileType.Directory for i in found], pa.bool_()),
                        "size": pa.array([i.size or 0 for i in found], pa.int64()),
                        "modified_at": pa.array([(i.mtime_ns or 0) // 1000 for i in found], pa.timestamp("us", "UTC")),
                    }
                )

    return folders.mapInArrow(apply, "path string, is_folder boolean, size long, modified_at timestamp")


def _quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, modified_at, size) of every .txt and .csv file at any depth."""
    system, root = open_folder(folder)
    if system.get_file_info(root).type != arrow_fs.FileType.Directory:
        raise NoSourceFiles(f"there is no folder {folder}")
    tasks = spark.sparkContext.defaultParallelism
    folders = spark.createDataFrame([("",)], "path string")
    files = []
    while not folders.isEmpty():
        level = stored(_list_level(folders, folder), "folder-level")
        files.append(level.where(~F.col("is_folder") & is_source_path(F.col("path"))))
        folders = level.where("is_folder").select("path").repartition(tasks, "path")
    found = files[0]
    for level in files[1:]:
        found = found.unionByName(level)
    if found.isEmpty():
        raise NoSourceFiles(f"{folder} holds no .txt or .csv file")
    return found.select(F.col("path").alias("file_path"), "modified_at", "size")


def _line_start(file: pa.NativeFile, at: int, size: int) -> int:
    """Where the first line begins that does not begin before ``at``."""
    if at == 0:
        return 0
    at -= 1
    file.seek(at)
    while at < size and (block := file.read(1 << 16)):
        if (end := block.find(b"\n")) >= 0:
            return at + end + 1
        at += len(block)
    return size


def _piece_blocks(system: arrow_fs.FileSystem, path: str, start: int, end: int, size: int) -> Iterator[bytes]:
    """The lines that begin in one piece of a file, in blocks of whole lines."""
    with system.open_input_file(path) as file:
        end = _line_start(file, end, size)
        at = _line_start(file, start, size)
        file.seek(at)
        rest: list[bytes] = []
        while at < end:
            block = file.read(min(BLOCK_BYTES, end - at))
            at += len(block)
            cut = len(block) if at >= end or not block else block.rfind(b"\n") + 1
            if cut:
                yield b"".join([*rest, block[:cut]])
                rest = []
            if cut < len(block):
                rest.append(block[cut:])
            if not block:
                return


def _count_lines(block: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(block, np.uint8) == LINE_FEED)) + (not block.endswith(b"\n"))


def _lines(block: bytes) -> pa.Array:
    values = pc.split_pattern(pa.array([block], pa.binary()), b"\n").flatten()
    return values.slice(0, len(values) - block.endswith(b"\n"))


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The listing: every .txt and .csv file below the folder, empty ones included, with
    the time it was last changed. Fails when the folder is missing or has no such file."""
    return _quote_files(spark, folder).select("file_path", "modified_at")


def folder_lines(spark: SparkSession, folder: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Every line of the .txt and .csv files as raw bytes, numbered from 1 within its file.

    A line is what stands between line feeds, unchanged: carriage returns, byte-order marks
    and invalid characters stay, blank lines count, and so does a last line without a line
    feed. Files are read twice: first the lines of each piece are counted, which gives the
    number of its first line, then every piece is read on its own.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(piece_bytes).cast("long")))
    pieces = _quote_files(spark, folder).where("size > 0").select("file_path", "size", starts.alias("start"))
    pieces = stored(pieces.withColumn("end", F.least(F.col("start") + piece_bytes, "size")), "file-pieces")
    tasks = max(spark.sparkContext.defaultParallelism, pieces.count() // PIECES_PER_TASK)

    def each_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[bytes]]]:
        system, root = open_folder(folder)
        for batch in batches:
            for piece in batch.to_pylist():
                yield piece, _piece_blocks(system, f"{root}/{piece['file_path']}", piece["start"], piece["end"], piece["size"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, blocks in each_piece(batches):
            yield pa.RecordBatch.from_pylist([{**piece, "lines": sum(map(_count_lines, blocks))}])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, blocks in each_piece(batches):
            number = piece["before"] + 1
            for block in blocks:
                raw = _lines(block)
                numbers = pa.array(np.arange(number, number + len(raw)))
                yield pa.RecordBatch.from_arrays([pa.repeat(piece["file_path"], len(raw)), numbers, raw], names=["file_path", "line_no", "raw"])
                number += len(raw)

    counted = pieces.repartition(tasks, "file_path", "start").mapInArrow(count, "file_path string, size long, start long, end long, lines long")
    earlier = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = stored(counted.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))), "numbered-pieces")
    return numbered.repartition(tasks, "file_path", "start").mapInArrow(read, "file_path string, line_no long, raw binary")


def import_folder(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Write ``archive_files`` and ``archive_lines`` of a folder below ``data_dir``.

    The archive jobs then take ``data_dir``. Fails when either table exists there.
    """
    folder_files(spark, folder).write.parquet(table_path(data_dir, "archive_files"))
    folder_lines(spark, folder).write.parquet(table_path(data_dir, "archive_lines"))
