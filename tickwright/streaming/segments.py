"""A log-structured store of extraction results.

Each run (a micro-batch of a stream, or one run of the incremental job) writes an
*epoch*. Every attempt at an epoch writes into folders of its own, and its commit marker
is written last. Readers join with the markers, so what an interrupted attempt left
behind is never read and never has to be removed; of two complete attempts at an epoch,
which hold the same rows, one counts.

Two kinds of tables live here: those whose epochs add up (``committed``), and those where
a file's latest epoch replaces its earlier ones (``current``).

Many small epochs are slow to read. ``compact`` writes what they hold as one table, without
the rows that were replaced since; from then on readers take it instead of these epochs. The
old epochs stay where they are: whoever owns the folder may remove them once no reader that
started earlier is left.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EXTRACTED = "extracted"
LEDGER = "ledger"
FILES = "files"
LISTING = "listing"
COMMITS = "_commits"
COMPACTIONS = "_compactions"
COMPACT_EVERY = 50


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or None when it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class SegmentStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = f"try-{uuid.uuid4().hex}"

    def write(self, kind: str, epoch: int, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write rows of this attempt at an epoch and return them as read back."""
        path = f"{self.root}/{kind}/epoch={epoch}/attempt={self.attempt}"
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, epoch: int) -> None:
        """Make an epoch visible: its marker is the last thing written."""
        self.write(COMMITS, epoch, self.spark.range(1))

    def _commits(self) -> DataFrame | None:
        """(epoch, attempt) of every committed epoch."""
        markers = read_or_none(self.spark, f"{self.root}/{COMMITS}")
        return None if markers is None else markers.groupBy("epoch").agg(F.min("attempt").alias("attempt"))

    def last_epoch(self) -> int | None:
        commits = self._commits()
        return None if commits is None else commits.agg(F.max("epoch")).first()[0]

    def next_epoch(self) -> int:
        last = self.last_epoch()
        return 0 if last is None else last + 1

    def _compaction(self) -> tuple[int, str] | None:
        """Last epoch that the newest compaction holds, and its folder name."""
        markers = read_or_none(self.spark, f"{self.root}/{COMPACTIONS}")
        return None if markers is None else tuple(markers.agg(F.max(F.struct("upto", "attempt")).alias("m")).select("m.*").first())

    def compact(self, added: dict[str, str | None], replaced: dict[str, str | None], every: int = COMPACT_EVERY) -> int | None:
        """Write the epochs before the last one as one table per kind, once ``every`` have gathered.

        ``added`` and ``replaced`` name the kinds whose epochs add up and those where a file's
        latest epoch counts, each with its partition column or None. Returns the last epoch
        taken in, or None. The last epoch stays apart, as a restarted stream may repeat it.
        """
        last, before = self.last_epoch(), self._compaction()
        if last is None or last - 1 - (before[0] if before else -1) < every:
            return None
        folder = f"upto={last - 1}/attempt={self.attempt}"
        for kind, partition in (added | replaced).items():
            rows = self.current(kind) if kind in replaced else self.committed(kind)
            if rows is not None:
                # Rebalancing merges small files and splits the rows of a very large bucket.
                rows = rows.where(F.col("epoch") < last).hint("rebalance", *filter(None, [partition]))
                rows.write.parquet(f"{self.root}/{COMPACTIONS}-{kind}/{folder}", partitionBy=partition)
        self.spark.range(1).write.parquet(f"{self.root}/{COMPACTIONS}/{folder}")
        return last - 1

    def committed(self, kind: str, pending: int | None = None) -> DataFrame | None:
        """Rows of ``kind`` from all committed epochs, and from this attempt at epoch ``pending``."""
        compaction = self._compaction()
        if compaction is None:
            return self._epochs(kind, -1, pending)
        upto, attempt = compaction
        old = read_or_none(self.spark, f"{self.root}/{COMPACTIONS}-{kind}/upto={upto}/attempt={attempt}")
        new = self._epochs(kind, upto, pending)
        return old if new is None else new if old is None else old.unionByName(new)

    def _epochs(self, kind: str, after: int, pending: int | None) -> DataFrame | None:
        visible = self._commits()
        if pending is not None:
            own = self.spark.range(1).select(F.lit(pending).alias("epoch"), F.lit(self.attempt).alias("attempt"))
            visible = own if visible is None else visible.where(F.col("epoch") != pending).unionByName(own)
        rows = read_or_none(self.spark, f"{self.root}/{kind}")
        if visible is None or rows is None:
            return None
        return rows.where(F.col("epoch") > after).join(visible, ["epoch", "attempt"], "left_semi").drop("attempt")

    def latest(self, kind: str) -> DataFrame | None:
        """Rows of ``kind`` from the last committed epoch."""
        rows = self.committed(kind)
        return None if rows is None else rows.where(F.col("epoch") == self.last_epoch()).drop("epoch")

    def file_versions(self) -> DataFrame | None:
        """Per file: the latest committed epoch that touched it, and what it read."""
        files = self.committed(FILES)
        if files is None:
            return None
        latest = Window.partitionBy("file_path").orderBy(F.col("epoch").desc())
        return files.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r")

    def current(self, kind: str) -> DataFrame | None:
        """Rows of ``kind`` from each file's latest committed epoch."""
        rows = self.committed(kind)
        versions = self.file_versions()
        if rows is None or versions is None:
            return None
        return rows.join(versions.select("file_path", "epoch"), ["file_path", "epoch"], "left_semi")
