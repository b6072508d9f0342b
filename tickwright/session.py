"""Session-level helpers: the shared work folder and the tables written there."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session with
    no such setting (a test or a laptop run) gets a fresh private folder, which is
    then recorded in the session so later calls share it.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="tickwright-")
    spark.conf.set(CHECKPOINT_DIR_CONF, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared work folder."""
    base = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/rdd-checkpoints")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a table below the work folder and read it back.

    Later stages then read the rows instead of computing them again, also after a
    lost executor, and the planner knows the table's size in bytes.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns_once(df: DataFrame, columns: dict) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark pushes a filter below the projection that defines the columns it
    tests, copying their defining expressions into the filter; for expensive
    parsing expressions this doubles the work and can exceed the size limit of
    generated code. Producing the columns through a one-element generator keeps
    such filters above it.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
