"""Removal of boilerplate lines that spread over many sites.

A HyperLogLog sketch per distinct line estimates on how many sites it stands; sketches
are merged by aggregation, so a line repeated on a third of all documents costs one small
sketch per task. Lines whose estimate is near the threshold are counted exactly.

Lines of copied documents also stand on many sites. They are told apart by the rest of
their documents, that is by the lines that stand in fewer documents: copies have no such
rest or all the same one, while a footer or a menu stands beside many different ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.common import broadcast_counted, load, stored

MIN_SITES = 3
# A line also needs this many documents with different rests.
MIN_CONTEXTS = 3
# Where the rest is the smaller part of a document, the document is a changed copy, unless
# what it shares is a block of at most this many lines.
SHORT_BLOCK = 3
# A line with fewer letters in a row than this is punctuation or code, and no boilerplate.
MIN_LETTERS = 3
LOG2_REGISTERS = 12
# Three standard errors of a sketch with 2**12 registers.
ERROR = 3 * 1.04 / 2 ** (LOG2_REGISTERS / 2)


def _spread(lines: DataFrame, column: str, least: int) -> DataFrame:
    """(k1, k2, docs) of the lines with at least ``least`` different values of ``column``."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(LOG2_REGISTERS)))
    found = lines.groupBy("k1", "k2").agg(estimate.alias("n"), F.count("*").alias("docs")).where(F.col("n") >= least * (1 - ERROR))
    found = stored(found, "line-spread")
    near = F.col("n") <= least * (1 + ERROR)
    exact = (
        lines.join(broadcast_counted(found.where(near).select("k1", "k2")), ["k1", "k2"], "left_semi")
        .groupBy("k1", "k2")
        .agg(F.count_distinct(column).alias("n"), F.count("*").alias("docs"))
        .where(F.col("n") >= least)
    )
    return stored(found.where(~near).unionByName(exact).select("k1", "k2", "docs"), "spread-lines")


def _rests(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """One row (k1, k2, rest) per shared line and document that is no copy: a hash of its rest.

    The smallest line hash stands for the rest, so most small changes leave it as it is.
    """
    counted = lines.join(broadcast_counted(shared), ["k1", "k2"], "left").withColumn("docs", F.coalesce("docs", F.lit(0)))
    levels = counted.groupBy("doc_id", "docs").agg(
        F.min("k1").alias("least"), F.count("*").alias("n"), F.collect_list(F.when(F.col("docs") > 0, F.struct("k1", "k2"))).alias("keys")
    )
    rarer = Window.partitionBy("doc_id").orderBy("docs").rangeBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "keys", F.min("least").over(rarer).alias("rest"), F.sum("n").over(rarer).alias("own"), F.sum("n").over(Window.partitionBy("doc_id")).alias("all")
    )
    differs = F.col("all") - F.col("own") <= F.greatest("own", F.lit(SHORT_BLOCK))
    return levels.where(differs).select("rest", F.explode("keys").alias("key")).select("key.k1", "key.k2", "rest")


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES, min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """The keys of lines on at least ``min_sites`` sites, in documents that otherwise differ.

    ``lines`` has doc_id, site, k1 and k2, once for each different line of a document.
    """
    shared = _spread(lines, "site", min_sites)
    return _spread(stored(_rests(lines, shared), "line-rests"), "rest", min_contexts).select("k1", "k2")


def _keyed(docs: DataFrame, lines: Column) -> DataFrame:
    """One row per line that holds a word, with its position in ``lines`` and two hashes."""
    return (
        docs.where("text is not null")
        .select("doc_id", F.col("source").alias("site"), F.posexplode(lines).alias("pos", "line"))
        .where(F.col("line").rlike(rf"\p{{L}}{{{MIN_LETTERS}}}"))
        .select("doc_id", "site", "pos", F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("k2"))
    )


def sites_needed(docs: DataFrame, share: float) -> int:
    """A site threshold that follows the number of sites: a share of them, MIN_SITES at least."""
    sites = docs.agg(F.count_distinct("source")).first()[0]
    return max(MIN_SITES, math.ceil(share * sites))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """Drop lines that stand on many sites from all documents.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the site); other columns are kept.
    Lines are compared after trimming; lines without a word, such as blanks and closing
    brackets, are never removed. Adds ``lines_removed``, in place of a column of that name.
    A null text stays null; a null site counts as no site. Line order is unchanged. Texts of
    any length are read whole, repeated ids are treated as one document, and an empty table
    gives no rows.
    """
    trimmed = F.transform(F.split("text", "\n"), lambda line: F.trim(line))
    lines, once = _keyed(docs, trimmed), _keyed(docs, F.array_distinct(trimmed))
    common = broadcast_counted(boilerplate_lines(once, min_sites, min_contexts))
    drops = lines.join(common, ["k1", "k2"], "left_semi").groupBy("doc_id").agg(F.collect_set("pos").alias("at"))
    # The positions travel under a name that no column of the documents has.
    name = max([*docs.columns, "drops"], key=len) + "_"
    at = F.col(f"`{name}`")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(at, i)), "\n")
    return (
        docs.join(drops.withColumnRenamed("at", name), "doc_id", "left")
        .withColumn("text", F.when(at.isNull(), F.col("text")).otherwise(kept))
        .withColumn("lines_removed", F.when(at.isNull(), 0).otherwise(F.size(at)))
        .drop(name)
    )


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their cross-site boilerplate lines."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs)
