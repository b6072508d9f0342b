"""Benchmark decontamination by template matching.

Numbers, units and names are replaced by typed placeholders, so that a question whose
figures or names were changed still has the template of the original. Windows of
template words are hash-joined between benchmark and documents. A window with the same
values is a copy by itself. Where values differ, they are aligned: a re-parameterised
question replaces each value by one other value throughout, so windows with an inconsistent
replacement are not reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.common import broadcast_counted, load, stored

WINDOW = 8
# At least this many words of a window must be plain words, not placeholders.
MIN_PLAIN = 5

# Units of measure and currency, as written after a number.
UNITS = "mm|cm|m|km|g|kg|mg|lb|oz|ml|l|s|ms|min|h|hours?|days?|weeks?|months?|years?|miles?|meters?|metres?|feet|ft|inches|dollars?|euros?|cents?|percent|%|usd|eur"
# What may follow the first digit of a number.
NUMBER_REST = "[0-9]*(?:[.,:/][0-9]+)*"


PUNCTUATION = r"[.,;:!?\"'()]"


def words(text: Column) -> Column:
    """The words of a text with their punctuation, split at white space; punctuation alone is no word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: ~w.rlike(f"^{PUNCTUATION}*$"))


def template_words(text: Column) -> Column:
    """One template word per word of ``words``: lower-case without the punctuation behind it.

    A number becomes ``<n>``, a unit after a number ``<u>``, and a capitalised word that
    does not start a sentence ``<x>``. Every replacement keeps the number of words. The
    patterns test what stands before a word last, as most positions fail without that.
    """
    text = F.coalesce(text, F.lit(""))
    marked = F.regexp_replace(text, r"\p{Lu}\p{Ll}(?<=[^\s.!?:][ ]{1,3}..)\S*", "<x>")
    marked = F.when(
        text.rlike("[0-9]"),
        F.regexp_replace(
            F.regexp_replace(marked, rf"[$€£(\"']?[0-9](?<=(?<!\S)[$€£(\"']?[0-9]){NUMBER_REST}%?{PUNCTUATION}*(?!\S)", "<n>"),
            rf"(?i)(<n>\s)(?:{UNITS}){PUNCTUATION}*(?!\S)", "$1<u>",
        ),
    ).otherwise(marked)
    ended = F.concat(F.lower(marked), F.lit(" "))
    return F.filter(F.split(ended, rf"{PUNCTUATION}*\s+"), lambda w: w != "")


SLOTS = ["<n>", "<u>", "<x>"]


def _bare(word: Column) -> Column:
    """A word without the punctuation around it."""
    return F.regexp_replace(word, r"^[\"'(]+|[.,;:!?\"')]+$", "")


def _windows(table: DataFrame, key: str, size: int) -> DataFrame:
    """(key, size, position, window hash) of every run of ``size`` template words.

    Each word is hashed once. Short texts have no positions to explode; a filter on their
    size would be pushed down to the scan and compute the templates twice.
    """
    starts = F.when(F.size("t") >= size, F.sequence(F.lit(0), F.size("t") - size))
    return (
        table.select(key, F.transform("t", lambda w: F.xxhash64(w)).alias("t"))
        .select(key, "t", F.explode(starts).alias("pos"))
        .select(key, F.lit(size).alias("size"), "pos", F.xxhash64(*[F.get("t", F.col("pos") + k) for k in range(size)]).alias("h"))
    )


def _all_windows(table: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    found = _windows(table, key, sizes[0])
    for size in sizes[1:]:
        found = found.unionByName(_windows(table, key, size))
    return found


def _tiny_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that consist of an item too short to be told from ordinary text within others."""
    whole = F.lower(F.array_join(F.transform("w", _bare), " ")).alias("whole")
    tiny = items.where(F.size(F.filter("t", lambda w: ~w.isin(SLOTS))) < MIN_PLAIN).where(F.size("w") < WINDOW)
    short = docs.select("doc_id", words(F.col("text")).alias("w")).where(F.size("w").between(1, WINDOW - 1))
    return short.select("doc_id", whole).join(tiny.select("item_id", whole), "whole").select("doc_id", "item_id", F.lit(1).alias("windows"), F.lit(False).alias("changed"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item's words or a re-parameterised form of them.

    Returns one row per contaminated document: doc_id, item_ids, windows (the most matching
    windows with one item) and replaced (whether only a re-parameterised form was found).
    An item of fewer than WINDOW words is one window; with fewer than MIN_PLAIN plain words,
    it only matches a document that says nothing else. Texts of any length are read whole;
    null and empty ones never match, and documents without a match are not returned. Repeated
    rows of either table do not change the result; an empty table gives no rows.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    items = stored(items.select("item_id", words(F.col("text")).alias("w"), template_words(F.col("text")).alias("t")), "benchmark-items")
    lengths = items.select(F.size("t").alias("n")).where(F.col("n") < WINDOW).distinct().collect()
    sizes = [WINDOW, *sorted(r.n for r in lengths if r.n >= MIN_PLAIN)]
    item_windows = _all_windows(items, "item_id", sizes).join(items, "item_id").where((F.col("size") == WINDOW) | (F.col("size") == F.size("t")))
    cut = lambda column: F.slice(column, F.col("pos") + 1, F.col("size"))
    item_windows = (
        item_windows.select("item_id", F.col("pos").alias("item_pos"), "size", "h", cut("t").alias("template"), cut("w").alias("item_words"))
        .where(F.size(F.filter("template", lambda w: ~w.isin(SLOTS))) >= MIN_PLAIN)
        .distinct()
    )
    item_windows = stored(item_windows, "benchmark-windows")
    wanted = broadcast_counted(item_windows.select("h", "size", "item_id", "item_pos"))
    hits = _all_windows(docs.select("doc_id", template_words(F.col("text")).alias("t")), "doc_id", sizes).join(wanted, ["h", "size"])
    hits = stored(hits.distinct(), "template-hits")
    # The matched stretch of each document is read again only where windows matched.
    per_doc = hits.groupBy("doc_id").agg(F.collect_set(F.struct("pos", "size")).alias("at"))
    matched = docs.select("doc_id", "text").join(broadcast_counted(per_doc.select("doc_id")), "doc_id", "left_semi")
    found = matched.join(per_doc, "doc_id").select("doc_id", "at", words(F.col("text")).alias("w"))
    stretch = lambda at: F.struct(at["pos"].alias("pos"), at["size"].alias("size"), F.slice("w", at["pos"] + 1, at["size"]).alias("doc_words"))
    spans = found.select("doc_id", F.inline(F.transform("at", stretch))).distinct()
    aligned = hits.join(spans, ["doc_id", "pos", "size"]).join(item_windows, ["h", "size", "item_id", "item_pos"])
    slots = F.filter(F.arrays_zip("template", "item_words", "doc_words"), lambda s: s["template"].isin(SLOTS))
    values = F.transform(slots, lambda s: F.struct(_bare(s["item_words"]).alias("old"), _bare(s["doc_words"]).alias("new")))
    alignment = ["doc_id", "item_id", "shift"]
    matches = aligned.select("doc_id", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift"), "item_pos", values.alias("slots"))
    matches = stored(matches.withColumn("changed", F.exists("slots", lambda s: s["old"] != s["new"])), "aligned-windows")
    replaced = matches.where("changed").select(*alignment, F.inline("slots")).groupBy(*alignment, "old").agg(F.count_distinct("new").alias("news"))
    consistent = replaced.groupBy(alignment).agg((F.max("news") == 1).alias("consistent"))
    judged = matches.join(consistent, alignment, "left").where(~F.col("changed") | F.col("consistent"))
    counts = judged.groupBy(alignment).agg(F.count_distinct("item_pos").cast("int").alias("windows"), F.min("changed").alias("changed"))
    return counts.drop("shift").unionByName(_tiny_items(docs, items)).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("windows").alias("windows"), F.min("changed").alias("replaced")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold passages of the benchmark table."""
    return find_contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
