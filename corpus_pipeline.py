"""The corpus pipeline: from raw documents to clean, tokenizer-safe training text.

Each stage takes (spark, docs, data folder) and returns a DataFrame; its result is written
as Parquet and read again as the next stage's documents. A null text passes as an empty one,
repeated rows count as one document each time, and an empty table gives an empty result.
Columns that documents have beyond the usual five are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.llm import bpe, decontaminate, line_dedup, ngram_join, toxicity
from tickwright.llm.common import load, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labels table, rejects."""
    scores = toxicity.score_documents(docs, toxicity.train(docs, load(spark, data_dir, "labels")))
    rejected = scores.where(scores["score"] >= toxicity.THRESHOLD).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that stand on many sites; documents of nothing else are dropped."""
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.where("lines_removed = 0 or trim(text) <> ''").selectExpr("doc_id", "text", "lang", "source", "if(lines_removed = 0, n_chars, length(text)) n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with 80 % or more of their five-word shingles in common."""
    copies = ngram_join.join_similar(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark table."""
    found = decontaminate.find_contamination(docs, load(spark, data_dir, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; returns doc_id, its token ids and their text."""
    return bpe.tokenize_documents(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline-stage")
    return docs
