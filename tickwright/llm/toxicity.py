"""Toxicity scoring by multiple-instance learning.

Only whole documents are labelled, but it is single sentences that offend. Each sentence
gets a logistic score from its words, and a document's score is the noisy-or of its
sentences: one offending sentence is enough. Weights are trained from document labels
through that noisy-or, so the model can afterwards point at the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.common import load, stored

# The model is fitted on at most this many labelled documents, taken in order of a hash
# of their id. Scoring always covers every document.
MAX_TRAINING_DOCUMENTS = 6000
MAX_WORDS = 5000
MIN_DOCUMENTS = 4
THRESHOLD = 0.3
STEPS = 400
SENTENCE = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def sentence_words(text: str | None) -> list[set[str]]:
    """The distinct lower-case words of each sentence."""
    return [set(WORD.findall(s)) for s in SENTENCE.split((text or "").lower())]


class SentenceModel:
    """Word weights, a bias per sentence and the chance that a document offends without known words."""

    def __init__(self, weights: dict[str, float], bias: float, leak: float):
        self.weights, self.bias, self.leak = weights, bias, leak

    def sentences(self, text: str | None) -> list[float]:
        """The score of each sentence; 0 for a sentence without known words."""
        known = self.weights.keys()
        return [float(1 / (1 + np.exp(-self.bias - sum(self.weights[w] for w in hit)))) if (hit := known & s) else 0.0 for s in sentence_words(text)]

    def score(self, text: str | None) -> float:
        """Noisy-or over the sentences."""
        clean = 1.0 - self.leak
        for p in self.sentences(text):
            clean *= 1.0 - p
        return min(1.0, max(0.0, 1.0 - clean))


def count_words(labelled: DataFrame) -> DataFrame:
    """(word, seen, toxic): in how many documents, and toxic ones, each word stands."""

    def apply(batches):
        for pdf in batches:
            seen, toxic = Counter(), Counter()
            for text, label in zip(pdf["text"], pdf["toxic"], strict=True):
                words = set(WORD.findall((text or "").lower()))
                seen.update(words)
                if label:
                    toxic.update(words)
            yield pd.DataFrame({"word": list(seen), "seen": list(seen.values()), "toxic": [toxic[w] for w in seen]})

    counts = labelled.mapInPandas(apply, "word string, seen long, toxic long")
    return counts.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))


def known_sentences(labelled: DataFrame, words: list[str]) -> DataFrame:
    """(toxic, sizes, hits) per document: the known words of each sentence that has some, as numbers."""

    def apply(batches):
        column = {w: i for i, w in enumerate(words)}
        for pdf in batches:
            found = [[sorted(column[w] for w in hit) for s in sentence_words(t) if (hit := column.keys() & s)] for t in pdf["text"]]
            yield pd.DataFrame({"toxic": pdf["toxic"], "sizes": [list(map(len, d)) for d in found], "hits": [list(chain.from_iterable(d)) for d in found]})

    return labelled.mapInPandas(apply, "toxic int, sizes array<int>, hits array<int>")


def fit(labelled: DataFrame) -> SentenceModel:
    """Fit the model on labelled documents (text, toxic 0 or 1); equal texts count once.

    Known words are those that stand in clearly more toxic documents than chance allows.
    Texts are read by Spark tasks; only the numbers of the known words in each sentence come
    to the driver. Without documents of both labels every score is the share of toxic ones.
    """
    labelled = labelled.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = stored(labelled, "labelled-documents")
    base = float(labelled.agg(F.avg("toxic")).first()[0] or 0)
    if base in (0.0, 1.0):
        return SentenceModel({}, 0.0, base)
    surplus = (F.col("toxic") - F.col("seen") * base) / F.sqrt(F.col("seen") * (base * (1 - base)))
    frequent = count_words(labelled).where((F.col("toxic") > 0) & (F.col("seen") >= MIN_DOCUMENTS)).withColumn("surplus", surplus)
    words = [r.word for r in frequent.where("surplus >= 4").orderBy(F.desc("surplus"), "word").limit(MAX_WORDS).collect()]
    rows = sorted(known_sentences(labelled, words).collect())
    y = np.array([r.toxic for r in rows], dtype=float)
    sizes = np.array([n for r in rows for n in r.sizes], dtype=np.int64)
    entry_word = np.array([w for r in rows for w in r.hits], dtype=np.int64)
    entry_row = np.repeat(np.arange(len(sizes)), sizes)
    row_doc = np.repeat(np.arange(len(rows)), [len(r.sizes) for r in rows])
    theta = np.concatenate((np.ones(len(words)), [-2.0, np.log(base / 4)]))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        weight, bias, leak = theta[:-2], theta[-2], 1 / (1 + np.exp(-theta[-1]))
        p = 1 / (1 + np.exp(-bias - np.bincount(entry_row, weight[entry_word], len(row_doc))))
        p = np.clip(p, 1e-9, 1 - 1e-9)
        clean = np.exp(np.bincount(row_doc, np.log1p(-p), len(y)) + np.log1p(-leak))
        clean = np.clip(clean, 1e-9, 1 - 1e-9)
        # Derivative of the log-loss by log(clean), then by each sentence's input.
        by_log = -(y * clean / (1 - clean)) + (1 - y)
        by_row = by_log[row_doc] * p
        gradient = np.concatenate((np.bincount(entry_word, by_row[entry_row], len(words)) + 0.05 * weight, [by_row.sum(), by_log.sum() * leak])) / len(y)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return SentenceModel(dict(zip(words, theta[:-2].tolist(), strict=True)), float(theta[-2]), float(1 / (1 + np.exp(-theta[-1]))))


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept for evaluation: a quarter of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit on the labelled documents that are not held out, at most MAX_TRAINING_DOCUMENTS."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_TRAINING_DOCUMENTS)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score_documents(docs: DataFrame, model: SentenceModel, offending: bool = False) -> DataFrame:
    """Score every row: doc_id and score, and with ``offending`` the sentences that score THRESHOLD or more.

    Null and empty texts get the score of a document without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches):
        for pdf in batches:
            out = pd.DataFrame({"doc_id": pdf["doc_id"], "score": [shared.value.score(t) for t in pdf["text"]]})
            if offending:
                out["offending"] = [[s.strip() for s, p in zip(SENTENCE.split(t or ""), shared.value.sentences(t), strict=True) if p >= THRESHOLD] for t in pdf["text"]]
            yield out

    return docs.select("doc_id", "text").mapInPandas(apply, "doc_id long, score double" + ", offending array<string>" * offending)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, with a model trained on the labels table."""
    docs = load(spark, data_dir, "documents")
    scored = score_documents(docs, train(docs, load(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
