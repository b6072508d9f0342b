"""Every stage of the corpus pipeline acts on planted documents and leaves the others alone."""

from __future__ import annotations

import random

import corpus_pipeline
from tickwright.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "a farmer sells 12 baskets of apples for 3 dollars and then buys 12 more baskets for the market"


def write_tables(spark, docs, labels):
    folder = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame(docs, DOCS).selectExpr("*", "'x' AS component_id", "1.0D AS score").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_planted_documents(spark):
    # Documents made up for the test; "grob" stands for an offensive word.
    rng = random.Random(4)
    plain = lambda n=40: " ".join(rng.choice(["sun", "rain", "tree", "road", "milk", "song", "blue", "door", "hill", "lamp"]) for _ in range(n))
    texts = {i: plain() + ". grob you grob thing" * (i % 4 == 0) for i in range(200)}
    texts |= {300 + i: f"{plain()}\nread more on our pages" for i in range(8)}
    original = plain(120)
    texts |= {401: original, 402: original, 403: original + " end", 500: f"{plain()} {QUESTION}", 600: "", 601: None}
    folder = write_tables(spark, [(i, t, "en", f"site{i % 8}", len(t or "")) for i, t in texts.items()], [(i, 1, int(i % 4 == 0)) for i in range(200)])

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage-test")
        assert docs.columns == corpus_pipeline.COLUMNS
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    toxicity, lines, copies, benchmark = kept.values()
    assert set(texts) - set(toxicity) == set(range(0, 200, 4))
    assert set(lines) == set(toxicity) and all("read more" not in lines[300 + i] for i in range(8)) and lines[401] == original
    assert set(lines) - set(copies) == {402, 403}
    assert set(copies) - set(benchmark) == {500}

    result = {r.doc_id: (r.text, len(r.ids)) for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i: text for i, (text, _) in result.items()} == {i: text or "" for i, text in benchmark.items()}
    assert result[600] == ("", 0) and result[1][1] > 10


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [], [])).count() == 0
