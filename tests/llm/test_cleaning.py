"""Decontamination and line removal against brute force over made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickwright.llm import line_dedup
from tickwright.llm.decontaminate import MIN_PLAIN, WINDOW, find_contamination

WORDS = ["red", "train", "apples", "leaves", "sells", "with", "some", "more", "than", "river", "small", "house", "green", "walks"]
VALUES = {"<n>": ["12", "7", "350", "41"], "<x>": ["Tom", "Anna", "Berlin", "Paris"], "<u>": ["km", "hours", "kg"]}
DOCS = "doc_id long, text string, source string, lines_removed int"


def made_up_words(rng, n):
    """Pairs of a template word and the word itself; a unit always follows a number."""
    out = [("so", "so")]
    while len(out) < n:
        kind = "<u>" if out[-1][0] == "<n>" and rng.random() < 0.7 else rng.choice(["w"] * 5 + ["<n>", "<x>"])
        word = rng.choice(VALUES.get(kind, WORDS))
        out.append((kind if kind in VALUES else word, word))
    return out


def changed(rng, item):
    """The item with values replaced throughout, or only here and there."""
    new = {word: rng.choice(VALUES[kind]) for kind, word in item if kind in VALUES}
    share = rng.choice([0.0, 0.2, 1.0])
    return [(kind, new[word]) if kind in VALUES and rng.random() < share else (kind, word) for kind, word in item]


def brute_force(doc, item):
    """None, or whether only a re-parameterised form of the item stands in the document."""
    found = []
    for shift in range(-len(item), len(doc)):
        windows = []
        for at in range(len(item) - WINDOW + 1):
            if 0 <= at + shift <= len(doc) - WINDOW:
                a, b = item[at : at + WINDOW], doc[at + shift : at + shift + WINDOW]
                if [k for k, _ in a] == [k for k, _ in b] and sum(k not in VALUES for k, _ in a) >= MIN_PLAIN:
                    windows.append([(x, y) for (k, x), (_, y) in zip(a, b) if k in VALUES])
        other = [w for w in windows if any(x != y for x, y in w)]
        pairs = {pair for w in other for pair in w}
        found += [False] * (len(windows) - len(other)) + [True] * bool(other and len({x for x, _ in pairs}) == len(pairs))
    return min(found) if found else None


def test_contamination_equals_brute_force(spark):
    rng = random.Random(11)
    items = [made_up_words(rng, rng.choice([9, 15, 28])) for _ in range(12)]
    docs = [made_up_words(rng, 9) + changed(rng, rng.choice(items)) + made_up_words(rng, 5)[1:] for _ in range(150)]
    text = lambda words: " ".join(word for _, word in words)
    want = {}
    for i, doc in enumerate(docs):
        hits = {k: hit for k, item in enumerate(items) if (hit := brute_force(doc, item)) is not None}
        if hits:
            want[i] = (sorted(hits), min(hits.values()))
    got = find_contamination(
        spark.createDataFrame([(i, text(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, text(d)) for i, d in enumerate(items)], "item_id long, text string"),
    )
    assert {r.doc_id: (r.item_ids, r.replaced) for r in got.collect()} == want
    assert {replaced for _, replaced in want.values()} == {True, False} and len(want) < len(docs)


def test_short_items_and_odd_texts(spark):
    items = [(1, "which small river leaves the house"), (2, "Why not?"), (3, ""), (4, None)]
    rows = [
        (1, "he asks which small river leaves the house today"), (2, "why NOT"), (3, "and why not go"), (4, None), (5, ""),
        (6, "word " * 60_000 + "which small river leaves the house"), (2, "why NOT"),
    ]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, pos int, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.item_ids for r in find_contamination(docs, benchmark).collect()}
    assert got == {1: [1], 2: [2], 6: [1]}
    assert find_contamination(docs.limit(0), benchmark).count() == find_contamination(docs, benchmark.limit(0)).count() == 0


def test_lines_at_the_site_threshold(spark):
    rng = random.Random(5)
    spread = {f"footer number {chr(97 + k)}": k for k in range(1, 9)}  # line: sites
    rows = []
    for site in range(12):
        for page in range(2):
            shared = [line for line, sites in spread.items() if site < sites]
            own = [f"own text {rng.random()} of {site} {page}" for _ in range(12)]
            rows.append((len(rows), "\n".join([*own, *shared, "}", "", "42"]), f"s{site}", 9))
    docs = spark.createDataFrame(rows, DOCS)
    for least in (3, 5):
        want = {i: "\n".join(line for line in text.split("\n") if spread.get(line, 0) < least) for i, text, _, _ in rows}
        assert {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs, min_sites=least).collect()} == want
    assert line_dedup.sites_needed(docs, 0.5) == 6 and line_dedup.sites_needed(docs.limit(0), 0.5) == line_dedup.MIN_SITES


def test_code_and_odd_rows_keep_their_lines(spark):
    code = [(i, f"int main{i}() {{\n  return {i};\n}}", f"s{i}", 0) for i in range(5)]
    rows = [*code, (9, None, None, None), (9, None, None, None), (10, "x" * 300_000 + "\n\n", "s1", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("_drop", F.lit("mine"))
    got = line_dedup.remove_boilerplate(docs).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((i, text or "") for i, text, _, _ in rows)
    assert {r._drop for r in got} == {"mine"} and {r.lines_removed for r in got} == {0}
    assert line_dedup.remove_boilerplate(docs.limit(0)).count() == 0
