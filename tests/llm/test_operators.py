"""The training-data operators against brute force, exact round trips and small made-up rows."""

from __future__ import annotations

import itertools
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickwright.llm import bpe, decontaminate, embedding_dedup, license_scan, line_dedup, ngram_join, tool_chat, toxicity, url_filter, warc
from tickwright.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_ngram_join_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two", "One\ttwo", "é" * 50_000]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 12, 40, 150, 600]))]
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts, 5)), "doc_id long, text string")
    for words, percent in ((3, 90), (5, 80), (2, 50), (1, 25)):
        sets = {}
        for doc_id, text in enumerate(texts, 5):
            w = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
            sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, min(len(w), 1)))}
        links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = components(sets, links)
        got = ngram_join.join_similar(docs, words, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert ngram_join.join_similar(docs.limit(0)).count() == 0


def test_links_settled_by_a_leading_set():
    rng = np.random.default_rng(4)
    for percent in (25, 50, 80, 90, 100):
        for _ in range(40):
            base = np.arange(60, dtype=np.uint64)
            sets = [np.sort(rng.choice(base, rng.integers(max(1, 60 * percent // 130), 61), replace=False)) for _ in range(30)]
            links = [(a, b) for a, b in itertools.combinations(range(30), 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
            left, right = ngram_join.connecting_links(sets, percent)
            assert components(range(30), zip(left.tolist(), right.tolist(), strict=True)) == components(range(30), links)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    for _ in range(60):
        centre = rng.standard_normal(8)
        rows += [(centre + rng.standard_normal(8) * rng.choice([0, 0.1, 0.3])).tolist() for _ in range(rng.integers(1, 9))]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    good = {i: np.array(r) / np.linalg.norm(r) for i, r in enumerate(rows) if i > 6}
    links = [(a, b) for a, b in itertools.combinations(good, 2) if good[a] @ good[b] >= 0.95]
    want = components(range(len(rows)), links)
    got = {r.vec_id: r for r in embedding_dedup.find_duplicates(vectors).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in pair for pair in links) for i in want}
    assert all(r.kept == (i == want[i]) for i, r in got.items())


def test_embedding_pairs_in_a_dense_topic(spark):
    # All vectors have a cosine of about 0.9 with each other; 1,000 pairs have about 0.96.
    rng, n = np.random.default_rng(7), 12_000
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    rest = unit(rng.standard_normal((n, 128)))
    rest[1000:2000] = unit(0.6 * rest[:1000] + 0.8 * rest[1000:2000])
    vectors = unit(np.sqrt(0.9) * unit(rng.standard_normal(128)) + np.sqrt(0.1) * rest)
    links = [(a, b) for a in range(n) for b in (a + 1 + np.flatnonzero(vectors[a + 1 :] @ vectors[a] >= 0.95)).tolist()]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": list(vectors)}))
    assert len(links) > 500
    assert {r.vec_id: r.component_id for r in embedding_dedup.find_duplicates(table).collect()} == components(range(n), links)


def test_bpe_equals_the_tokenizer_library():
    encoder = bpe.WordTableEncoder(bpe.read_vocabulary())
    rng = random.Random(1)
    signs = " \n\t'’sdmtrevlaZé9٣½!?.日　 \x1c😀"
    texts = ["", "<|endoftext|>", "a<|endoftext|>b <|endoftext|>", "it's 's ''s 'st", "x" * 100_000]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(30))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert encoder.decode(ids) == encoder.tokenizer.decode(want, skip_special_tokens=False)


def test_bpe_round_trip_of_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "two words"), (3, "two words")], "doc_id long, text string")
    got = sorted(bpe.round_trip_texts(docs, bpe.read_vocabulary()).collect())
    assert got == [(1, 0, ""), (2, 0, ""), (3, 2, "two words"), (3, 2, "two words")]
    assert bpe.encode_documents(docs.limit(0), bpe.read_vocabulary()).count() == 0


def test_warc_round_trip(spark):
    html = [None, "", "a\r\n\r\nWARC/1.1\r\n0\r\n", "é" * 40_000, "é" * 40_000, "é" * 40_000, "single"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = new_run_dir(spark, "warc-test")
    warc.write_archives(pages, path, segment_bytes=1000)
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(html) and not [r for r in got.values() if r.problem]
    for i, text in enumerate(html):
        payload, r = (text or "").encode(), got[f"<urn:page:{i}>"]
        last = max(k for k, other in enumerate(html) if (other or "") == (text or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert r.refers_to == (None if i == last else f"<urn:page:{last}>")
        assert r.record_type == "revisit" or bytes(r.payload) == payload


def test_url_rules_and_model(spark):
    # Addresses made up for the test.
    urls = [None, "no scheme", "http://", "HTTP://A.Example.ORG/es/1?q", "http://example.org/en/12", "http://x.org/a", "http://notorg/", "http://b.com/de/x#y", "http://b.com/fr/", "http://z.net/?a://b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert [got[i].rule for i in range(10)] == [None, None, None, "example.org/es/", "example.org/en/1", "org/", None, "com/de/", "com/fr/", None]
    assert [(got[i].host, got[i].path) for i in (0, 1, 3, 9)] == [("", ""), ("", ""), ("a.example.org", "/es/1"), ("z.net", "/")]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    train = spark.createDataFrame([(f"news{i}/story", True) for i in range(50)] + [(f"casino{i}/win", False) for i in range(50)], "text string, accepted boolean")
    new = spark.createDataFrame([(1, "news99/storm"), (2, "casino77/wins")], "id long, text string")
    scores = {r.id: r.score for r in url_filter.score_urls(new, url_filter.train_ratio_model(train), "id").collect()}
    assert scores[1] > 0 > scores[2]


def test_boilerplate_lines(spark):
    rows = [(i, f"own line {i}\n  Accept cookies \nmore {i}", "en", f"s{i}", 0) for i in range(4)]
    rows += [(10 + i, "a copied page\nwith two lines", "en", f"s{i}", 0) for i in range(5)]
    rows += [(20, None, None, None, None), (21, "", "en", "s1", 0)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[2] == ("own line 2\nmore 2", 1)
    assert got[12] == ("a copied page\nwith two lines", 0)
    assert got[20] == (None, 0) and got[21] == ("", 0)


def test_boilerplate_at_the_end_and_in_blocks(spark):
    copy = "\n".join(f"line {k} of an article" for k in range(9))
    rows = [(i, f"own line {i}\nLast footer", "en", f"s{i}", 0) for i in range(4)]
    rows += [(10 + i, f"own text {i}\nHome\nAbout us\nContact", "en", f"s{i}", 0) for i in range(4)]
    rows += [(20 + i, f"{copy}\nprinted by site {i}\nLast footer", "en", f"s{i}", 0) for i in range(4)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[2] == ("own line 2", 1)
    assert got[12] == ("own text 2", 3)
    assert got[22] == (f"{copy}\nprinted by site 2", 1)


def test_decontamination_finds_changed_figures(spark):
    # Questions made up for the test.
    question = "On monday morning Tom buys 12 red apples for 3 dollars and then Tom sells 12 of them"
    changed = question.replace("12", "40").replace("Tom", "Anna").replace(" 3 ", " 9 ")
    broken = question.replace("buys 12", "buys 40").replace("sells 12", "sells 41")
    rows = [(1, f"Before it. {question} and after"), (2, changed), (3, broken), (4, "nothing of the kind stands in this clean text at all"), (5, None), (6, "")]
    got = decontaminate.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, question), (8, None), (7, question)], "item_id long, text string"))
    # The broken form still holds windows of the question word for word.
    assert {r.doc_id: (r.item_ids, r.replaced) for r in got.collect()} == {1: ([7], False), 2: ([7], True), 3: ([7], False)}


def test_tool_calls(spark):
    # Chat turns made up for the test.
    calls = [
        (1, 1, "b", "add", '{"y": 2, "x": 1}', ["a"]), (1, 0, "a", "add", '{"x":1}', []), (1, 2, "c", "add", "{", []), (1, 3, "d", "add", '{"y":1}', []),
        (1, 4, "e", "add", '{"x":"1"}', []), (1, 5, "f", "none", "{}", []), (1, 6, "g", "add", '{"x":1,"z":1}', []), (1, 7, "h", "add", '{"x":1}', ["i"]),
        (1, 8, "i", "add", '{"x":1}', ["h"]), (1, 9, "j", "add", '{"x":1}', None), (None, 0, "a", "add", "{}", []),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "1"), (1, "b", "3"), (2, "j", "no")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", False)], "tool string, parameter string, type string, required boolean")
    got = {r.call_id: r for r in tool_chat.link_tool_calls(calls, results, schemas).collect()}
    assert {k: r.status for k, r in got.items()} == {
        "a": "ok", "b": "ok", "c": "invalid_json", "d": "missing_argument", "e": "wrong_type", "f": "unknown_tool", "g": "unknown_argument", "h": "unordered", "i": "unordered", "j": "no_result",
    }
    assert (got["a"].step, got["b"].step) == (0, 1)
    assert got["b"].message == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"3"}'


def test_canonical_json(spark):
    same = ["100", "1e2", "100.0", "1E+2", "1000e-1"]
    other = {
        "-0.0": "0", "0.10": "0.1", "-12.50": "-12.5", "1e-3": "0.001", "12345678901234567890": "12345678901234567890", "1.5e20": "150000000000000000000",
        '{"b": [1.0, -2], "a": "1.0 \\\\ \\" 1e2"}': '{"a":"1.0 \\\\ \\" 1e2","b":[1,-2]}', "[]": "[]", "true": "true", "null": "null", f'"{"x1.0" * 50_000}"': f'"{"x1.0" * 50_000}"',
    }
    want = {text: "100" for text in same} | other
    rows = spark.createDataFrame([(text,) for text in want], "text string").select("text", tool_chat.canonical_json(F.try_parse_json("text")).alias("json"))
    assert dict(rows.collect()) == want


def test_whole_numbers_are_integers_and_results_repeat(spark):
    # Calls made up for the test.
    given = {"a": "1.0", "b": "1e2", "c": "12345678901234567890", "d": "1.5", "e": '"1"', "f": "null"}
    calls = spark.createDataFrame([(1, 0, k, "add", f'{{"x":{v}}}', []) for k, v in given.items()], "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, k, r) for k in given for r in ("2", "1", "1")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True)], "tool string, parameter string, type string, required boolean")
    got = {r.call_id: (r.status, r.message) for r in tool_chat.link_tool_calls(calls, results, schemas).collect()}
    assert {k: s for k, (s, _) in got.items()} == {"a": "ok", "b": "ok", "c": "ok", "d": "wrong_type", "e": "wrong_type", "f": "wrong_type"}
    assert got["b"][1] == '{"arguments":{"x":100},"id":"b","name":"add","result":"1"}'
    assert tool_chat.link_tool_calls(calls.limit(0), results, schemas).count() == 0


def test_toxicity_points_at_the_sentence(spark):
    # Sentences made up for the test; "grob" stands for an offensive word.
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice(["sun", "rain", "tree", "road", "milk", "song"]) for _ in range(6))
    texts = [". ".join([plain(), plain() + " grob" * (i % 4 == 0), plain()]) for i in range(400)]
    labelled = spark.createDataFrame([(t, int(i % 4 == 0)) for i, t in enumerate(texts)] + [(None, 0)], "text string, toxic int")
    model = toxicity.fit(labelled)
    docs = spark.createDataFrame([(1, "milk and sun. you grob thing. tree"), (2, "milk and sun"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, model, offending=True).collect()}
    assert got[1].score > 0.9 and got[1].offending == ["you grob thing"]
    assert all(got[i].score < toxicity.THRESHOLD and got[i].offending == [] for i in (2, 3, 4))
    assert toxicity.fit(labelled.limit(0)).score("x") == 0.0
    assert toxicity.fit(labelled.where("toxic = 1")).score("x") == 1.0


def test_license_scan(spark):
    rows = [(1, "code\nReleased under the MIT License.\nmore"), (2, "x " * 3000 + license_scan.TEMPLATES["GPL-notice"]), (3, "released a license"), (4, None), (5, ""), (6, "all rights RESERVED.")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "license").collect()
    assert sorted(map(tuple, got)) == [(1, "MIT"), (2, "GPL-notice"), (6, "all-rights-reserved")]
    assert license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").where(F.lit(False))).count() == 0


def test_license_notices_in_comments():
    index = license_scan.template_index(license_scan.TEMPLATES)
    for name, text in license_scan.TEMPLATES.items():
        for sign in ("# ", "// ", " * "):
            words = text.rstrip(".").split()
            comment = "".join(f"{sign}{' '.join(words[i : i + 7])}\n" for i in range(0, len(words), 7))
            data = np.frombuffer(f"code = 1\n{comment}more()".encode(), np.uint8)
            assert name in {hit[1] for hit in license_scan.scan_slice(data, np.array([0, len(data)]), index)}


def test_whole_licenses_and_identifiers():
    index = license_scan.template_index(license_scan.TEMPLATES)

    def found(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return {hit[1] for hit in license_scan.scan_slice(data, np.array([0, len(data)]), index)}

    assert found("# SPDX-License-Identifier: Apache-2.0\nimport os") == {"SPDX-Apache-2.0"}
    assert found("/* SPDX-License-Identifier: GPL-2.0-or-later */") == {"SPDX-GPL-2.0-or-later"}
    assert found("This file is licensed under the MIT license.") == {"MIT-file"}
    # Debian and its relatives keep whole license texts in this folder.
    folder = Path("/usr/share/common-licenses")
    texts = {"Apache-2.0": "Apache-2.0-text", "GPL-2": "GPL-2.0-text", "GPL-3": "GPL-3.0-text", "LGPL-2.1": "LGPL-2.1-text", "LGPL-3": "LGPL-3.0-text", "MPL-2.0": "MPL-2.0-text", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0-text"}
    for file, name in texts.items():
        if (folder / file).exists():
            assert {n for n in found((folder / file).read_text()) if n in texts.values()} == {name}
