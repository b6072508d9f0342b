"""The manifest and its proofs equal a plain-Python tree over small tables."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from tickwright.llm.merkle import audit_documents
from tickwright.session import new_run_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(leaves):
    """The root and each leaf's path, by joining runs of 16 until one node is left."""
    nodes, paths, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, node in enumerate(at):
            start = node // 16 * 16
            paths[i].append((nodes[start:node], nodes[node + 1 : start + 16]))
            at[i] = node // 16
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return (nodes or [None])[0], paths


def expected(docs):
    groups = {}
    for doc in sorted(docs, key=lambda d: d[0]):
        groups.setdefault(doc[3], []).append(doc)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*d) for d in groups[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    for s, higher in zip(names, above):
        for doc, path in zip(groups[s], trees[s][1]):
            text = doc[1]
            if text is not None and zlib.crc32(str(doc[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node, siblings = leaf(doc[0], text, *doc[2:]), []
            for before, after in path + higher:
                node = h(*before, node, *after)
                siblings += before + after
            yield doc[0], leaf(*doc), trees[s][0], root, h(*siblings), node, node == root


# Sources of one leaf, of whole and broken runs, and of more than one block; texts made up for the test.
SIZES = {None: 3, "": 1, "a": 16, "b": 17, "é": 300, "hot": 4100}


@pytest.mark.parametrize("sizes", [SIZES, {"one": 1}, {"one": 33}, {f"s{i:03}": 1 for i in range(270)}, {}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    sources = [s for s, n in sizes.items() for _ in range(n)]
    docs = [((i * 7919) % 100003, [None, "", "Üpper CASE", f"text {i}", "É" * 3000][i % 5], "en", s, None if i % 9 == 0 else i) for i, s in enumerate(sources)]
    folder = new_run_dir(spark, "merkle-test")
    spark.createDataFrame(docs, COLUMNS).selectExpr("*", "1 AS rank", "2 AS root").write.parquet(f"{folder}/documents.parquet")
    got = [tuple(r) for r in audit_documents(spark, folder).collect()]
    assert sorted(got) == sorted(expected(docs))


def test_repeated_rows_each_have_a_proof(spark):
    folder = new_run_dir(spark, "merkle-test")
    spark.createDataFrame([(5, "a", "en", "s", 1)] * 20, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    got = audit_documents(spark, folder).collect()
    assert len(got) == 20 and len({r.root for r in got}) == 1 and all(r.verified for r in got)
