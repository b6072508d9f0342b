"""The search equals brute force over all pairs, ties and odd vectors included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwright.llm import topk_search
from tickwright.llm.topk_search import search

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(rows, k):
    whole = {i: np.floor(1024 * np.asarray(v, np.float32).astype(float)).astype(int).tolist() for i, v in rows}
    out = []
    for q in whole:
        if q % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [0.1, 3000.0])
def test_results_equal_brute_force(spark, scale):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16)) * scale
    vectors = [(centres[i % 6] + rng.standard_normal(16) * scale / 4).tolist() for i in range(900)]
    vectors[300:600] = [vectors[0]] * 300  # many equal vectors, so many ties
    rows = list(enumerate(vectors)) + [(2000 + i, [1.0, -float(i)]) for i in range(8)]
    odd = [(5000, None), (5005, []), (5010, [float("nan")] * 16), (5015, [None] * 16), (None, vectors[1]), (5020, [1e30] * 16)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd + rows[:20]], SCHEMA)
    got = search(table.repartition(3), F.col("vec_id") % 5 == 0, k=7)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 7)


def test_many_units_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "UNIT_BLOCKS", 1)
    monkeypatch.setattr(topk_search, "UNIT_QUERIES", 30)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(4).standard_normal((1500, 8)))]
    got = search(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_few_or_no_vectors(spark):
    assert search(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    one = spark.createDataFrame([(0, [1.0], 0)], SCHEMA)
    assert search(one, F.col("vec_id") == 0).count() == 0
    two = search(spark.createDataFrame([(0, [1.0], 0), (1, [-2.0], 0)], SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in two] == [(0, 1, 1, -2 * 1024 * 1024)]
    assert search(one.unionByName(one), F.col("vec_id") == 9).count() == 0
