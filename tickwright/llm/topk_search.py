"""Exact search for the vectors with the highest inner product, by block-at-a-time pruning.

Vectors become whole numbers and are put in an order in which near ones stand together.
That order is cut into blocks, the forward indexes, each with the largest and smallest value
of every dimension. For a query, the sum of the larger products with these is a bound that
no vector of the block exceeds. Each query visits blocks by falling bound and stops where
the bound is below the score of its k-th best vector so far. Its first such score comes from
the block in which the query itself stands.

Queries and blocks meet in units of bounded size that are spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.blocks import each_unit
from tickwright.llm.common import load, stored
from tickwright.llm.vectors import usable_vectors

SCALE = 1024
# Vectors with a larger whole number are left out: their scores might not fit a long.
LARGEST = 2**26
BLOCK = 256
# A unit holds about this many blocks and queries.
UNIT_BLOCKS, UNIT_QUERIES = 64, 4096
SIGNS = 62

RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
NONE = -math.inf


def _whole_vectors(table: DataFrame) -> DataFrame:
    """Usable vectors as whole numbers, with the signs of random projections to order them by."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in usable_vectors(batch):
                whole = np.floor(SCALE * vectors)
                fine = (np.abs(whole) <= LARGEST).all(axis=1)
                rows, whole = rows[fine], whole[fine]
                planes = np.random.default_rng(whole.shape[1]).standard_normal((whole.shape[1], SIGNS))
                signs = ((whole @ planes) > 0) @ (1 << np.arange(SIGNS, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(rows)),
                        batch.column("asks").take(pa.array(rows)),
                        pa.array(np.full(len(rows), whole.shape[1], np.int32)),
                        pa.array(signs, pa.int64()),
                        pa.array([row.tobytes() for row in whole.astype(np.int32)], pa.binary()),
                    ],
                    names=["vec_id", "asks", "dim", "signs", "whole"],
                )

    return table.mapInArrow(apply, "vec_id long, asks boolean, dim int, signs long, whole binary")


def _matrix(rows: list[bytes], dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.int32).reshape(-1, dim)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles where every sum fits them, else in whole numbers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    return queries.astype(kind) @ vectors.astype(kind).T


def _cut_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive vectors of one length, and the queries among them.

    A query comes with the score of the k-th best other vector of its block, if there is one.
    """

    def block(rows: list[dict]) -> dict:
        dim = rows[0]["dim"]
        ids, whole = np.array([r["vec_id"] for r in rows]), _matrix([r["whole"] for r in rows], dim)
        asking = np.flatnonzero([r["asks"] for r in rows])
        near = _scores(whole[asking], whole).astype(float)
        near[ids[asking][:, None] == ids] = NONE
        floors = np.sort(near, axis=1)[:, -k] if len(rows) > k else np.full(len(asking), NONE)
        return {
            "dim": dim, "ids": ids.tobytes(), "whole": whole.tobytes(), "most": whole.max(axis=0).tobytes(), "least": whole.min(axis=0).tobytes(),
            "queries": [{"query_id": int(ids[i]), "floor": float(f), "query": whole[i].tobytes()} for i, f in zip(asking, floors)],
        }

    held: list[dict] = []
    before = None
    for batch in batches:
        for row in batch.to_pylist():
            if row == before:  # repeated rows stand side by side
                continue
            before = row
            if held and (len(held) == BLOCK or held[0]["dim"] != row["dim"]):
                yield pa.RecordBatch.from_pylist([block(held)], schema=BLOCKS)
                held = []
            held.append(row)
    if held:
        yield pa.RecordBatch.from_pylist([block(held)], schema=BLOCKS)


QUERY = pa.struct([("query_id", pa.int64()), ("floor", pa.float64()), ("query", pa.binary())])
BLOCKS = pa.schema([("dim", pa.int32()), *[(name, pa.binary()) for name in ("ids", "whole", "most", "least")], ("queries", pa.list_(QUERY))])
BLOCKS_SQL = "dim int, ids binary, whole binary, most binary, least binary, queries array<struct<query_id: long, floor: double, query: binary>>"


class _Best:
    """The k best vectors found so far for each query; ties go to the smaller id."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors = floors.copy()
        self.scores = np.full((len(floors), k), NONE)
        self.ids = np.full((len(floors), k), np.iinfo(np.int64).max)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        better = scores.max(axis=1) >= self.floors[at]
        at, scores = at[better], scores[better]
        if not len(at):
            return
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[at], scores])
        ids = np.hstack([self.ids[at], np.broadcast_to(ids, (len(at), len(ids)))])
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
        self.floors[at] = np.maximum(self.floors[at], self.scores[at, -1])


def search_unit(unit: pa.Table, k: int) -> pa.RecordBatch | None:
    """The k best vectors of a unit's blocks for each of its queries."""
    found = []
    for dim in np.unique(unit.column("dim").to_numpy()):
        rows = unit.filter(pa.array(unit.column("dim").to_numpy() == dim))
        asks = rows.column("query_id").is_valid()
        asking, blocks = rows.filter(asks), rows.filter(pa.compute.invert(asks)).to_pylist()
        if not asking.num_rows or not blocks:
            continue
        queries, query_ids = _matrix(asking.column("query").to_pylist(), dim), asking.column("query_id").to_numpy()
        most, least = (_matrix([b[name] for b in blocks], dim) for name in ("most", "least"))
        bounds = _scores(np.maximum(queries, 0), most).astype(float) + _scores(np.minimum(queries, 0), least)
        order = np.argsort(-bounds, axis=1)
        best = _Best(asking.column("floor").to_numpy(), k)
        for place in order.T:  # every query's next best block
            open_ones = np.flatnonzero(bounds[np.arange(len(place)), place] >= best.floors)
            if not len(open_ones):
                break
            for number in np.unique(place[open_ones]):
                at, ids = open_ones[place[open_ones] == number], np.frombuffer(blocks[number]["ids"], np.int64)
                scores = _scores(queries[at], _matrix([blocks[number]["whole"]], dim)).astype(float)
                scores[query_ids[at][:, None] == ids] = NONE
                best.add(at, scores, ids)
        query, place = np.nonzero(best.scores > NONE)
        found.append([query_ids[query], best.ids[query, place], best.scores[query, place].astype(np.int64)])
    if not found:
        return None
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], schema=RESULT)


def search(table: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For every vector that is a query, the ``k`` others with the highest integer inner product.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. Null and
    empty vectors and those with a null, non-finite or huge component take no part, nor do
    rows without an id; only vectors of one length are compared. Repeated rows count once, and
    a query never finds its own id. An empty table gives no rows.
    """
    asked = table.where("vec_id is not null").select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    ordered = _whole_vectors(asked)
    # The id cuts runs of equal vectors, so that many copies do not meet in one task.
    ordered = ordered.repartitionByRange("dim", "signs", "vec_id").sortWithinPartitions("dim", "signs", "vec_id", "whole")
    blocks = ordered.select("vec_id", "asks", "dim", "whole").mapInArrow(lambda b: _cut_blocks(b, k), BLOCKS_SQL)
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "search-blocks")
    size = blocks.agg(F.count("*").alias("blocks"), F.coalesce(F.sum(F.size("queries")), F.lit(0)).alias("queries")).first()
    segments, groups = -(-size.blocks // UNIT_BLOCKS), -(-size.queries // UNIT_QUERIES)

    def spread(rows: DataFrame, key: str, own: int, other: int, unit: Column) -> DataFrame:
        placed = rows.withColumn("own", F.pmod(F.xxhash64(key), F.lit(max(own, 1))))
        return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(other - 1, 0))))).withColumn("unit", unit)

    queries = blocks.select("dim", F.inline("queries"))
    queries = spread(queries, "query_id", groups, segments, F.xxhash64("own", "other")).drop("own", "other")
    documents = spread(blocks.drop("queries"), "block", segments, groups, F.xxhash64(F.col("other").cast("long"), F.col("own").cast("int")))
    units = queries.unionByName(documents.drop("own", "other", "block"), allowMissingColumns=True)
    found = each_unit(units, lambda unit: search_unit(unit, k), "query_id long, vec_id long, score long").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best neighbours of every hundredth embedding among all others."""
    return search(load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
