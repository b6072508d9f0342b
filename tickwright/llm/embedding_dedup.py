"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector to a string of random-hyperplane signs, sorts by it, and
compares each vector with a window of neighbours. Vectors that share the first signs form
a run; a run longer than the window, as a dense topic makes them, is compared in full, in
blocks. Verified pairs of all passes are united. The number of passes follows from the
number of vectors, so that a pair at the threshold is missed with a chance below MISS at
any size and however the vectors are spread.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.blocks import LINKS, each_unit, in_units, spanning_links
from tickwright.llm.common import broadcast_counted, connected_components, load, stored

WINDOW = 256
MISS = 1e-5
BLOCK = 512
# Members of a long run are copied once per block of this many, so large blocks move less.
RUN_BLOCK = 8192
SIGNS = 62


def run_signs(vectors: int) -> int:
    """First signs that vectors of a run share: evenly spread runs fill half a window at most."""
    return max(math.ceil(math.log2(max(vectors, 1) / WINDOW)) + 1, 1)


def passes_needed(vectors: int, cosine: float) -> int:
    """Passes after which a pair at the threshold has shared a run with a chance of 1 - MISS."""
    together = (1 - math.acos(cosine) / math.pi) ** run_signs(vectors)
    return math.ceil(math.log(MISS) / math.log(1 - together))


def _vectors(column) -> tuple[np.ndarray, int]:
    data = np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64)
    return data.reshape(len(column), -1), len(column)


def unit_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, dim, unit) of every usable vector, scaled to length 1 in double precision.

    Null, empty and zero vectors and those with null or non-finite components are left out.
    """

    def apply(batches):
        for batch in batches:
            ids, dims, units = [], [], []
            for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
                if not values.is_valid or not len(values.values) or values.values.null_count:
                    continue
                v = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
                largest = np.abs(v).max()
                if not np.isfinite(largest) or largest == 0:
                    continue
                v = v / largest
                ids.append(vec_id)
                dims.append(len(v))
                units.append((v / np.sqrt(v @ v) + 0.0).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(dims, pa.int32()), pa.array(units, pa.binary())], names=["vec_id", "dim", "unit"])

    return table.select("vec_id", "embedding").mapInArrow(apply, "vec_id long, dim int, unit binary")


def _codes(batches, passes: int):
    """Every vector with its sign strings of all passes, each packed in a long."""
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        for dim in np.unique(dims):
            part = batch.filter(pa.array(dims == dim))
            x, n = _vectors(part.column("unit"))
            codes = np.empty((n, passes), np.int64)
            for k in range(passes):
                planes = np.random.default_rng([k, int(dim)]).standard_normal((int(dim), SIGNS))
                codes[:, k] = ((x @ planes) > 0) @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * passes), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("dim"), part.column("unit"), lists], names=["vec_id", "dim", "unit", "codes"])


def _compare_windows(batches, cosine: float):
    """Spanning links among each vector's neighbours in sorted order, WINDOW to either side."""
    held: pa.Table | None = None
    for batch in batches:
        for start in range(0, batch.num_rows, 4 * WINDOW):
            rows = pa.Table.from_batches([batch.slice(start, 4 * WINDOW)])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            held = rows.slice(max(0, rows.num_rows - WINDOW))
            kind = rows.column("pass").to_numpy().astype(np.int64) << 32 | rows.column("dim").to_numpy()
            for k in np.unique(kind):
                part = rows.filter(pa.array(kind == k))
                x, n = _vectors(part.column("unit"))
                left, right = np.nonzero(np.triu(x @ x.T >= cosine, 1))
                if len(left):
                    ids = part.column("vec_id").to_numpy()
                    left, right = spanning_links(n, left, right)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], schema=LINKS)


def _compare_all(unit: pa.Table, cosine: float) -> pa.RecordBatch | None:
    """Spanning links among all vectors of a unit."""
    x, n = _vectors(unit.column("unit_vector"))
    found = []
    for start in range(0, n, BLOCK):
        left, right = np.nonzero(np.triu(x[start : start + BLOCK] @ x[start:].T >= cosine, 1))
        if len(left):
            found.append(spanning_links(n, left + start, right + start))
    if not found:
        return None
    left, right = spanning_links(n, *(np.concatenate(side) for side in zip(*found, strict=True)))
    ids = unit.column("vec_id").to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], schema=LINKS)


def near_links(vectors: DataFrame, count: int, cosine: float) -> DataFrame:
    """Links (a, b) that connect what near pairs connect, among ``count`` different unit vectors."""
    passes, run = passes_needed(count, cosine), ["pass", "dim", "run"]
    coded = stored(vectors.mapInArrow(lambda b: _codes(b, passes), "vec_id long, dim int, unit binary, codes array<long>"), "sign-codes")
    coded = coded.select("vec_id", "dim", "unit", F.posexplode("codes").alias("pass", "code")).withColumn("run", F.shiftright("code", SIGNS - run_signs(count)))
    long_runs = broadcast_counted(stored(coded.groupBy(run).agg(F.count("*").alias("members")).where(F.col("members") > WINDOW), "long-runs"))
    # Ranges end between runs, so no run is cut at the border of a partition.
    ordered = coded.join(long_runs, run, "left_anti").repartitionByRange(*run).sortWithinPartitions("pass", "dim", "code")
    windows = ordered.select("vec_id", "dim", "unit", "pass").mapInArrow(lambda b: _compare_windows(b, cosine), "a long, b long")
    members = coded.join(long_runs, run).select("vec_id", F.col("unit").alias("unit_vector"), F.xxhash64(*run).alias("run"), "members")
    units = in_units(members, "run", "vec_id", "members", RUN_BLOCK).select("unit", "vec_id", "unit_vector")
    return windows.unionByName(each_unit(units, lambda unit: _compare_all(unit, cosine), "a long, b long"))


def find_duplicates(table: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more and keep one of each component.

    Returns vec_id, n_links, component_id and kept for every row. Exact copies are compared
    as one vector. Vectors that cannot be compared (null, zero, non-finite or null parts)
    link with nothing, and vectors of different lengths never link. Ids must be unique.
    """
    units = stored(unit_vectors(table), "unit-vectors")
    copies = stored(units.groupBy("dim", "unit").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    distinct = copies.select(F.col("first_id").alias("vec_id"), "dim", "unit")
    components = connected_components(near_links(distinct, copies.count(), cosine))

    # Links only exist within components; there every vector's links are counted exactly.
    members = components.join(copies, F.col("node") == F.col("first_id")).select("component", "node", "unit", "copies")
    sizes = components.groupBy("component").agg(F.count("*").alias("members"))
    spread = in_units(members.withColumnRenamed("unit", "vector").join(sizes, "component"), "component", "node", "members", BLOCK)

    def count_links(unit: pa.Table) -> pa.RecordBatch:
        x, _ = _vectors(unit.column("vector"))
        own, other = unit.column("own").to_numpy(), unit.column("other").to_numpy()
        # In a unit of two blocks a vector is compared with the other block only.
        linked = (x @ x.T >= cosine) & (other[:, None] == own[None, :])
        np.fill_diagonal(linked, False)
        return pa.RecordBatch.from_arrays([unit.column("node").combine_chunks(), pa.array(linked @ unit.column("copies").to_numpy())], names=["node", "links"])

    counted = each_unit(spread.select("unit", "node", "vector", "copies", "own", "other"), count_links, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    labels = copies.join(components, F.col("first_id") == F.col("node"), "left").drop("node").join(counted, F.col("first_id") == F.col("node"), "left")
    labels = stored(
        labels.select("dim", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first_id").alias("component")), "vector-labels"
    )
    found = units.join(labels, ["dim", "unit"]).select("vec_id", "links", "component")
    return table.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return find_duplicates(load(spark, data_dir, "embeddings"))
