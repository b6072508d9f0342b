"""Comparing all members of a group in bounded tasks.

A group of any size is cut into blocks of members; every pair of blocks meets in one
unit. A task reads its units as a stream of sorted rows and holds one unit at a time, and
a unit only gives back the links that connect its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_units(members: DataFrame, group: str, member: str, size: str, block: int) -> DataFrame:
    """Copy each member to the units in which it meets the blocks of its group.

    ``size`` is the column with the group's number of members. Adds the long ``unit``, and
    ``own`` and ``other``: the member's block and the block it meets there.
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64(F.lit(7), member), blocks).cast("int")
    spread = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return spread.withColumn("unit", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))


def each_unit(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run ``work`` on the rows of every unit, one unit in memory at a time."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            units = batch.column("unit").to_numpy()
            cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
            if held and held[-1].column("unit")[0].as_py() != units[0]:
                if (out := work(pa.Table.from_batches(held))) is not None:
                    yield out
                held = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                held.append(batch.slice(a, b - a))
                if b < len(units):
                    if (out := work(pa.Table.from_batches(held))) is not None:
                        yield out
                    held = []
        if held and (out := work(pa.Table.from_batches(held))) is not None:
            yield out

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(apply, schema)


def spanning_links(size: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most ``size - 1`` links that connect the same nodes 0..size-1 as the given ones."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new[label]]
        if np.array_equal(new, label):
            nodes = np.flatnonzero(label != np.arange(size))
            return nodes, label[nodes]
        label = new


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def link_batch(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch | None:
    """Spanning links of a square link matrix, as rows (a, b) of member ids."""
    left, right = np.nonzero(np.triu(linked, 1))
    if not len(left):
        return None
    left, right = spanning_links(len(ids), left, right)
    return pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], schema=LINKS)
