"""Exact n-gram Jaccard self-join of documents, by the relations between their sets.

* Documents with equal shingle sets share all their answers and are joined as one class.
* Each set is cut into blocks by the position of its shingles in hash order, and index
  lists hold one entry per whole block. Two sets above the threshold differ in fewer
  shingles than there are blocks, so they agree on at least one; all entries of lists for
  other contents of a block are skipped unread.
* A set that is highly similar to another takes over its candidates: candidate lists that
  share such sets form one candidate group.
* Within a group a leading set is compared with all others. Their distances to it settle the
  answers of the sets close to it; only the others are compared again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.blocks import LINKS, each_unit, in_units, link_batch, spanning_links
from tickwright.llm.common import broadcast_counted, connected_components, load, stored
from tickwright.llm.hashing import mix, shingle_sets

# Sets within a factor of this size are indexed with the same number of blocks.
SIZE_STEP = 1.5
SKETCH_BITS = 256
# A leading set is worth its comparisons while it settles this share of the open sets.
SETTLED_SHARE = 1 / 8
LIST_BLOCK = 2048
SET_BLOCK = 256
_U = np.uint64


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(_U).view(np.int64)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of one sorted shingle set for a threshold of ``percent``.

    Up to ``differ`` shingles may differ between two linked sets, so more than ``differ``
    blocks that hold something leave one equal. A set with fewer such blocks also indexes
    its empty ones.
    """
    out, size = [], len(shingles)
    level = lambda n: int(math.log(n) / math.log(SIZE_STEP) + 1e-9)
    # The larger of two linked sets decides the level at which they meet.
    levels = range(level(size), level(size * 100 / percent) + 1)
    content = np.concatenate((np.zeros(1, _U), np.cumsum(mix(shingles), dtype=_U)))
    for level in levels:
        differ = int((100 - percent) / (100 + percent) * 2 * SIZE_STEP ** (level + 1) + 1e-6)
        if not differ:
            continue
        blocks = differ + 4 + differ // 16
        position = ((shingles >> _U(40)) * _U(blocks)) >> _U(24)
        edges = np.searchsorted(position, np.arange(blocks + 1, dtype=_U))
        keys = mix((content[edges[1:]] - content[edges[:-1]]) ^ mix(np.arange(blocks, dtype=_U) + _U(level << 32)))
        filled = edges[1:] > edges[:-1]
        out.append(keys[filled] if filled.sum() > differ else keys)
    return np.concatenate(out) if out else np.zeros(0, _U)


def sketch_bits(percent: int) -> int:
    """Bits in which the sketches of two linked sets may differ.

    A bit differs with the chance that a random plane parts the two sets; eight standard
    deviations beyond the mean leave out no linked pair.
    """
    chance = math.acos(2 * percent / (100 + percent)) / math.pi
    return int(SKETCH_BITS * chance + 8 * math.sqrt(SKETCH_BITS * chance * (1 - chance)))


def sketch(shingles: np.ndarray) -> bytes:
    """256 bits that differ the more, the less similar two sets are."""
    votes = [np.unpackbits(mix(shingles ^ _U(k)).view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32) for k in range(1, 5)]
    return np.packbits(np.concatenate(votes) * 2 > len(shingles)).tobytes()


_PROFILE = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("class", pa.int64()), ("sketch", pa.binary()), ("keys", pa.list_(pa.int64()))])


def profile_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, class (a hash of the whole set), sketch and index keys of every document's set.

    Sketch and keys stand only at the first copy of a set in each task, so that a large
    group of copies does not fill the index lists.
    """

    def apply(batches):
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text"), words):
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                name = int(_signed(mix(np.array([mix(shingles).sum(dtype=_U) + _U(len(shingles))])))[0])
                if name in seen:
                    rows.append((len(shingles), name, None, None))
                else:
                    seen.add(name)
                    rows.append((len(shingles), name, sketch(shingles), _signed(block_keys(shingles, percent))))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), list(_PROFILE)[1:], strict=True)] if rows else [pa.array([], f.type) for f in list(_PROFILE)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], schema=_PROFILE)

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, n long, class long, sketch binary, keys array<long>")


def _similar_sketches(unit: pa.Table, bits_apart: int) -> pa.RecordBatch | None:
    ids, first = np.unique(unit.column("class").to_numpy(), return_index=True)
    if len(ids) < 2:
        return None
    bits = np.frombuffer(b"".join(unit.column("sketch").to_pylist()), dtype=_U).reshape(-1, 4)[first]
    distance = np.zeros((len(ids), len(ids)), dtype=np.uint16)
    for k in range(4):
        distance += np.bitwise_count(bits[:, None, k] ^ bits[None, :, k])
    return link_batch(ids, distance <= bits_apart)


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets, from the shingles that two or more of them hold."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    column = (np.cumsum(common) - 1)[token]
    keep = common[token]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(common.sum()), 8192):
        a, b = np.searchsorted(column, (start, start + 8192))
        holds = np.zeros((len(sets), 8192), dtype=np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    return shared


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
    return int((one[at] == other).sum())


def connecting_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (left, right) that connect the same sets as all pairs at the threshold do.

    The Jaccard distance obeys the triangle inequality. A set linked with the leading set
    and too close to it to reach any set beyond the threshold has no link that the leading
    set does not replace, so it is settled without being compared with anything else.
    """
    limit, sizes = 1 - percent / 100, np.array([len(s) for s in sets])
    open_sets, found = np.arange(len(sets)), []
    while len(open_sets) > 1:
        lead = open_sets[np.argmax(sizes[open_sets])]
        shared = np.array([_common(sets[lead], sets[i]) for i in open_sets])
        union = sizes[open_sets] + sizes[lead] - shared
        linked, distance = 100 * shared >= percent * union, 1 - shared / union
        found.append((np.full(linked.sum(), lead), open_sets[linked]))
        if linked.all():
            open_sets = open_sets[:0]
            break
        settled = (linked & (distance < distance[~linked].min() - limit - 1e-9)) | (open_sets == lead)
        open_sets = open_sets[~settled]
        if settled.mean() < SETTLED_SHARE:
            break
    if len(open_sets) > 1:
        shared, size = _shared_counts([sets[i] for i in open_sets]), sizes[open_sets]
        left, right = np.nonzero(np.triu(100 * shared >= percent * (size[:, None] + size[None, :] - shared), 1))
        found.append((open_sets[left], open_sets[right]))
    left, right = (np.concatenate(side) for side in zip(*found, strict=True))
    return spanning_links(len(sets), left, right)


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of non-blank characters, A-Z taken as a-z; a document with fewer words
    has its whole sequence as one shingle. Returns doc_id, n_shingles and component_id (the
    smallest doc_id reachable by links, itself included) for every row. Null and empty
    texts have no shingles and link with nothing. Repeated texts are compared once. Rows must
    have a doc_id; ``percent`` may be 1 to 100.
    """
    profile = stored(profile_sets(docs, words, percent), "set-profiles")
    # Similar sets share many blocks, so many lists have the same members. Such lists are
    # named by their members and become one.
    listed = profile.where("keys is not null").select(F.explode("keys").alias("key"), "class")
    everyone = Window.partitionBy("key")
    live = (
        listed.withColumn("least", F.min("class").over(everyone))
        .withColumn("most", F.max("class").over(everyone))
        .withColumn("entries", F.count("*").over(everyone))
        .withColumn("mixed", F.bit_xor(F.xxhash64("class")).over(everyone))
        .withColumn("summed", F.sum(F.shiftrightunsigned(F.xxhash64("class"), 32)).over(everyone))
        .where("least <> most")
        .select(F.xxhash64("entries", "mixed", "summed").alias("key"), "class", "entries")
        .distinct()
    )
    live = stored(live, "shared-lists")
    sketches = profile.where("sketch is not null").join(live.select("class").distinct(), "class", "left_semi").groupBy("class").agg(F.min("sketch").alias("sketch"))
    apart = sketch_bits(percent)
    entries = in_units(live.join(sketches, "class"), "key", "class", "entries", LIST_BLOCK).select("unit", "class", "sketch")
    groups = connected_components(each_unit(entries, lambda unit: _similar_sketches(unit, apart), "a long, b long"))
    groups = groups.withColumnRenamed("node", "class").withColumnRenamed("component", "group")

    first = stored(profile.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id")), "set-classes")
    sizes = groups.groupBy("group").agg(F.count("*").alias("members"))
    chosen = broadcast_counted(stored(groups.join(sizes, "group").join(first, "class").select(F.col("first_id").alias("doc_id"), "class", "group", "members"), "candidate-groups"))

    def with_sets(batches):
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("class"), batch.column("group"), batch.column("members"), pa.array(sets, pa.binary())], names=["class", "group", "members", "shingles"])

    def linked_sets(unit: pa.Table) -> pa.RecordBatch | None:
        ids, at = np.unique(unit.column("class").to_numpy(), return_index=True)
        if len(ids) < 2:
            return None
        column = unit.column("shingles")
        sets = [np.frombuffer(column[i].as_py(), dtype=_U) for i in at.tolist()]
        left, right = connecting_links(sets, percent)
        return pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], schema=LINKS) if len(left) else None

    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "class", "group", "members")
    sets = texts.mapInArrow(with_sets, "class long, group long, members long, shingles binary")
    links = each_unit(in_units(sets, "group", "class", "members", SET_BLOCK).select("unit", "class", "shingles"), linked_sets, "a long, b long")
    joined = connected_components(links).withColumnRenamed("node", "class").join(first, "class")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("smallest"))
    joined = joined.join(smallest, "component").select("class", "smallest")
    labels = stored(first.join(joined, "class", "left").select("class", F.coalesce("smallest", "first_id").alias("component_id")), "class-labels")
    return profile.select("doc_id", F.col("n").alias("n_shingles"), "class").join(labels, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with 90 % or more of their three-word shingles in common."""
    return join_similar(load(spark, data_dir, "documents"), words=3, percent=90)
