"""A Merkle manifest of a dataset: every row's digest, one root, and a proof for every row.

Rows are leaves. Within each group (a source) they are ranked, and runs of :data:`FANOUT`
consecutive nodes become one, level by level, until one is left; the groups' nodes then
become the root in the same way. The digits of a leaf's rank say where it stands in each
run. So the digit columns are grouped away one after the other, each time nesting the nodes
below in their parent, until a row holds the tree of one block of :data:`BLOCK` leaves. One
transform of that row gives the proofs of all its leaves. The block's own nodes are the
leaves of the next round, so a group of any size is spread over blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.common import load, stored
from tickwright.operators.clean import with_positions

FANOUT = 16
DIGITS = 2
BLOCK = FANOUT**DIGITS
# The siblings of a node on one level: those before it and those behind it, as joined digests.
PATH = "array<struct<before: string, after: string>>"


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of the given texts in a row."""
    return F.sha2(F.concat(*texts), 256)


def field(value: Column) -> Column:
    """A value as it enters a leaf: its UTF-8 byte count, a colon and itself; a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives together with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _levels(nodes: Column) -> Column:
    """How often runs must be joined until one of the nodes is left: the hex digits of the last rank."""
    return F.when(nodes > 1, F.length(F.hex(nodes - 1))).otherwise(0)


def _children(node: Column, joined: Column) -> Column:
    """What stands below a node, each with its path; a run that is not joined adds no step to it."""
    digests = F.transform(node["below"], lambda child: child["digest"])

    def with_path(child: Column, at: Column) -> Column:
        before = F.array_join(F.slice(digests, F.lit(1), at), "")
        after = F.array_join(F.slice(digests, at + 2, F.lit(FANOUT)), "")
        longer = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), node["path"])
        return F.struct(child["below"].alias("below"), F.when(joined, longer).otherwise(node["path"]).alias("path"))

    return F.transform(node["below"], with_path)


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block with the tree of its nodes, nested digit by digit, and its own digest."""
    digits = [F.shiftright("rank", 4 * i).bitwiseAND(F.lit(FANOUT - 1)).alias(f"digit_{i}") for i in range(DIGITS)]
    block = F.shiftright("rank", 4 * DIGITS).alias("block")
    below = F.struct("row", "digest").alias("below")
    # All digits of a block meet in one task, so only this step moves rows.
    tree = nodes.select("group", "nodes", block, *digits, "digest", below).repartition("group", "block")
    for level in range(DIGITS):
        run = F.array_sort(F.collect_list(F.struct(f"digit_{level}", "digest", "below")))
        above = [f"digit_{i}" for i in range(level + 1, DIGITS)]
        tree = tree.groupBy("group", "nodes", "block", *above).agg(run.alias("below"))
        digests = F.transform("below", lambda child: child["digest"])
        joined = _levels(F.col("nodes")) > level
        tree = tree.withColumn("digest", F.when(joined, digest(F.array_join(digests, ""))).otherwise(F.get(digests, F.lit(0))))
    return tree


def climb(nodes: DataFrame) -> DataFrame:
    """The root of every group of nodes, with the path to it from each node.

    ``nodes`` has the columns group, nodes (their number in the group), rank (from 0), digest
    and row (anything to carry along). Returns group, row, digest, path and root.
    """
    blocks = stored(_blocks(nodes), "merkle-blocks")
    if blocks.where(F.col("nodes") > BLOCK).isEmpty():
        placed = blocks.select("*", F.array().cast(PATH).alias("higher"), F.col("digest").alias("root"))
    else:
        count = F.ceil(F.col("nodes") / BLOCK).alias("nodes")
        parents = blocks.select("group", count, F.col("block").alias("rank"), "digest", F.struct("block").alias("row"))
        higher = climb(parents).select("group", "row.block", F.col("path").alias("higher"), "root")
        placed = blocks.join(higher, ["group", "block"])
    # From the block's own node down to its leaves, every child takes its parent's path along.
    found = F.array(F.struct("below", F.col("higher").alias("path")))
    for joined in [_levels(F.col("nodes")) > level for level in reversed(range(DIGITS))]:
        found = F.flatten(F.transform(found, lambda node: _children(node, joined)))
    leaves = placed.select("group", "root", F.explode(found).alias("leaf"))
    return leaves.select("group", "leaf.below.row", "leaf.below.digest", "leaf.path", "root")


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of a table of leaves: group (a text or null), order (a number), digest and row.

    Leaves ascend by order within their group, and the groups' own nodes by group, null
    first. Returns group, row, digest, path, subroot (the group's node) and root. Leaves of
    equal order stand side by side in no stated order, unless their digests differ.
    """
    # Nulls come first and differ from empty texts, yet join like any other key.
    leaves = leaves.select("group", "order", "digest", "row", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("key"))
    placed = with_positions(stored(leaves, "merkle-leaves").sort("key", "order", "digest"))
    groups = placed.groupBy("key").agg(F.min("position").alias("first"), F.count("*").alias("nodes"))
    ranked = placed.join(groups, "key").withColumn("rank", F.col("position") - F.col("first"))
    within = climb(ranked.select(F.col("key").alias("group"), "nodes", "rank", "digest", F.struct("group", "row").alias("row")))
    within = stored(within.select("group", "row", "digest", "path", F.col("root").alias("subroot")), "merkle-groups")

    subroots = with_positions(within.select("group", "subroot").distinct().sort("group"))
    count = F.lit(subroots.count()).alias("nodes")
    above = climb(subroots.select(F.lit(0).alias("group"), count, (F.col("position") - 1).alias("rank"), F.col("subroot").alias("digest"), F.struct("group").alias("row")))
    above = above.select("row.group", F.col("path").alias("above"), "root")
    return within.join(above, "group").select("row.group", "row.row", "digest", F.concat("path", "above").alias("path"), "subroot", "root")


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof, checked against a copy in which some texts were altered.

    A fifth of the documents, chosen by a checksum of their id, has its capitals lowered; the
    proof of such a document must fail unless it has none. An empty table gives no rows.
    """
    docs = load(spark, data_dir, "documents")
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    altered = F.when(chosen, F.translate("text", capitals, capitals.lower()))

    def leaf(text: Column) -> Column:
        return digest(*[field(c) for c in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)])

    own = F.struct("doc_id", F.when(chosen, leaf(altered)).alias("altered"))
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("order"), leaf(F.col("text")).alias("digest"), own.alias("row"))
    proofs = build_manifest(leaves)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = fold(F.coalesce("row.altered", "digest"), F.col("path"))
    checked = proofs.select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"), folded.alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
