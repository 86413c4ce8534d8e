"""A Merkle manifest of a document table, and what changed documents do to its root.

Every document is a leaf; up to ``FAN_OUT`` neighbouring nodes hash into their parent. Each source
has a tree of its own, and the roots of these trees are the leaves of one more tree. The tree is
persistent: a changed leaf gets a version of its own, which copies only the leaf's ancestors and
shares every other node with the original.

Trees are worked on in aligned blocks of ``BLOCK`` nodes. A block folds into one node of the next
tier, so each tier is a small fraction of the one below, and no task holds more than a block. On
the way down again every block receives the path from its own root upwards, on which the versions
of its leaves continue.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucoframe.llm.common import store

FAN_OUT = 3
BLOCK_LEVELS = 6
BLOCK = FAN_OUT**BLOCK_LEVELS
# Stands for a node among the siblings that hash into its parent.
HOLE = "*"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(nodes: list[str], block: int) -> list[list[str]]:
    """The levels of a block from its lowest nodes to its root.

    All blocks have ``BLOCK_LEVELS`` levels above the lowest, except that a tree which fits its
    first block ends at the tree's root.
    """
    levels = [nodes]
    while len(levels) <= BLOCK_LEVELS and (block or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(below), FAN_OUT)])
    return levels


def climb(levels: list[list[str]], at: int) -> list[str]:
    """What hashes into each ancestor of a lowest node within its block, with a hole for the node below."""
    path = []
    for level in levels[:-1]:
        start = at - at % FAN_OUT
        path.append("".join([*level[start:at], HOLE, *level[at + 1:start + FAN_OUT]]))
        at //= FAN_OUT
    return path


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Store ``nodes`` with ``at``, each one's place (from 0) within its tree in the given order.

    A distributed sort numbers the rows of each partition; the sizes of earlier partitions, one
    number for each, turn these numbers into places.
    """
    rows = store(nodes.orderBy("tree", *order).withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"))
    return store(rows.join(parts, ["tree", "part"]).select(*nodes.columns, (F.col("row") + F.col("shift")).alias("at")))


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, at, digest) and the tables of block roots above them, up to one node for each tree."""
    def block_root(key: tuple, rows: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        return pa.table({"tree": [tree], "at": [block], "digest": fold(rows.sort_by("at")["digest"].to_pylist(), block)[-1]})
    found = [nodes]
    while not found[-1].where("at > 0").isEmpty():
        block = F.floor(F.col("at") / BLOCK).alias("block")
        found.append(store(found[-1].select("tree", "at", "digest").groupBy("tree", block)
                           .applyInArrow(block_root, "tree string, at long, digest string")))
    return found


def with_paths(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The lowest of the tiers with ``path`` from each node upwards, given the ``paths`` of the highest (tree, at, path)."""
    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, upper = rows.sort_by("at"), above["path"][0].as_py()
        nodes = fold(rows["digest"].to_pylist(), rows["at"][0].as_py() // BLOCK)
        return rows.append_column("path", pa.array([climb(nodes, i) + upper for i in range(len(rows))], pa.list_(pa.string())))
    found = levels[-1].join(paths, ["tree", "at"])
    for nodes in reversed(levels[:-1]):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
        above = store(found.select("tree", F.col("at").alias("block"), "path")).groupBy("tree", "block")
        found = blocks.cogroup(above).applyInArrow(extend, f"{columns}, path array<string>")
    return found


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Trees over ``leaves`` (source, doc_id, leaf, changed), and a version for every leaf.

    ``leaf`` is a hexadecimal digest, and ``changed`` the one that replaces it in the leaf's own
    version; NULL changes nothing. Leaves of a source are ordered by doc_id, sources by their bytes,
    and NULLs come first. Output: source, doc_id, leaf, changed, subroot (of the source), root,
    path (what hashes into each ancestor, ``*`` standing for the node below) and copied (the
    version's own nodes, from the leaf to its root). Repeated rows are leaves of their own, and an
    empty table has no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))  # "-" sorts before "="
    own = tiers(numbered(leaves.select(tree.alias("tree"), "source", "doc_id", F.col("leaf").alias("digest"), "changed"), "doc_id", "digest"))
    # The roots of all sources are the leaves of one tree without a name.
    over = tiers(numbered(own[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "of"))
    root = over[-1].select("digest").first()
    subroots = store(with_paths(over, over[-1].select("tree", "at", F.array().cast("array<string>").alias("path"))).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot")))
    found = with_paths(own, subroots.drop("subroot")).join(subroots.select("tree", "subroot"), "tree")
    version = F.aggregate("path", F.array(F.coalesce("changed", "digest")), lambda nodes, step: F.array_append(
        nodes, F.sha2(F.replace(step, F.lit(HOLE), F.element_at(nodes, -1)), 256)))
    return found.select("source", "doc_id", F.col("digest").alias("leaf"), "changed", "subroot",
                        F.lit(root and root[0]).alias("root"), "path", version.alias("copied"))


def audit(documents: DataFrame) -> DataFrame:
    """Check documents (doc_id, source, lang, n_chars, text) as they are found later, with ``found_text``.

    One row per document: doc_id, leaf, subroot and root of the original table, proof_sha256 (digest
    of the leaf's siblings, level by level), folded_root (computed from the document as found and
    these siblings) and verified (whether that is the root). See :func:`merkle_manifest` for NULLs,
    repeated rows and empty tables.
    """
    def leaf(text: str) -> Column:
        return record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])
    # Stored, so that texts are read and hashed once, though the sort reads its input twice.
    found = merkle_manifest(store(documents.select("source", "doc_id", leaf("text").alias("leaf"), leaf("found_text").alias("changed"))))
    folded = F.element_at("copied", -1)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.replace(F.array_join("path", ""), F.lit(HOLE), F.lit("")), 256).alias("proof_sha256"),
                        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
