"""A Merkle manifest of a table of documents: one digest for all rows, and a proof for each of them.

Every row is a leaf.  The leaves of a language, by doc_id, form a tree whose
nodes are digests of up to eight nodes below; the languages' top digests form
one more such tree, whose top is the root.  Trees are cut into superblocks of
512 successive nodes.  A first pass reduces each superblock to its top node.
Then the leaves of a superblock meet the outer nodes that their proofs need
from elsewhere, and one task finishes proofs and roots of the whole superblock.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.tables import shuffle_width, stored

FAN_OUT = 8
LEVELS = 3  # of a superblock
SUPERBLOCK = FAN_OUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, position long, size long, digest string"
PATHS = "tree string, position long, top string, before array<string>, after array<string>"
PROVEN = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: dict[str, Column]) -> Column:
    """Digest of a row: every field as its length in bytes and its value, ``-`` for null."""
    texts = [fields[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their position in their tree, from 0 by ``order``, and the size of the tree.

    Rows are sorted across partitions and numbered in their partition; only
    one count for each partition and tree is summed up in order.
    """
    placed = nodes.repartitionByRange(shuffle_width(nodes.sparkSession), "tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(placed.withColumn("at", F.monotonically_increasing_id()), "manifest-order").withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(runs, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock and all levels above them, up to its top; ``size`` is that of the whole tree."""
    found = [nodes]
    while size > 1 and len(found) <= LEVELS:
        below = found[-1]
        found.append([digest(*below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return found


def _top(block: pd.DataFrame) -> pd.DataFrame:
    """The top node of a superblock, as a node of the tree that superblocks form."""
    size = int(block["size"].iloc[0])
    top = _levels(block.sort_values("position")["digest"].tolist(), size)[-1][0]
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "position": block["position"].iloc[:1] // SUPERBLOCK, "size": -(-size // SUPERBLOCK), "digest": top})


def _siblings(nodes: list[str], size: int) -> Iterator[tuple[list[str], list[str]]]:
    """For each node, level by level, the joined digests before and after it in its run."""
    levels = _levels(nodes, size)[:-1]
    for i in range(len(nodes)):
        before, after = [], []
        for level in levels:
            first = i - i % FAN_OUT
            before.append("".join(level[first:i]))
            after.append("".join(level[i + 1 : first + FAN_OUT]))
            i //= FAN_OUT
        yield before, after


def _paths(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Siblings of each node up to the top of its tree."""
    block, above = block.sort_values("position"), outer.iloc[0]
    found = [(before + list(above["before"]), after + list(above["after"])) for before, after in _siblings(block["digest"].tolist(), int(block["size"].iloc[0]))]
    return pd.DataFrame({"tree": block["tree"], "position": block["position"], "top": above["top"], "before": [b for b, _ in found], "after": [a for _, a in found]})


def _superblocks(nodes: DataFrame):
    return nodes.withColumn("superblock", F.expr(f"position div {SUPERBLOCK}")).groupBy("tree", "superblock")


def _outer_nodes(nodes: DataFrame) -> DataFrame:
    """For every superblock (tree, position): top of its tree and the siblings on the way there, as rows of PATHS."""
    tops = stored(_superblocks(nodes.select("tree", "position", "size", "digest")).applyInPandas(_top, NODES), "manifest-tops")
    if tops.where("size > 1").isEmpty():
        none = F.array().cast("array<string>")
        return tops.select("tree", "position", F.col("digest").alias("top"), none.alias("before"), none.alias("after"))
    return _with_paths(tops)


def _with_paths(nodes: DataFrame) -> DataFrame:
    """Every node with its siblings up to the top of its tree, as rows of PATHS."""
    outer = _outer_nodes(nodes).withColumnRenamed("position", "superblock")
    return stored(_superblocks(nodes).cogroup(outer.groupBy("tree", "superblock")).applyInPandas(_paths, PATHS), "manifest-paths")


def _prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proof and folded root of every leaf of a superblock."""
    block, above = block.sort_values("position"), outer.iloc[0]
    proofs, folded = [], []
    for node, (before, after) in zip(block["claimed"], _siblings(block["digest"].tolist(), int(block["size"].iloc[0]))):
        before, after = before + list(above["before"]), after + list(above["after"])
        proofs.append(digest(*(x for pair in zip(before, after) for x in pair)))
        for left, right in zip(before, after):
            node = digest(left, node, right)
        folded.append(node)
    return pd.DataFrame(
        {
            "doc_id": block["doc_id"], "leaf": block["digest"], "subroot": above["top"], "root": above["root"],
            "proof_sha256": proofs, "folded_root": folded, "verified": [x == above["root"] for x in folded],
        }
    )


def document_proofs(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """Leaf, tops and proof of every row of ``docs``, as rows of PROVEN.

    ``claimed`` is the text as somebody else holds it, by default the table's
    own.  Its leaf is folded with the row's original siblings; the row is
    verified if that gives the root.  Null fields count as null, not as empty
    texts.  Null languages form a tree of their own, which comes first; a null
    doc_id comes before others.  Rows that repeat a doc_id are leaves of their
    own, ordered by their digests.  A table without rows has no proofs.
    """
    fields = {name: F.col(name) for name in FIELDS}
    leaf, other = leaf_digest(fields), leaf_digest(fields | {"text": F.col("text") if claimed is None else claimed})
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = _numbered(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("digest"), other.alias("claimed")), "doc_id", "digest", "claimed")
    outer = _outer_nodes(leaves)

    subroots = outer.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest")).distinct()
    subroots = _numbered(subroots, "name")
    above = _with_paths(subroots).select("position", F.col("top").alias("root"), F.col("before").alias("before_root"), F.col("after").alias("after_root"))
    above = subroots.join(above, "position").select(F.col("name").alias("tree"), "root", "before_root", "after_root")
    outer = outer.join(above, "tree").select(
        "tree", F.col("position").alias("superblock"), "top", "root",
        F.concat("before", "before_root").alias("before"), F.concat("after", "after_root").alias("after"),
    )
    return _superblocks(leaves).cogroup(outer.groupBy("tree", "superblock")).applyInPandas(_prove, PROVEN)
