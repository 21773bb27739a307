"""A Merkle tree over a data set: one root digest for all rows, and a short proof per row.

Every row is a leaf. The leaves of one group, such as a language, form a tree, in which
each two neighbouring nodes have a parent until one node is left; the roots of all groups
form a tree of their own, whose root stands for the whole table.

A tree is worked on in blocks of 4096 neighbouring nodes, level by level in the order of
node labels. In a block, digests travel forward in time: a node puts its digest into a
priority queue under its parent's label, and the parent finds its children's digests there
when its turn comes. What leaves a block is stored, sorted into blocks by Spark and grown
in the same way, so a tree of any size takes a few rounds and no task holds more than one
block. A sweep in the reverse order then hands every node the digests that lead from it to
the root.

Whoever has the root can check one row: `folded` computes the root again from the row's
leaf and its proof.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.storage import Scratch
from tillroll.operators.ordering import numbered_slices

BLOCK_LEVELS = 12
BLOCK_NODES = 1 << BLOCK_LEVELS

PROOF_TYPE = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))

Label = tuple[int, int]  # level above the leaves, place in that level


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: of each value its length in bytes and the value, `-` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return sha256(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    )))


def grow(leaves: list[str], levels: int) -> list[tuple[Label, str]]:
    """All nodes of the tree over `leaves`, up to `levels` above them, in label order."""
    queue = [((0, place), place, digest) for place, digest in enumerate(leaves)]
    nodes = []
    while queue:
        label, _, digest = heapq.heappop(queue)
        if label[0]:
            received = [digest]
            while queue and queue[0][0] == label:
                received.append(heapq.heappop(queue)[2])
            digest = hashlib.sha256("".join(received).encode()).hexdigest()
        nodes.append((label, digest))
        level, place = label
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // 2), place, digest))
    return nodes


def hand_down(nodes: list[tuple[Label, str]], proof: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of every leaf, given that of the topmost node.

    A proof lists, from the leaf upwards, what stands before and after the digest of each
    node on its way where the parent's digest is taken.
    """
    digests, waiting, leaves = dict(nodes), {nodes[-1][0]: proof}, []
    for (level, place), _ in reversed(nodes):
        above = waiting.pop((level, place))
        if not level:
            leaves.append(above)
            continue
        left, right = (level - 1, 2 * place), (level - 1, 2 * place + 1)
        waiting[left] = [("", digests.get(right, "")), *above]
        if right in digests:
            waiting[right] = [(digests[left], ""), *above]
    return leaves[::-1]


def _levels(size: int) -> int:
    """Levels that a block of a tree with `size` nodes has above its own nodes."""
    return min(BLOCK_LEVELS, (size - 1).bit_length())


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """`nodes` with their place `pos` in their tree, by `order`, and the tree's `size`.

    `nodes` is a read of stored rows. The largest tree may hold all of them.
    """
    slices = numbered_slices(nodes, ["tree", *order], stored=True)
    parts = slices.groupBy("_slice", "tree").agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_slice", "tree", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"),
        F.sum("n").over(tree).alias("size"),
    )
    return slices.join(offsets, ["_slice", "tree"]).select(
        *nodes.columns, (F.col("_pos") + F.col("offset")).alias("pos"), "size"
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("pos", BLOCK_LEVELS))


def _grow_block(rows: pa.Table) -> pa.Table:
    size = rows["size"][0].as_py()
    nodes = grow(rows.sort_by("pos")["digest"].to_pylist(), _levels(size))
    return pa.table({
        "tree": rows["tree"][:1], "pos": rows["block"][:1],
        "size": pa.array([-(-size // BLOCK_NODES)], pa.int64()), "digest": pa.array([nodes[-1][1]], pa.string()),
    })


def grow_trees(nodes: DataFrame, scratch: Scratch, name: str) -> list[DataFrame]:
    """Nodes of every tree in tiers, each a tree's BLOCK_LEVELS levels above the last.

    `nodes` has `tree`, `pos`, `size` and `digest`; the last tier is one node a tree.
    """
    tiers = [nodes]
    while (tiers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        grown = _blocks(tiers[-1].select("tree", "pos", "size", "digest")).groupBy("tree", "block").applyInArrow(
            _grow_block, "tree string, pos long, size long, digest string"
        )
        tiers.append(scratch.save(grown, f"{name}-{len(tiers)}"))
    return tiers


def prove(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The first tier's rows with their `proof` and their tree's `top`.

    `roots` has the `proof` and `top` of each tree's last node.
    """
    if len(tiers) == 1:
        return tiers[0].join(roots, "tree")
    above = roots.select("tree", F.lit(0).cast("long").alias("pos"), "proof", "top")
    for tier in reversed(tiers[:-1]):
        schema = T.StructType([*tier.schema, T.StructField("proof", PROOF_TYPE), T.StructField("top", T.StringType())])

        def proofs(rows: pa.Table, parents: pa.Table) -> pa.Table:
            rows, parent = rows.sort_by("pos"), parents.to_pylist()[0]
            nodes = grow(rows["digest"].to_pylist(), _levels(rows["size"][0].as_py()))
            found = hand_down(nodes, [(step["before"], step["after"]) for step in parent["proof"]])
            steps = [step for proof in found for step in proof]
            before, after = (pa.array([step[side] for step in steps], pa.string()) for side in (0, 1))
            ends = [0]
            for proof in found:
                ends.append(ends[-1] + len(proof))
            proof = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.StructArray.from_arrays([before, after], names=["before", "after"])
            )
            top = pa.array([parent["top"]] * len(found), pa.string())
            return rows.drop_columns("block").append_column("proof", proof).append_column("top", top)

        above = _blocks(tier).groupBy("tree", "block").cogroup(above.groupBy("tree", "pos")).applyInArrow(
            proofs, schema
        )
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: sha256(F.concat(step["before"], digest, step["after"])))


def proof_digests(proof: Column) -> Column:
    """The digests in a proof one after the other, from the leaf's level to the root's."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def build_manifest(docs: DataFrame, columns: Sequence[str], scratch: Scratch, group: str = "lang",
                   order: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Leaf, proof and roots of every row of `docs`.

    `columns` go into the leaf, in this order. The result has `order`, the columns in
    `keep`, `leaf`, `subroot` (root of the row's group), `root` and `proof`. Within a group
    leaves are sorted by `order`, rows that share it or have none by their digests; groups
    are sorted bytewise. Null is a group of its own, the first. Repeated rows are leaves of
    their own, and an empty table has neither rows nor a root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = scratch.save(
        docs.select(tree.alias("tree"), row_digest(*columns).alias("digest"), F.struct(order, *keep).alias("row")),
        "leaves",
    )
    groups = grow_trees(scratch.save(_numbered(leaves, [f"row.`{order}`", "digest"]), "nodes"), scratch, "groups")
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top = grow_trees(
        scratch.save(_numbered(scratch.save(subroots, "subroots"), ["group"]), "top"), scratch, "top-tier"
    )
    root = top[-1].first()
    whole = top[-1].select("tree", F.array().cast(PROOF_TYPE).alias("proof"), F.col("digest").alias("top"))
    above = prove(top, whole).select(F.col("group").alias("tree"), "proof", F.col("digest").alias("top"))
    return prove(groups, above).select(
        "row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
        F.lit(root and root["digest"]).cast("string").alias("root"), "proof",
    )
