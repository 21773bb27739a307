"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles; two are linked when their sets' Jaccard
similarity reaches a threshold. Equal sets are one node of the search from the start.

Independent trees branch the nodes by minwise tokens: a branch picks a position of the
minwise signature, and nodes with the same token there stay together. Similar sets share
a token with a probability equal to their similarity, so they stay together for long
while others part. Small branches are compared exhaustively, large ones branch again.
Every candidate is confirmed on the full sets.

Large groups of near copies would never part, so each node is first tried against the
smallest node it shares several tokens with, twice with different tokens. Only pairs that
are not connected by then are left to the branches. There a large group that is connected
already leaves the branch, and the nodes it met are compared with every member of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.hashing import shingle_sets
from tillroll.llm.storage import Scratch
from tillroll.llm.workers import releasing

SKETCH_TOKENS = 128  # minwise tokens whose low four bits are compared
TOKENS = 64  # those of them that branch the trees
TREES = 12
MAX_COMPARISONS = 8192  # pairs of a branch that are compared exhaustively
MAX_DEPTH = 16
SLICE_NODES = 2048  # nodes of a branch that one task compares with as many others

# A connected group of this many nodes leaves a branch as a whole: a small branch at once, a
# large one after some steps, when few nodes are left in it that are not like the group.
GROUP_NODES = 64
GROUP_DEPTH = 4
VISITORS = 256  # nodes that one task compares with members of a group, and those members
MEMBERS = 4096

PIVOT_ROUNDS = 2
PIVOT_TREES = 8
PIVOT_TOKENS = 3

# Tokens that two sketches may differ in, on their low four bits, and still be compared
# on full sets: four standard deviations above what a similarity of 0.8 gives.
MAX_DIFFERENCES = 42

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, (SKETCH_TOKENS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minwise tokens of a set, one for each of SKETCH_TOKENS random orders."""
    least = np.full(SKETCH_TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096] * _FACTORS).min(1), out=least)
    return (least >> np.uint64(16)).astype(np.uint32)


def low_bits(tokens: np.ndarray) -> np.ndarray:
    """The low four bits of all tokens, packed into SKETCH_TOKENS / 16 integers."""
    shifts = np.arange(16, dtype=np.uint64) * np.uint64(4)
    return np.bitwise_or.reduce((tokens.reshape(-1, 16) & 15).astype(np.uint64) << shifts, axis=1)


def sketches(texts: DataFrame, width: int) -> DataFrame:
    """Per row of (id, text): set size, a digest of the set, its signature and low bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, tokens, bits = [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                own = signature(shingles)
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                tokens.append(own[:TOKENS].view(np.int32))
                bits.append(low_bits(own).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(tokens, pa.list_(pa.int32())), pa.array(bits, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_key", "tokens", "bits"],
            )

    return texts.mapInArrow(releasing(run), "id long, n_shingles long, set_key binary, tokens array<int>, bits array<long>")


def confirm(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [
                100 * (shared := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - shared)
                for x, y in zip(shingle_sets(batch["text_a"], width), shingle_sets(batch["text_b"], width))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(releasing(run), "a long, b long")


def first_links(visitors: list[np.ndarray], members: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """(visitor, member) for each visitor that has a similar enough member, the first one."""
    known = np.unique(np.concatenate(visitors))
    shingles, sizes = np.concatenate(members), np.array([len(m) for m in members])
    places = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    found = known[places] == shingles
    places, bounds = places[found], np.append(0, np.cumsum(found))[np.append(0, np.cumsum(sizes))]
    for number, own in enumerate(visitors):
        marked = np.zeros(len(known), bool)
        marked[np.searchsorted(known, own)] = True
        shared = np.diff(np.append(0, np.cumsum(marked[places]))[bounds])
        similar = np.flatnonzero(100 * shared >= percent * (len(own) + sizes - shared))
        if len(similar):
            yield number, int(similar[0])


def group_links(texts: DataFrame, nodes: DataFrame, met: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) from nodes to members of the groups they have met, (node, component).

    Every node is compared with all members on the full sets. The pairs of a group are cut
    into tiles of some nodes and some members, so a text travels once for many pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, visitors = None, [], []
        for batch in batches:
            tiles, nodes_, visiting = (batch[c].to_numpy(zero_copy_only=False) for c in ("tile", "node", "visiting"))
            sets, links = list(shingle_sets(batch["text"], width)), []
            edges = np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1])) if len(tiles) else []
            for start, end in zip(edges, [*edges[1:], len(tiles)]):
                if tiles[start] != tile:
                    tile, ids, visitors = tiles[start], [], []
                split = start + int(visiting[start:end].sum())  # visitors come first
                ids.extend(nodes_[start:split])
                visitors.extend(sets[start:split])
                if visitors and split < end:
                    links += [(ids[k], nodes_[split + m]) for k, m in first_links(visitors, sets[split:end], percent)]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def parts(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    def part(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    sizes = parts(met, VISITORS, "rows").join(parts(nodes, MEMBERS, "columns"), "component")
    visitors = met.join(sizes, "component").select(
        "node", "component", part("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("visiting")
    )
    members = nodes.select("node", "component").join(sizes, "component").select(
        "node", "component", every("rows").alias("row"), part("columns").alias("column"), F.lit(False).alias("visiting")
    )
    placed = visitors.union(members).join(texts.withColumnRenamed("id", "node"), "node").select(
        F.xxhash64("component", "row", "column").alias("tile"), "visiting", "node", "text"
    )
    ordered = placed.repartition("tile").sortWithinPartitions("tile", F.desc("visiting"))
    return ordered.mapInArrow(run, "a long, b long")


def pivot_pairs(nodes: DataFrame, number: int) -> DataFrame:
    """Each node with the smallest node of its branches, the one it meets most often.

    `number` chooses the tokens that make branches. Nodes that are connected already are
    not paired.
    """
    keys = F.array(*(
        F.xxhash64(F.lit(t), *(F.get("tokens", F.lit((t * PIVOT_TOKENS + k) % TOKENS)) for k in range(PIVOT_TOKENS)))
        for t in range(number * PIVOT_TREES, (number + 1) * PIVOT_TREES)
    ))
    members = nodes.select("node", "component", F.explode(keys).alias("path"))
    first = F.min(F.struct(F.col("node").alias("pivot"), F.col("component").alias("own")))
    pivots = members.groupBy("path").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = members.join(pivots.select("path", "first.pivot", "first.own"), "path").where("component <> own")
    best = F.max_by("pivot", F.struct("count", -F.col("pivot")))
    pairs = met.groupBy("node", "pivot").count().groupBy("node").agg(best.alias("pivot"))
    return pairs.select(F.col("pivot").alias("a"), F.col("node").alias("b"))


def chosen_paths(members: DataFrame, depth: int) -> DataFrame:
    """Branch each member of (tree, path, node, tokens, ...) by one token, or by two.

    The tree and the depth choose the position, never the same one twice on a path, as that
    would part nothing. A second one on every fourth path makes up for the similar pairs
    that part at each step.
    """
    def position(k: int) -> Column:
        start, step = (F.pmod(F.xxhash64("tree", F.lit(i)), F.lit(TOKENS)) for i in range(2))
        return F.pmod(start + F.lit(depth + k * TOKENS // 2) * (2 * step + 1), F.lit(TOKENS)).cast("int")

    one = F.array(position(0))
    chosen = F.when(F.pmod(F.xxhash64("path", F.lit(2)), F.lit(4)) == 0, F.array(position(0), position(1))).otherwise(one)
    stepped = members.withColumn("position", F.explode(chosen))
    path = F.xxhash64("path", "position", F.get("tokens", F.col("position")))
    return stepped.withColumn("path", path).drop("position")


def differences(a: Column, b: Column) -> Column:
    """Tokens whose low four bits differ."""
    total = F.lit(0)
    for k in range(SKETCH_TOKENS // 16):
        x = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        total += F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def branch_pairs(nodes: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a, b) of not yet connected nodes that meet in a branch, and the
    large groups that nodes have met, (node, component).

    `nodes` has (node, component, tokens, bits). What makes a branch small is the number of
    pairs left to compare: nodes outside its largest component, with all its nodes. After
    MAX_DEPTH steps large branches are compared exhaustively too, in slices.
    """
    trees = nodes.select(F.explode(F.sequence(F.lit(1), F.lit(TREES))).alias("tree"), "*")
    members, found, met = chosen_paths(trees.withColumn("path", F.xxhash64("tree")), 1), None, None
    for depth in range(1, MAX_DEPTH + 1):
        members = members.drop("tokens")
        parts = members.groupBy("path", "component").agg(F.count(F.lit(1)).alias("n"))
        work = (F.col("size") - F.col("main.n")) * F.col("size")
        open_paths = parts.groupBy("path").agg(
            F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("main"),
        ).where("main.n < size").select(
            "path", F.col("main.component").alias("main"), "size", work.alias("work"),
            ((F.col("main.n") >= GROUP_NODES) & (F.lit(depth >= GROUP_DEPTH) | (work <= MAX_COMPARISONS))).alias("grouped"),
        )
        level = scratch.save(members.join(open_paths, "path"), f"branches-{depth}")
        visits = level.where("grouped AND component <> main").select("node", F.col("main").alias("component"))
        met = visits if met is None else met.union(visits)
        level = level.where("NOT grouped OR component <> main")
        large = level.where(F.col("work") > MAX_COMPARISONS)
        compared = level if depth == MAX_DEPTH else level.where(F.col("work") <= MAX_COMPARISONS)
        a, b = compared.where("component <> main"), compared
        same = F.col("a.path") == F.col("b.path")
        if depth == MAX_DEPTH:
            slices = F.ceil(F.col("size") / SLICE_NODES)
            a, b = (
                rows.withColumn(own, F.pmod(F.xxhash64("node"), slices))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
                for rows, own, other in ((a, "row", "column"), (b, "column", "row"))
            )
            same &= (F.col("a.row") == F.col("b.row")) & (F.col("a.column") == F.col("b.column"))
        pairs = a.alias("a").join(b.alias("b"), same & (F.col("a.component") != F.col("b.component"))
                       & ((F.col("b.component") == F.col("b.main")) | (F.col("a.node") < F.col("b.node")))
                       & (differences(F.col("a.bits"), F.col("b.bits")) <= MAX_DIFFERENCES))
        pairs = pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
        pairs = scratch.save(pairs.distinct(), f"pairs-{depth}")
        found = pairs if found is None else found.union(pairs)
        if depth == MAX_DEPTH or large.isEmpty():
            break
        # A node is in a few branches of each tree; its tokens travel once for all of them. The members
        # are stored, as they are both counted and joined: members of large groups branch only once.
        branches = large.groupBy("node").agg(F.collect_list(F.struct("tree", "path")).alias("branches"))
        stepped = chosen_paths(branches.join(nodes, "node").select(F.inline("branches"), *nodes.columns), depth + 1)
        members = scratch.save(stepped.drop("tokens"), f"members-{depth + 1}")
    return found.distinct(), met.distinct()


def similar_components(docs: DataFrame, scratch: Scratch, width: int = 5, percent: int = 80,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`n_shingles` and `component_id` of every document row, ids being integers.

    Rows are linked when 100 * shared shingles >= `percent` * all shingles of both; a
    component's id is the smallest document id in it. A text of fewer than `width` words is
    one shingle. Rows without words, or without an id, are linked with nothing and keep
    their own id. Rows that share an id are versions of one document and share a component.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = scratch.save(sketches(texts, width), "sketches")
    usable = rows.where("n_shingles > 0 AND id IS NOT NULL")
    classes = scratch.save(usable.groupBy("set_key").agg(F.min("id").alias("node")), "classes")
    nodes = usable.join(classes, "set_key").where("id = node").select("node", "tokens", "bits")

    grouped, links = nodes.withColumn("component", F.col("node")), None
    for number in range(PIVOT_ROUNDS):
        pivots = scratch.save(pivot_pairs(grouped, number), f"pivots-{number}")
        linked = scratch.save(confirm(texts, pivots, width, percent), f"pivot-links-{number}")
        links = linked if links is None else links.union(linked)
        groups = connected_components(links, scratch, f"groups-{number}")
        grouped = scratch.save(
            nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), f"nodes-{number}"
        )
    pairs, met = branch_pairs(grouped, scratch)
    more = scratch.save(confirm(texts, scratch.save(pairs, "candidates"), width, percent), "branch-links")
    to_groups = scratch.save(group_links(texts, grouped, scratch.save(met, "met"), width, percent), "group-links")
    versions = usable.join(classes, "set_key").where("id <> node").select(F.col("node").alias("a"), F.col("id").alias("b"))
    shared_ids = versions.join(classes.select(F.col("node").alias("b")).distinct(), "b", "left_semi").select("a", "b")
    edges = links.union(more).union(to_groups).union(shared_ids)
    components = scratch.save(connected_components(edges, scratch, "components"), "components")

    resolved = classes.join(components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component")
    )
    own = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component"))
    return rows.select("id", "n_shingles", "set_key").join(resolved, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce(own, "id").alias("component_id")
    )
