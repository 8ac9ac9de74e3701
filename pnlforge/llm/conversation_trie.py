"""How far conversations share their beginnings, and what storing shared turns once would save.

Every distinct sequence of first turns is a node of a trie; a node is named by
its smallest conversation and its depth.  Sequences are compared by two 64-bit
digests, each the XOR of the digests of all turns with their positions.

Sums over subtrees need care, since a chain of shared turns can be as long as a
conversation.  The forest of parent edges is therefore split at centroids.  A
component's centroid is its deepest node that holds over half of its turns.  What
lies below it is summed and added to every node on the way from the centroid up
to the component's top.  The children's subtrees and the rest go on as smaller
components, each with at most half the turns, so rounds are logarithmic even for
a single long chain.  Components of at most ``TOGETHER`` turns are summed inside
tasks.  Nodes of a single conversation are a chain with one end and save
nothing; they need no rounds.

Turns without a number come first; turns that share a number are ordered by
their digests.  Null roles and texts count as empty.  A repeated row is a turn of
its own.  Rows without a conversation id are ignored, as are other columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.ordering import SUM, XOR, in_order, running
from pnlforge.llm.tables import join_lookup, stored

#: Turns of a component that are summed in one task.
TOGETHER = 1 << 14
NODE = ["depth", "one", "two"]
PART = ["top", "top_depth"]


def _half(digest: Column, start: int) -> Column:
    return F.conv(F.substring(digest, start, 16), 16, -10).cast("long")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv, depth, length, one, two, up_one, up_two, size: each beginning of each conversation, the empty one too."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    ordered = in_order(turns.where("conv_id is not null").select(F.col("conv_id").alias("conv"), "turn", said.alias("said"),
                                                                 F.char_length(text).cast("long").alias("size")), "conv", "turn", "said")
    placed = stored(running(ordered, ["conv"], SUM, depth=F.lit(1).cast("long"))
                    .withColumn("code", F.md5(F.concat("depth", F.lit(":"), "said").cast("binary"))), "turns")
    one, two = _half(F.col("code"), 1), _half(F.col("code"), 17)
    begun = (running(placed, ["conv"], XOR, one=one, two=two)
             .select("conv", "depth", F.col("depth_all").alias("length"), "one", "two", F.col("one").bitwiseXOR(one).alias("up_one"),
                     F.col("two").bitwiseXOR(two).alias("up_two"), "size"))
    lengths = placed.groupBy("conv").agg(F.max("depth_all").alias("length"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    empty = (conversations.where("conv_id is not null").select(F.col("conv_id").alias("conv")).distinct().join(lengths, "conv", "left")
             .select("conv", zero.alias("depth"), F.coalesce("length", zero).alias("length"), zero.alias("one"), zero.alias("two"),
                     none.alias("up_one"), none.alias("up_two"), zero.alias("size")))
    return stored(begun.unionByName(empty), "prefixes")


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted conversation ids; only the node at hand is kept between batches."""
    node, digest = None, None
    for batch in batches:
        keys = [tuple(k) for k in zip(*(batch.column(c).to_pylist() for c in NODE))]
        ids, done = batch.column("conv").to_pylist(), []
        bounds = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(bounds, bounds[1:]):
            if a == b:
                continue
            text = ",".join(map(str, ids[a:b])).encode()
            if keys[a] == node:
                digest.update(b"," + text)
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = keys[a], hashlib.sha256(text)
        yield _ends(done)
    if node:
        yield _ends([(*node, digest.hexdigest())])


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                      names=[*NODE, "ends_sha256"])


def trie_nodes(begun: DataFrame) -> DataFrame:
    """One row per node with its parent, counts and the digest of the conversations that end there."""
    nodes = stored(begun.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.max("up_one").alias("up_one"),
        F.max("up_two").alias("up_two"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), "trie-nodes")
    nodes = nodes.withColumn("up_depth", F.col("depth") - 1)
    children = (nodes.where("depth > 0").groupBy(F.col("up_depth").alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two"))
                .agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone_children")))
    ends = (begun.where("depth = length").select(*NODE, "conv").repartition(*NODE).sortWithinPartitions(*NODE, "conv")
            .mapInArrow(_digest_ends, "depth long, one long, two long, ends_sha256 string"))
    parents = nodes.select(F.col("depth").alias("up_depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"),
                           F.col("conv").alias("up"))
    return stored(join_lookup(nodes, parents, ["up_depth", "up_one", "up_two"], "left")
                  .join(children, NODE, "left").join(ends, NODE, "left")
                  .fillna(0, ["n_children", "lone_children"]).fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
                  .drop("up_depth", "up_one", "up_two"), "trie")


def _sum_parts(nodes: pa.Table) -> pa.Table:
    """Add up whole components from their deepest nodes to their tops."""
    depth = nodes["depth"].to_numpy()
    names, at = np.unique(pc.fill_null(pa.chunked_array([*nodes["conv"].chunks, *nodes["up"].chunks]), 0).to_numpy(), return_inverse=True)
    keys = at.reshape(2, -1) * (depth.max() + 2) + np.stack([depth, depth - 1])
    order = np.argsort(keys[0])
    above = order[np.minimum(np.searchsorted(keys[0][order], keys[1]), len(order) - 1)]
    is_top = (nodes["conv"].to_numpy() == nodes["top"].to_numpy()) & (depth == nodes["top_depth"].to_numpy())
    sums = np.stack([nodes["leaves"].to_numpy(), nodes["saved"].to_numpy()])
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        level = level[~is_top[level]]
        np.add.at(sums, (slice(None), above[level]), sums[:, level])
    return pa.table({"conv": nodes["conv"], "depth": nodes["depth"], "n_leaves": sums[0] + nodes["leaves_below"].to_numpy(),
                     "saved": sums[1] + nodes["saved_below"].to_numpy()})


def subtree_sums(tree: DataFrame, paths: DataFrame, together: int) -> DataFrame:
    """conv, depth, n_leaves and saved: ``leaves`` and ``saved`` of ``tree`` summed over each node's subtree.

    ``tree`` has conv, depth, up (the parent's conv), weight (that of the whole
    subtree), leaves and saved.  ``paths`` has conv, depth, node and up for every
    node on the way to any node named by ``conv``.
    """
    zero = F.lit(0).cast("long")
    root = tree.where("up is null").select(F.col("conv").alias("top"), F.col("depth").alias("top_depth"))
    parts = tree.join(F.broadcast(root)).withColumns({"leaves_below": zero, "saved_below": zero})
    finished, settled = [], []
    while True:
        parts = stored(parts, "parts")
        heavy = (parts.groupBy(*PART).agg(F.max("weight").alias("total"), F.count("*").alias("n"))
                 .where((F.col("total") > together) & (F.col("n") > 1)).drop("n"))
        split = stored(parts.join(heavy, PART), "heavy-parts")
        settled.append(parts.join(heavy, PART, "left_anti"))
        if split.isEmpty():
            break
        centroids = (split.where(2 * F.col("weight") > F.col("total")).groupBy(*PART)
                     .agg(F.max_by(F.struct("conv", "depth", "weight"), "depth").alias("centroid")))
        # A node is below the centroid if its own path leads through it; the path's next node is its new top.
        step = paths.select("conv", F.col("depth").alias("step"), F.col("node").alias("child"), F.col("up").alias("child_up"))
        placed = (split.join(centroids, PART)
                  .withColumn("step", F.when(F.col("depth") > F.col("centroid.depth"), F.col("centroid.depth") + 1))
                  .join(step, ["conv", "step"], "left")
                  .withColumn("is_below", F.coalesce(F.col("child_up") == F.col("centroid.conv"), F.lit(False)))
                  .withColumn("is_centroid", (F.col("depth") == F.col("centroid.depth")) & (F.col("conv") == F.col("centroid.conv"))))
        placed = stored(placed, "placed")
        under = F.col("is_below") | F.col("is_centroid")
        sums = stored(placed.where(under).groupBy(*PART, "centroid").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")),
                      "centroid-sums")
        finished.append(placed.where("is_centroid").join(sums.drop("centroid"), PART).select(
            "conv", "depth", (F.col("leaves_below") + F.col("more_leaves")).alias("n_leaves"),
            (F.col("saved_below") + F.col("more_saved")).alias("saved")))
        on_the_way = (paths.withColumnRenamed("conv", "from").join(sums, (F.col("from") == F.col("centroid.conv"))
                                                                 & (F.col("depth") < F.col("centroid.depth")) & (F.col("depth") >= F.col("top_depth")))
                      .select(F.col("node").alias("conv"), "depth", "more_leaves", "more_saved", F.col("centroid.weight").alias("less")))
        rest = placed.where(~F.col("is_centroid")).join(on_the_way, ["conv", "depth"], "left").fillna(0, ["more_leaves", "more_saved", "less"])
        parts = rest.select(
            "conv", "depth", "up", (F.col("weight") - F.col("less")).alias("weight"), "leaves", "saved",
            F.when(F.col("is_below"), F.col("child")).otherwise(F.col("top")).alias("top"),
            F.when(F.col("is_below"), F.col("step")).otherwise(F.col("top_depth")).alias("top_depth"),
            (F.col("leaves_below") + F.col("more_leaves")).alias("leaves_below"), (F.col("saved_below") + F.col("more_saved")).alias("saved_below"))
    small = settled[0]
    for part in settled[1:]:
        small = small.unionByName(part)
    small = stored(small, "small-parts")
    tasks = 1 + small.count() // together
    summed = (small.groupBy(F.pmod(F.xxhash64(*PART), F.lit(tasks)))
              .applyInArrow(_sum_parts, tree.select("conv", "depth").schema.add("n_leaves", "long").add("saved", "long")))
    for part in finished:
        summed = summed.unionByName(part)
    return summed


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) can name some that have no turns.  ``n_leaves``
    counts the ends of a node's subtree without further turns;
    ``saved_tokens`` the code points that storing shared turns once saves in it.
    """
    begun = prefixes(turns, turns if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id")))
    nodes = trie_nodes(begun)
    shared = nodes.where("n_convs > 1 or depth = 0")
    paths = stored(join_lookup(begun.select("conv", *NODE), shared.select(*NODE, F.col("conv").alias("node"), "up"), NODE)
                   .select("conv", "depth", "node", "up"), "paths")
    tree = shared.select("conv", "depth", "up", "weight", (F.col("lone_children") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    sums = subtree_sums(tree, paths, TOGETHER)
    return (nodes.join(sums, ["conv", "depth"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.col("up").alias("parent_conv_id"), "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"), "ends_sha256"))
