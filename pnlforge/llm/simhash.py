"""Near-duplicate documents by SimHash fingerprints, joined on a binary trie.

Texts are words split at white space, with A-Z lowered.  Every three words in a
row, repeats included, are hashed to 64 bits, and a fingerprint's bit is set if
it is set in over half the hashes.  Texts of one or two words are hashed whole.
Fingerprints link when they differ in at most ``ERRORS`` bits.

Equal fingerprints are one leaf of the trie.  The join walks pairs of its nodes
at equal depth, starting with the root and itself.  A pair carries how many bits
its two paths differ in, and goes when these exceed the budget.  Spark walks
the upper levels, ``STEP`` bits at a time, until the two nodes of a pair hold at
most ``BLOCK`` fingerprints; each such block is then walked to the leaves by one
task.  Crowded branches are simply walked deeper, so no block grows with the
data.  A task passes on one link for each fingerprint that it joins to others,
not every linked pair.

Texts without words, null ones too, have the fingerprint 0 and link like others.
Repeated rows are documents of their own.  A component is named by its smallest
document id; null ids never name one.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.llm.components import components
from pnlforge.llm.tables import join_lookup, keyed_bytes, read, stored

SHINGLE, ERRORS, BITS = 3, 3, 64
#: Bits walked at once by Spark, and fingerprints of a node pair that one task walks.
STEP, BLOCK = 4, 1 << 16  # BLOCK: at least 2
#: Shingles hashed, and node pairs held, at a time.
HASHED_TOGETHER, WALKED_TOGETHER = 50_000, 1 << 16


def fingerprint(body: bytes) -> int:
    words = body.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(SHINGLE, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), HASHED_TOGETHER):
        shingles = (text[a:b] for a, b in zip(starts[at:at + HASHED_TOGETHER], ends[at:at + HASHED_TOGETHER]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(body.as_py()) for body in batch.column("body")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])


class Walk:
    """Node pairs of one block's trie; nodes are ranges of its sorted fingerprints."""

    def __init__(self, prints: np.ndarray, copies: np.ndarray):
        self.prints, self.copies = prints, copies
        self.label, self.links = np.arange(len(prints)), np.zeros(len(prints), np.int64)

    def _split(self, low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
        """First fingerprint of each range whose bit ``depth`` is set, found by bisection."""
        bit, low, high = np.uint64(BITS - 1 - depth), low.copy(), high.copy()
        while (low < high).any():
            middle = (low + high) // 2
            # A closed range's middle may lie beyond the last fingerprint; it moves nothing.
            is_set = (self.prints[np.minimum(middle, len(self.prints) - 1)] >> bit & np.uint64(1)).astype(bool)
            still = low < high
            high = np.where(still & is_set, middle, high)
            low = np.where(still & ~is_set, middle + 1, low)
        return low

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Count links and give linked fingerprints the smallest label among them."""
        np.add.at(self.links, a, self.copies[b])
        np.add.at(self.links, b, self.copies[a])
        while True:
            x, y = self.label[a], self.label[b]
            if (apart := x != y).any():
                a, b, x, y = a[apart], b[apart], x[apart], y[apart]
                np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
                while (self.label[self.label] != self.label).any():
                    self.label = self.label[self.label]
            else:
                return

    def join(self, pairs: np.ndarray, depth: int) -> None:
        """Walk pairs (low, high, other low, other high, differing bits) of nodes at ``depth`` to the leaves."""
        waiting = [(pairs, depth)]
        while waiting:
            pairs, depth = waiting.pop()
            if pairs.shape[1] > WALKED_TOGETHER:
                waiting += [(pairs[:, at:at + WALKED_TOGETHER], depth) for at in range(0, pairs.shape[1], WALKED_TOGETHER)]
                continue
            low, high, other, end, errors = pairs
            lone = (high - low == 1) & (end - other == 1)
            a, b = low[lone], other[lone]
            near = (a != b) & (np.bitwise_count(self.prints[a] ^ self.prints[b]) <= ERRORS)
            self._link(a[near], b[near])
            low, high, other, end, errors = pairs[:, ~lone]
            if not len(low):
                continue
            middle, cut, itself = self._split(low, high, depth), self._split(other, end, depth), low == other
            below = np.concatenate([
                np.stack([low, middle, other, cut, errors]), np.stack([middle, high, cut, end, errors]),
                np.stack([low, middle, cut, end, errors + 1]),
                np.stack([middle, high, other, cut, errors + 1])[:, ~itself]], axis=1)  # a node with itself: once
            waiting.append((below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= ERRORS)], depth + 1))


def _walk_block(block: pa.Table) -> pa.Table:
    """Links of one block: print, the smallest it is joined to, and how many documents it links to."""
    block = block.combine_chunks()
    prints, copies = block["print"].to_numpy().view(np.uint64), block["copies"].to_numpy()
    order = np.argsort(prints)
    prints, walk = prints[order], Walk(prints[order], copies[order])
    left, right, depth, errors = (block[c][0].as_py() for c in ("a", "b", "depth", "errors"))
    first = int(np.searchsorted(block["node"].to_numpy()[order], max(left, right)))
    ranges = [0, len(prints), 0, len(prints)] if left == right else [0, first, first, len(prints)]
    walk.join(np.array([[x] for x in (*ranges, errors)], np.int64), depth)
    found = np.flatnonzero(walk.links)
    return pa.table({"a": prints[found].view(np.int64), "b": prints[walk.label[found]].view(np.int64), "links": walk.links[found]})


def _prefix(depth: int):
    return F.shiftrightunsigned("print", BITS - depth) if depth else F.lit(0).cast("long")


def node_pairs(prints: DataFrame) -> DataFrame:
    """a, b (node numbers, a <= b), depth and errors of pairs to be walked by one task each."""
    spark = prints.sparkSession
    pairs = spark.createDataFrame([(0, 0, 0, prints.count())], "a long, b long, errors int, held long")
    done, depth = [], 0
    while True:
        small = F.col("held") <= BLOCK
        done.append(pairs.where(small).select("a", "b", F.lit(depth).alias("depth"), "errors"))
        pairs = pairs.where(~small)
        if pairs.isEmpty():
            return stored(_union(done), "blocks")
        depth += STEP
        nodes = stored(prints.groupBy(_prefix(depth).alias("node")).agg(F.count("*").alias("n")), "nodes")
        side = lambda name: nodes.select(F.shiftrightunsigned("node", STEP).alias(name), F.col("node").alias(f"{name}_below"),
                                         F.col("n").alias(f"{name}_n"))
        apart = F.col("errors") + F.bit_count(F.col("a_below").bitwiseXOR(F.col("b_below")).bitwiseAND(F.lit((1 << STEP) - 1)))
        pairs = stored(pairs.join(side("a"), "a").join(side("b"), "b").where("a_below <= b_below").where(apart <= ERRORS)
                       .select(F.col("a_below").alias("a"), F.col("b_below").alias("b"), apart.cast("int").alias("errors"),
                               F.when(F.col("a_below") == F.col("b_below"), F.col("a_n")).otherwise(F.col("a_n") + F.col("b_n"))
                               .alias("held")), "node-pairs")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """a, b, links for distinct fingerprints ``print`` that ``copies`` documents have.

    The pairs (a, b) join all linked fingerprints; ``links`` sums, over the rows
    of ``a``, to the number of documents whose fingerprints it links to.
    """
    blocks = node_pairs(prints)
    depths = [r.depth for r in blocks.select("depth").distinct().collect()]  # at most BITS / STEP + 1
    inputs = []
    for depth in depths:
        here = blocks.where(F.col("depth") == depth)
        sides = here.select(F.col("a").alias("node"), "*").unionByName(here.where("a != b").select(F.col("b").alias("node"), "*"))
        inputs.append(prints.withColumn("node", _prefix(depth)).join(sides, "node"))
    return stored(_union(inputs).groupBy("depth", "a", "b").applyInArrow(
        _walk_block, "a long, b long, links long"), "near-fingerprints")


def simhash_components(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (hexadecimal), component_id and n_links, the other documents within ``ERRORS`` bits: one row per row."""
    keyed = keyed_bytes(docs)
    kind = keyed.schema["doc_id"].dataType.simpleString()
    rows = stored(keyed.select("doc_id", "body").mapInArrow(_fingerprints, f"doc_id {kind}, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    near = near_fingerprints(prints.select("print", "copies"))
    labels = components(near.where("a != b").select("a", "b")).withColumnRenamed("node", "print")
    links = near.groupBy(F.col("a").alias("print")).agg(F.sum("links").alias("links"))
    joined = stored(prints.join(labels, "print", "left").join(links, "print", "left")
                    .select("print", "first_id", F.coalesce("component", "print").alias("component"),
                            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "joined-fingerprints")
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(join_lookup(joined, names, ["component"]).select("print", "component_id", "n_links"), "named-fingerprints")
    return (join_lookup(rows, named, ["print"])
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "n_links"))


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the component of near copies it belongs to."""
    return simhash_components(read(spark, root, "documents"))
