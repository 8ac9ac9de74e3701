"""Near-duplicate documents by order MinHash.

Texts are sequences of words (ASCII letters and digits in lower case, and all
non-ASCII characters).  A k-mer is ``SHINGLE`` consecutive words, labelled with
how often it has occurred before, so repeats count.  Each sketch takes the
``TAKEN`` k-mers with the smallest hashes and keeps them in text order: texts
agree on it when they share k-mers in the same order, as edited copies do.

Texts that agree on a sketch are candidates.  Every member of a bucket is first
compared with its leader, the member that shares most sketches with others: of
separately edited copies, that is the original.  Members that this leaves in
different classes are then compared with each other, all of them.  Most such
pairs are ruled out by counts of their hashed k-mers, which differ by no more
than the k-mers themselves do; large buckets are dealt out in blocks for that.

A pair is linked if at least ``SIMILAR`` of its distinct k-mers are shared.  A
banded alignment proves that for most pairs: each edit changes at most
``SHINGLE`` k-mers on either side.  The others, such as texts with moved
passages, are decided by counting their shared k-mers.

Linked texts form classes.  Equal texts are reduced to one before sketching.
Texts with fewer than ``SHINGLE`` words, null ones too, only match texts with
the same words.  A class is named by its smallest document id; null ids count
as members but never name it.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.llm.components import components
from pnlforge.llm.decontamination import WORD_BYTES
from pnlforge.llm.passage_dedup import word_codes
from pnlforge.llm.repeats import bodies
from pnlforge.llm.rolling import PrefixHashes, mix
from pnlforge.llm.tables import join_lookup, keyed_bytes, read, slices, stored

SHINGLE, SIMILAR = 5, 0.8
SKETCHES, TAKEN = 16, 3
#: Hash ranges in which a text's distinct k-mers are counted, and how many are added up for a first look.
RANGES, FOLDED = 512, 4
#: Keys of candidates that are broadcast at most, some 100 MB; more are joined by a shuffle.
BROADCAST_KEYS = 4_000_000
#: Members of a bucket that one task compares with as many others.
BLOCK = 2000
_SEEDS = np.random.default_rng(8).integers(1, 2**63, SKETCHES, dtype=np.uint64)


def text_words(body: np.ndarray) -> np.ndarray:
    return word_codes(WORD_BYTES[body])


def shingles(codes: np.ndarray) -> np.ndarray:
    at = np.arange(max(0, len(codes) - SHINGLE + 1))
    return PrefixHashes(codes).of(at, at + SHINGLE)


def order_sketches(grams: np.ndarray) -> np.ndarray:
    """One hash for each sketch, of its smallest occurrence-labelled k-mers in text order."""
    by = np.argsort(grams, kind="stable")
    new = np.ones(len(grams), bool)
    new[1:] = grams[by][1:] != grams[by][:-1]
    first = np.flatnonzero(new)
    before = np.empty(len(grams), np.uint64)
    before[by] = np.arange(len(grams)) - np.repeat(first, np.diff(np.append(first, len(grams))))
    labelled = mix(grams + before * np.uint64(0x9FB21C651E98DF25))
    ranked = mix(labelled ^ _SEEDS[:, None])
    taken = min(TAKEN, len(grams))
    chosen = np.sort(np.argpartition(ranked, taken - 1, axis=1)[:, :taken], axis=1)
    out = np.zeros(SKETCHES, np.uint64)
    for place in range(taken):
        out = mix(out + grams[chosen[:, place]])
    return out


def range_counts(distinct: np.ndarray) -> bytes:
    """How many of a text's distinct k-mers fall into each hash range, 255 at most."""
    places = (distinct >> np.uint64(64 - RANGES.bit_length() + 1)).astype(np.int64)
    return np.minimum(np.bincount(places, minlength=RANGES), 255).astype(np.uint8).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = bodies(batch)
        contents, sketches, counts = [], [], []
        for i in range(len(batch)):
            codes = text_words(data[offsets[i]:offsets[i + 1]])
            contents.append(xxhash.xxh3_128_digest(codes.tobytes()))
            grams = shingles(codes)
            sketches.append(order_sketches(grams).view(np.int64) if len(grams) else [])
            distinct = np.unique(grams)
            counts.append((len(distinct), range_counts(distinct)))
        one, two = np.frombuffer(b"".join(contents), np.int64).reshape(-1, 2).T.copy()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_key"), batch.column("doc_id"), pa.array(one), pa.array(two), pa.array(sketches, pa.list_(pa.int64())),
             pa.array([c[0] for c in counts], pa.int64()), pa.array([c[1] for c in counts], pa.binary())],
            names=["row_key", "doc_id", "one", "two", "sketches", "grams", "counts"])


def _extension(a: np.ndarray, b: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` and ``j`` on are equal."""
    length, step = 0, 32
    while True:
        x, y = a[i + length:i + length + step], b[j + length:j + length + step]
        size = min(len(x), len(y))
        differ = x[:size] != y[:size]
        if differ.any():
            return length + int(differ.argmax())
        length += size
        if size < step:
            return length
        step *= 2


def aligns(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions or replacements turn ``a`` into ``b``.

    Only the band of diagonals that so few edits can reach is walked; each
    round finds how far every diagonal gets with one more edit.
    """
    goal = len(b) - len(a)
    if abs(goal) > edits:
        return False
    reach = {0: _extension(a, b, 0, 0)}
    for used in range(edits + 1):
        if reach.get(goal, -1) >= len(a):
            return True
        if used == edits:
            return False
        further = {}
        for d in range(max(-used - 1, -len(a)), min(used + 1, len(b)) + 1):
            i = max(reach.get(d, -2) + 1, reach.get(d - 1, -1), reach.get(d + 1, -2) + 1)
            i = min(i, len(a), len(b) - d)
            if i >= max(0, -d):
                further[d] = i + _extension(a, b, i, i + d)
        reach = further
    return False


def near_copies(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two word sequences share at least ``SIMILAR`` of their distinct k-mers."""
    one = np.unique(shingles(a))
    edits = int((1 - SIMILAR) * len(one) / (SHINGLE * (1 + SIMILAR)) + 1e-9)
    if edits and aligns(a, b, edits):
        return True
    two = np.unique(shingles(b))
    if min(len(one), len(two)) < SIMILAR * max(len(one), len(two)):
        return False
    shared = len(np.intersect1d(one, two, assume_unique=True))
    return shared >= SIMILAR * (len(one) + len(two) - shared) - 1e-9


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 200):
        known: dict[int, np.ndarray] = {}

        def words(key: int, body: bytes) -> np.ndarray:
            if key not in known:
                if len(known) > 100:
                    known.clear()
                known[key] = text_words(np.frombuffer(body, np.uint8))
            return known[key]

        columns = [batch.column(c) for c in ("a", "b", "a_body", "b_body")]
        near = [near_copies(words(a.as_py(), x.as_py()), words(b.as_py(), y.as_py())) for a, b, x, y in zip(*columns)]
        yield pa.RecordBatch.from_arrays(columns[:2], names=["a", "b"]).filter(pa.array(near, pa.bool_()))


def bucket_members(texts: DataFrame) -> DataFrame:
    """band, value, node and leader for every text that shares a sketch."""
    entries = texts.select("node", F.posexplode("sketches").alias("band", "value"))
    sizes = entries.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(entries.join(sizes, ["band", "value"]), "shared-sketches")
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    leaders = (shared.join(weights, "node").groupBy("band", "value")
               .agg(F.max(F.struct("weight", "node")).alias("most")).select("band", "value", F.col("most.node").alias("leader")))
    return stored(shared.drop("n").join(leaders, ["band", "value"]), "bucket-members")


def _compare_block(block: pa.Table) -> pa.Table:
    """Pairs across classes whose k-mer counts leave room for enough shared k-mers."""
    node, component, grams, part = (block.column(c).to_numpy() for c in ("node", "component", "grams", "part"))
    fine = np.frombuffer(b"".join(block.column("counts").to_pylist()), np.uint8).reshape(-1, RANGES).astype(np.int16)
    coarse = fine.reshape(len(fine), -1, FOLDED).sum(axis=2, dtype=np.int16)
    low, high = block.column("i")[0].as_py(), block.column("j")[0].as_py()
    right = np.flatnonzero(part == high)
    found = []
    for x in np.flatnonzero(part == low):
        others = right[component[right] != component[x]]
        if low == high:
            others = others[node[others] > node[x]]
        # Shared k-mers can make up SIMILAR of all only if no more than this many stand in one text alone.
        most = (1 - SIMILAR) / (1 + SIMILAR) * (grams[others] + grams[x]) + 1e-6
        for counts in (grams[:, None], coarse, fine):
            near = np.abs(counts[others] - counts[x]).sum(axis=1) <= most
            others, most = others[near], most[near]
        found.append(np.stack([np.minimum(node[x], node[others]), np.maximum(node[x], node[others])]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def pairs_across(members: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct pairs a < b that share a bucket but no class yet, and may be near copies.

    Leaders were compared with all.  The others of a bucket are split into those
    outside its leader's class, which are compared with everyone, and those in
    it, which need not be compared among themselves.  Both are cut into parts of
    about ``BLOCK``, and each pair of parts is a block.
    """
    placed = (members.where("node != leader").join(labels, "node", "left")
              .join(labels.select(F.col("node").alias("leader"), F.col("component").alias("main")), "leader", "left")
              .select("band", "value", "node", F.coalesce("component", "node").alias("component"),
                      F.coalesce("main", "leader").alias("main"))
              .withColumn("outside", F.col("component") != F.col("main")))
    parts = (placed.groupBy("band", "value")
             .agg(F.count_if("outside").alias("out"), F.count_if(~F.col("outside")).alias("within"))
             .where("out > 0 and out + within > 1")
             .select("band", "value", F.ceil(F.col("out") / BLOCK).alias("p"), F.ceil(F.col("within") / BLOCK).alias("q")))
    spread = F.xxhash64("node", "band")
    part = F.when(F.col("outside"), F.pmod(spread, "p")).otherwise(F.col("p") + F.pmod(spread, F.greatest("q", F.lit(1))))
    partners = F.sequence(F.lit(0).cast("long"), F.when(F.col("outside"), F.col("p") + F.col("q")).otherwise(F.col("p")) - 1)
    blocks = (placed.join(parts, ["band", "value"]).withColumn("part", part).withColumn("with", F.explode(partners))
              .select("band", "value", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"),
                      "part", "node", "component"))
    return (blocks.join(texts.select("node", "grams", "counts"), "node").groupBy("band", "value", "i", "j")
            .applyInArrow(_compare_block, "a long, b long").distinct())


def near_duplicate_classes(docs: DataFrame, keyed_rows: bool = False) -> DataFrame:
    """doc_id, class_id (smallest id of the class) and class_size: one row per document.

    With ``keyed_rows`` also row_key and ``kept``, true for one text of each class.
    """
    key = ["row_key"] if keyed_rows else []
    keyed = keyed_bytes(docs)
    kind = keyed.schema["doc_id"].dataType.simpleString()
    rows = stored(keyed.mapInArrow(_sketch, f"row_key long, doc_id {kind}, one long, two long, sketches array<long>, "
                                            "grams long, counts binary"), "sketches")
    texts = stored(rows.groupBy("one", "two")
                   .agg(F.min("row_key").alias("node"), F.min_by(F.struct("sketches", "grams", "counts"), "row_key").alias("text"))
                   .select("one", "two", "node", "text.*"), "distinct-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        compared = stored(pairs.select(F.col("a").alias("row_key")).union(pairs.select("b")).distinct(), "compared-keys")
        if compared.count() <= BROADCAST_KEYS:  # then the other texts are dropped where they are read
            compared = F.broadcast(compared)
        # Repeated rows share a key; one of them is enough.
        body = stored(keyed.join(compared, "row_key", "left_semi").select("row_key", "body").dropDuplicates(["row_key"]), "compared")
        return stored(pairs.join(body.withColumnsRenamed({"row_key": "a", "body": "a_body"}), "a")
                      .join(body.withColumnsRenamed({"row_key": "b", "body": "b_body"}), "b")
                      .select("a", "b", "a_body", "b_body").mapInArrow(_verify, "a long, b long"), "near-pairs")

    members = bucket_members(texts)
    links = linked(members.where("node != leader")
                   .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
    labels = components(links)
    more = linked(pairs_across(members, labels, texts))
    if not more.isEmpty():
        labels = components(links.unionByName(more))
    joined = texts.select("one", "two", "node").join(labels, "node", "left")
    members = (rows.select("doc_id", "one", "two", *key)
               .join(joined.select("one", "two", F.coalesce("component", "node").alias("component")), ["one", "two"]))
    members = stored(members.select("doc_id", "component", *key), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *key))
    classes = members.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"), first.alias("first"))
    kept = [(F.col("row_key") == F.col("first.row_key")).alias("kept") for _ in key]
    return join_lookup(members, classes, ["component"]).select("doc_id", "class_id", "class_size", *key, *kept)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicate_classes(read(spark, root, "documents"))
