"""Removal of word passages that occur more than once, on a compacted de Bruijn graph.

``width - 1`` consecutive words are a node and ``width`` words an edge, so an
edge met twice is a repeated passage.  One row per edge would multiply the
corpus, so edges leave a task as pieces of paths: neighbouring edges that share
their anchor words.  A piece that occurs again is part of the graph.

Two pieces meet at a node, the ``width - 1`` words that both hold.  Where every
place of one piece is followed by the other, and every place of the other is
preceded by the first, the node does not branch.  Joins link such pieces and
double their reach until whole paths are compacted.  A path keeps its source
coordinates, and is removed only where a digest of its words there is found at
another place too.  Pieces that occur once as a whole may still share edges with
others, at the ends of passages; they are opened into single edges, which are
compared in the same way.

Null texts have no words; texts of fewer than ``width`` words keep everything.
Repeated rows count as repeated passages.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pnlforge.llm.repeats import CHUNK_SYMBOLS, bodies, by_row, count_runs, cut, merged, undecided, with_runs
from pnlforge.llm.rolling import PrefixHashes, byte_codes
from pnlforge.llm.tables import join_lookup, keyed_bytes, read, slices, stored
from pnlforge.session import scratch

ANCHOR_WORDS = 6
#: Pieces and edges that make up this share of all are joined without gathering them.
FREQUENT = 0.01
PIECE = ["anchor", "stretch"]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_codes(data: np.ndarray, offsets: np.ndarray | None = None):
    """One 64-bit code per word; with ``offsets``, also the number of words per text."""
    ends_of_texts = np.array([len(data)]) if offsets is None else offsets[1:]
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    bounds = ends_of_texts[(ends_of_texts > 0) & (ends_of_texts < len(data))]
    first[bounds] = inside[bounds]
    last[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = PrefixHashes(byte_codes(data)).of(starts, ends)
    if offsets is None:
        return codes
    return codes, np.diff(np.searchsorted(starts, offsets))


def word_sequences(batch: pa.RecordBatch, width: int):
    """Chunks of whole texts as word codes; very long texts are cut into overlapping pieces."""
    data, offsets = bodies(batch)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + 4 * CHUNK_SYMBOLS, side="right")) - 1)
        codes, counts = word_codes(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        if len(codes) <= 2 * CHUNK_SYMBOLS:
            yield codes, np.arange(row, stop), np.zeros(stop - row, np.int64), counts
        else:
            ends = np.cumsum(counts)
            for i, end in enumerate(ends):
                for begin, piece in cut(codes[end - counts[i]:end], width):
                    yield piece, np.array([row + i]), np.array([begin]), np.array([len(piece)])
        row = stop


def graph_pieces(runs: DataFrame, stretches: DataFrame) -> DataFrame:
    """Every place of a repeated piece, with the pieces that meet it there: ``before`` and ``after``.

    A piece repeated right behind itself (``copies``) is a loop and meets nothing.
    """
    places = (join_lookup(runs, stretches.where("n > 1").select(*PIECE), PIECE, "left_semi", FREQUENT)
              .select("row_key", "lo", "windows", "copies", *PIECE).distinct())
    in_text = Window.partitionBy("row_key").orderBy("lo")
    single, end = F.col("copies") == 1, F.col("lo") + F.col("windows")

    def met(side, touches: Column) -> Column:
        return F.when(single & side(F.col("copies")).over(in_text).eqNullSafe(1) & touches, side(F.struct(*PIECE)).over(in_text))

    return stored(places.withColumns({"before": met(F.lag, F.lag(end).over(in_text) == F.col("lo")),
                                      "after": met(F.lead, F.lead("lo").over(in_text) == end)}), "graph-pieces")


def compacted_paths(pieces: DataFrame) -> DataFrame:
    """Every place of a path without branches: row_key, lo, windows (edges), copies.

    Links lead from a piece to the one before it.  Each round follows the link of
    the piece reached so far, so a path of n pieces is compacted in log n rounds.
    No path is a ring, as every place of a piece would need another one behind it.
    """
    def only(side: str, part: str) -> Column:
        at = f"{side}.{part}"
        return F.when((F.count(side) == F.count("*")) & (F.min(at) == F.max(at)), F.min(at)).alias(f"{side}_{part}")

    nodes = stored(pieces.groupBy(*PIECE).agg(F.min("windows").alias("windows"),
                                              *(only(side, part) for side in ("before", "after") for part in PIECE)), "graph-nodes")
    ahead = nodes.select(*(F.col(part).alias(f"before_{part}") for part in PIECE),
                         *(F.col(f"after_{part}").alias(part) for part in PIECE), F.col("windows").cast("long").alias("ahead"))
    links = stored(nodes.join(ahead, [*(f"before_{part}" for part in PIECE), *PIECE])
                   .select(*PIECE, "windows", *(F.col(f"before_{part}").alias(f"to_{part}") for part in PIECE), "ahead"), "graph-links")
    moved = not links.isEmpty()
    while moved:
        further = links.select(*(F.col(part).alias(f"to_{part}") for part in PIECE),
                               *(F.col(f"to_{part}").alias(f"far_{part}") for part in PIECE), F.col("ahead").alias("beyond"))
        links = stored(links.join(further, [f"to_{part}" for part in PIECE], "left")
                       .select(*PIECE, "windows", *(F.coalesce(f"far_{part}", f"to_{part}").alias(f"to_{part}") for part in PIECE),
                               (F.col("ahead") + F.coalesce("beyond", F.lit(0))).alias("ahead"), "beyond"), "graph-links")
        moved = not links.where("beyond is not null").isEmpty()
        links = links.drop("beyond")
    starts = (links.groupBy(*(F.col(f"to_{part}").alias(part) for part in PIECE))
              .agg(F.max(F.col("ahead") + F.col("windows")).cast("int").alias("whole")))
    inside = links.select(*PIECE, F.lit(0).alias("whole"))
    return (join_lookup(pieces, starts.unionByName(inside), PIECE, "left", FREQUENT).where("whole is null or whole > 0")
            .select("row_key", "lo", F.coalesce("whole", "windows").alias("windows"), "copies"))


def _digests(width: int):
    """Digests of the words of each path, and of each edge of an opened piece (``copies`` 0)."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            found, digests = [], []
            for key, body, runs in zip(*(batch.column(c).to_pylist() for c in ("row_key", "body", "runs"))):
                words = body.split()
                text = memoryview(b" ".join(words))
                begins = np.cumsum([0, *(len(word) + 1 for word in words)]).tolist()
                for run in runs:
                    lo, windows, copies, n = run["lo"], run["windows"], run["copies"], run["n"]
                    if not copies:
                        found += [(key, lo, at, at, n) for at in range(lo, lo + windows)]
                        digests += [xxhash.xxh3_128_digest(text[begins[at]:begins[at + width] - 1]) for at in range(lo, lo + windows)]
                        continue
                    span = words[lo:lo + windows * copies + width - 1] if copies > 1 else ()
                    loops = copies > 1 and span[windows:] == span[:-windows]
                    found.append((key, lo, lo, lo + windows * copies - 1, copies if loops else 1))
                    digests.append(xxhash.xxh3_128_digest(text[begins[lo]:begins[lo + windows + width - 1] - 1]))
            if found:
                key, run, lo, last, n = np.array(found, np.int64).T
                one, two = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), *(pa.array(x.astype(np.int32)) for x in (run, lo, last)), pa.array(n), pa.array(one), pa.array(two)],
                    names=["row_key", "run", "lo", "last", "n", "one", "two"])
    return emit


def verified(keyed: DataFrame, spans: DataFrame, width: int) -> DataFrame:
    """row_key, lo, last: the edges of ``spans`` whose words are found at another place as well."""
    read_words = stored(with_runs(keyed, spans).mapInArrow(
        _digests(width), "row_key long, run int, lo int, last int, n long, one long, two long"), "span-digests")
    again = read_words.groupBy("one", "two").agg(F.sum("n").alias("n")).where("n > 1").select("one", "two")
    return (join_lookup(read_words, again, ["one", "two"], "left_semi", FREQUENT).groupBy("row_key", "run")
            .agg(F.min("lo").alias("lo"), F.max("last").alias("last")).select("row_key", "lo", "last"))


def _strip(width: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for body, lo, last in zip(batch.column("body").to_pylist(), batch.column("lo").to_pylist(),
                                      batch.column("last").to_pylist()):
                words = body.split()
                counts.append(len(words))
                stay, at = [], 0
                for a, b in zip(*merged(np.array(lo or [], np.int64), np.array(last or [], np.int64) + width)):
                    stay += words[at:a]
                    at = b
                stay += words[at:]
                removed.append(len(words) - len(stay))
                kept.append(b" ".join(stay).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])
    return emit


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``text``, the kept words joined by a space."""
    keyed = keyed_bytes(docs)
    with scratch(docs.sparkSession):
        runs, stretches = count_runs(keyed, word_sequences, width, max(1, min(ANCHOR_WORDS, width // 2)))
        opened = undecided(stretches).select("row_key", "lo", "windows", F.lit(0).alias("copies"), "n")
        paths = compacted_paths(graph_pieces(runs, stretches)).withColumn("n", F.lit(1).cast("long"))
        ranges = stored(by_row(verified(keyed, paths.unionByName(opened), width)), "repeated-ranges", hand_on=True)
    return keyed.join(ranges, "row_key", "left").mapInArrow(
        _strip(width), docs.select("doc_id").schema.add("n_words", "long").add("n_removed", "long").add("text", "string"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 35 or more words that occur elsewhere, as counts and a digest."""
    return (remove_repeated_passages(read(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
