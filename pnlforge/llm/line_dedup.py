"""Removal of lines that many documents share, with an index of sorted runs.

Lines are compared without surrounding white space and in lower case (ASCII
only).  A line of at least ``min_chars`` code points found in ``min_docs``
documents or more stays only in the document with the largest id.

Documents arrive in batches, largest ids first, so the first holder of a line is
the one that keeps it.  The index is a set of sorted runs: for each line hash the
number of holders, the largest id, and the smallest and largest key of its rows.
Each batch is merged with the runs.  That settles its own lines at once; a line
that only now has enough holders also goes from its one earlier holder that was
still undecided, which the runs name.  Lines that were settled before add nothing
to the index; the others form the batch's own run.  When a level holds
``FANOUT`` runs they are merged into one of the next level, so a growing index is
rewritten only a logarithmic number of times.

Ids are numbers.  Null or empty texts are one empty line.  A null id ranks before
all others.  Each row counts as a document.  Other columns are ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.llm.tables import join_lookup, keyed_bytes, read, stored

FANOUT = 3
_WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's comparable form; None if it is too short to count."""
    line = line.strip(_WHITE_SPACE)
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


class SortedRuns:
    """Runs of (one, two, docs, last, low, high), levelled; a key may stand in several runs until they are merged."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def entries(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, run: DataFrame, level: int = 0) -> None:
        """Take in a stored run, and merge its level when that is full."""
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            merged = (reduce(DataFrame.unionByName, full).groupBy("one", "two")
                      .agg(F.sum("docs").alias("docs"), F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high")))
            self.add(stored(merged.sortWithinPartitions("one", "two"), "line-run"), level + 1)


def _by_descending_id(docs: DataFrame, lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """The lines in about equal batches; all rows of an id are in the same one."""
    places = [i / batches for i in range(1, batches)]
    bounds = docs.select(F.percentile_approx("doc_id", places)).first()[0] if places else None
    rest = F.lit(True)
    for bound in sorted(set(bounds or []), reverse=True):
        yield lines.where(rest & (F.col("doc_id") >= bound))
        rest = (F.col("doc_id") < bound) | F.col("doc_id").isNull()
    yield lines.where(rest)


def _merge_batch(lines: DataFrame, runs: list[DataFrame]) -> DataFrame:
    """For each line hash of a batch: its holders there (docs, low, high) and in the runs (before, ...)."""
    none = F.lit(None).cast("long")
    new = lines.select("one", "two", F.col("doc_id").alias("last"), F.lit(1).cast("long").alias("docs"), F.col("row_key").alias("low"),
                       F.col("row_key").alias("high"), F.lit(0).cast("long").alias("before"), none.alias("low_before"), none.alias("high_before"))
    known = [run.select("one", "two", "last", F.lit(0).cast("long").alias("docs"), none.alias("low"), none.alias("high"),
                        F.col("docs").alias("before"), F.col("low").alias("low_before"), F.col("high").alias("high_before")) for run in runs]
    return (reduce(DataFrame.unionByName, known, new).groupBy("one", "two")
            .agg(F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("docs", "before")),
                 *(F.min(c).alias(c) for c in ("low", "low_before")), *(F.max(c).alias(c) for c in ("high", "high_before")))
            .where("docs > 0"))


def _keys(min_chars: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{line_key(line, min_chars) for line in body.split(b"\n")} - {None}
                     for body in batch.column("body").to_pylist()]
            hashes = np.frombuffer(b"".join(k for keys in found for k in keys), np.int64).reshape(-1, 2)
            rows = pa.array(np.repeat(np.arange(len(found)), [len(keys) for keys in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(rows), batch.column("doc_id").take(rows),
                 pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy())], names=["row_key", "doc_id", "one", "two"])
    return emit


def _strip(min_chars: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for body, gone in zip(batch.column("body").to_pylist(), batch.column("gone").to_pylist()):
                lines = body.split(b"\n")
                before.append(len(lines))
                if gone:
                    gone = {struct.pack("=qq", key["one"], key["two"]) for key in gone}
                    lines = [x for x in lines if line_key(x, min_chars) not in gone]
                dropped.append(before[-1] - len(lines))
                texts.append(b"\n".join(lines).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(before, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(texts, pa.string())], names=["doc_id", "n_lines", "n_dropped", "text"])
    return emit


def remove_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and ``text`` without the shared lines.

    ``min_docs`` is 2 or 3: the runs name no more than one undecided holder of a line.
    """
    if min_docs not in (2, 3):
        raise ValueError("min_docs must be 2 or 3")
    keyed = keyed_bytes(docs)
    ids = docs.select("doc_id").schema
    lines = stored(keyed.mapInArrow(_keys(min_chars), f"row_key long, doc_id {ids[0].dataType.simpleString()}, one long, two long"),
                   "lines")
    runs, dropped = SortedRuns(), []
    for batch in _by_descending_id(docs, lines, batches):
        merged = stored(_merge_batch(batch, runs.entries()).sortWithinPartitions("one", "two"), "line-run")
        runs.add(merged.where(F.col("before") < min_docs).select("one", "two", "docs", "last", "low", "high"))
        shared = merged.where(F.col("docs") + F.col("before") >= min_docs)
        dropped.append(join_lookup(batch, shared.select("one", "two", "last"), ["one", "two"]).select("row_key", "one", "two", "last"))
        # Two earlier holders are the one that keeps the line and the undecided one; their ids tell them apart below.
        dropped.append(shared.where((F.col("before") > 1) & (F.col("before") < min_docs))
                       .select(F.explode(F.array("low_before", "high_before")).alias("row_key"), "one", "two", "last"))
    gone = (reduce(DataFrame.unionByName, dropped).groupBy("row_key")
            .agg(F.collect_set(F.struct("one", "two", "last")).alias("gone")))
    elsewhere = F.filter("gone", lambda line: ~line["last"].eqNullSafe(F.col("doc_id")))
    return (keyed.join(gone, "row_key", "left").select("doc_id", "body", elsewhere.alias("gone"))
            .mapInArrow(_strip(min_chars), ids.add("n_lines", "long").add("n_dropped", "long").add("text", "string")))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines that three or more share, as counts and a digest."""
    return (remove_shared_lines(read(spark, root, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
