"""Finding windows of symbols that occur more than once, without shipping every window.

Each window of ``width`` symbols picks the smallest-hashed short gram inside it
as its anchor; the choice depends on the window's content alone, so equal
windows pick equal anchors.  Neighbouring windows with one anchor form a run.
Runs are some eighty times fewer than bytes, and most are settled by counting
two hashes: a run whose anchor occurs once holds no repeated window, and a run
whose whole stretch occurs again holds only repeated ones.  What is left, the
runs at the edges of repeated passages, is returned as open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.rolling import PrefixHashes, mix, sliding_min
from pnlforge.llm.tables import stored
from pnlforge.session import scratch

RUN_SCHEMA = "row_key long, lo int, windows int, at int, copies int, anchor long, stretch long"
CHUNK_SYMBOLS = 1 << 18
_POSITION_BITS = np.uint64(24)


class Settled(NamedTuple):
    """``repeated``: row_key, lo, last (window starts, all repeated).
    ``open``: distinct undecided runs and the ones they must be compared with."""
    repeated: DataFrame
    open: DataFrame


def bodies(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a batch's ``body`` column, and the offsets of its rows."""
    column = batch.column("body")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets.astype(np.int64)


def find_runs(codes: np.ndarray, piece: np.ndarray, width: int, gram: int):
    """Runs of windows in concatenated pieces; ``piece`` numbers each symbol's piece.

    Returns piece, first window start, number of windows, anchor position,
    number of equal neighbouring runs merged into one, anchor and stretch hash.
    Windows never cross pieces.
    """
    n = len(codes)
    if n < width:
        return None
    hashes = PrefixHashes(codes)
    starts = np.arange(n - gram + 1)
    grams = hashes.of(starts, starts + gram)
    # The position in the low bits makes the leftmost of equal grams win.
    keyed = (grams >> _POSITION_BITS << _POSITION_BITS) | starts.astype(np.uint64)
    at = (sliding_min(keyed, width - gram + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
    inside = np.flatnonzero(piece[:n - width + 1] == piece[width - 1:])
    if not len(inside):
        return None
    at = at[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1
    lo, hi, at = inside[first], inside[last], at[first]
    anchor = grams[at]
    stretch = mix(hashes.raw(lo, hi + width) ^ (anchor + (hi - lo).astype(np.uint64)))
    # Periodic text yields the same run again and again; keep one with a count.
    fresh = np.ones(len(lo), bool)
    fresh[1:] = (stretch[1:] != stretch[:-1]) | (lo[1:] != hi[:-1] + 1)
    keep = np.flatnonzero(fresh)
    copies = np.diff(np.append(keep, len(lo)))
    return piece[lo[keep]], lo[keep], (hi - lo + 1)[keep], at[keep], copies, anchor[keep], stretch[keep]


def run_emitter(sequences: Callable, width: int, gram: int) -> Callable:
    """A ``mapInArrow`` function from keyed bytes to runs (``RUN_SCHEMA``).

    ``sequences`` yields, for a batch, chunks of (codes, row of each piece,
    first symbol of each piece in its row, length of each piece).
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy(zero_copy_only=False)
            for codes, rows, begins, lengths in sequences(batch, width):
                found = find_runs(codes, np.repeat(np.arange(len(rows)), lengths), width, gram)
                if found is None:
                    continue
                piece, lo, windows, at, copies, anchor, stretch = found
                shift = begins[piece] - (np.cumsum(lengths) - lengths)[piece]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[rows[piece]]), pa.array((lo + shift).astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array((at - lo).astype(np.int32)),
                     pa.array(copies.astype(np.int32)), pa.array(anchor.view(np.int64)),
                     pa.array(stretch.view(np.int64))],
                    names=["row_key", "lo", "windows", "at", "copies", "anchor", "stretch"])
    return emit


def count_runs(keyed: DataFrame, sequences: Callable, width: int, gram: int) -> tuple[DataFrame, DataFrame]:
    """Stored runs whose anchor occurs again, and how often each distinct one of them occurs (``n``), with one place.

    Anchors and stretches are counted with partial aggregation, so a passage in
    a third of all documents reaches the shuffle as one row per task.
    """
    with scratch(keyed.sparkSession):
        runs = stored(keyed.select("row_key", "body").mapInArrow(run_emitter(sequences, width, gram), RUN_SCHEMA), "runs")
        again = (runs.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor"))
        runs = stored(runs.join(again, "anchor", "left_semi"), "shared-runs", hand_on=True)
    stretches = stored(
        runs.groupBy("anchor", "stretch")
        .agg(F.sum("copies").alias("n"), F.min(F.struct("row_key", "lo", "windows", "at")).alias("run")), "stretches")
    return runs, stretches


def undecided(stretches: DataFrame) -> DataFrame:
    """Runs that occur once as a whole, and those they must be compared with: all with such an anchor."""
    anchors = stretches.where("n = 1").select("anchor").distinct()
    return stretches.join(anchors, "anchor", "left_semi").select("anchor", "n", "run.*")


def settle(keyed: DataFrame, sequences: Callable, width: int, gram: int) -> Settled:
    """Decide every run that two hash counts can decide; see the module text."""
    runs, stretches = count_runs(keyed, sequences, width, gram)
    repeated = (runs.join(stretches.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi")
                .select("row_key", "lo", (F.col("lo") + F.col("windows") * F.col("copies") - 1).alias("last")))
    return Settled(repeated, undecided(stretches))


def cut(codes: np.ndarray, width: int, limit: int = CHUNK_SYMBOLS) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a long sequence that overlap so that each window lies in exactly one."""
    for begin in range(0, max(len(codes) - width + 1, 1), limit):
        yield begin, codes[begin:begin + limit + width - 1]


def with_runs(keyed: DataFrame, runs: DataFrame) -> DataFrame:
    """Texts that have such runs, each with its runs as one array."""
    fields = [c for c in runs.columns if c != "row_key"]
    return keyed.join(runs.groupBy("row_key").agg(F.collect_list(F.struct(*fields)).alias("runs")), "row_key")


def compare_windows(keyed: DataFrame, runs: DataFrame, codes_of: Callable, width: int) -> DataFrame:
    """Decide undecided runs window by window: row_key, lo, last of each run's repeated windows.

    Windows of a run all hold its anchor, so the first and last repeated one
    tell which symbols the repeated ones cover.  Windows are counted by two
    64-bit hashes with partial aggregation; no group of equal ones is gathered.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bodies(batch)
            out = []
            for i, (key, held) in enumerate(zip(batch.column("row_key").to_pylist(), batch.column("runs").to_pylist())):
                codes = codes_of(data[offsets[i]:offsets[i + 1]])
                one, two = PrefixHashes(codes), PrefixHashes(mix(codes))
                lo = np.array([r["lo"] for r in held])
                size = np.array([r["windows"] for r in held])
                run = np.repeat(lo, size)
                at = run + np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
                out.append((np.full(len(run), key), run, at, np.repeat([r["n"] for r in held], size),
                            one.of(at, at + width), two.of(at, at + width)))
            if out:
                key, run, at, n, one, two = map(np.concatenate, zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(run.astype(np.int32)), pa.array(at.astype(np.int32)), pa.array(n),
                     pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                    names=["row_key", "run", "at", "n", "one", "two"])

    windows = with_runs(keyed, runs).mapInArrow(emit, "row_key long, run int, at int, n long, one long, two long")
    again = windows.groupBy("one", "two").agg(F.sum("n").alias("n")).where("n > 1").select("one", "two")
    return (windows.join(again, ["one", "two"], "left_semi").groupBy("row_key", "run")
            .agg(F.min("at").alias("lo"), F.max("at").alias("last")).select("row_key", "lo", "last"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open intervals as sorted, separate intervals."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return starts[first], reach[np.append(first[1:], len(starts)) - 1]


def by_row(windows: DataFrame) -> DataFrame:
    """All repeated window ranges of a row in two arrays, bounded by its own length."""
    return (windows.groupBy("row_key")
            .agg(F.collect_list(F.struct("lo", "last")).alias("ranges"))
            .select("row_key", F.col("ranges.lo").alias("lo"), F.col("ranges.last").alias("last")))
