"""Removal of byte passages that occur more than once in a corpus.

A byte goes if a string of ``width`` bytes covering it also starts anywhere
else, in the same text or another.  Most of the corpus is settled by counting
anchors (see ``repeats``).  At the edges of repeated passages the exact extent
matters; there, the text on both sides of each anchor is sorted as suffixes.
Comparisons find the common extension by binary search over prefix polynomial
hashes, so each takes logarithmic time; a mergesort orders the suffixes, and
the extensions of sorted neighbours are verified byte by byte.

Null texts count as empty; texts shorter than ``width`` keep everything.
Repeated rows count as repeated text.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.llm.repeats import (CHUNK_SYMBOLS, bodies, by_row, compare_windows, cut, merged, settle, with_runs)
from pnlforge.llm.rolling import PrefixHashes, byte_codes
from pnlforge.llm.tables import keyed_bytes, read

GRAM = 40
#: Anchors with more distinct surroundings than this are compared by counting window hashes.
SORTED_TOGETHER = 20_000
#: Smaller groups are sorted together up to about this many contexts, which bounds a task's memory.
SORT_CHUNK = 4_000


def byte_sequences(batch: pa.RecordBatch, width: int):
    """Chunks of about ``CHUNK_SYMBOLS`` bytes made of whole texts or pieces of long ones."""
    data, offsets = bodies(batch)
    held, size = [], 0

    def chunk():
        rows, begins, pieces = zip(*held)
        return byte_codes(np.concatenate(pieces)), np.array(rows), np.array(begins), np.array([len(p) for p in pieces])

    for row in range(len(offsets) - 1):
        for begin, piece in cut(data[offsets[row]:offsets[row + 1]], width):
            held.append((row, begin, piece))
            size += len(piece)
            if size >= CHUNK_SYMBOLS:
                yield chunk()
                held, size = [], 0
    if size:
        yield chunk()


class Suffixes:
    """Suffixes of one buffer, compared by common extension up to their own ends."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends = data, starts, ends
        self.hashes = PrefixHashes(byte_codes(data))
        self.step = 1 << max(0, int((ends - starts).max(initial=1)).bit_length() - 1)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes ``a`` and ``b``, by binary search."""
        i, j = self.starts[a], self.starts[b]
        most = np.minimum(self.ends[a] - i, self.ends[b] - j)
        found, step = np.zeros(len(i), np.int64), self.step
        while step:
            longer = found + step
            tried = np.minimum(longer, most)
            equal = (longer <= most) & (self.hashes.raw(i, i + tried) == self.hashes.raw(j, j + tried))
            found = np.where(equal, longer, found)
            step >>= 1
        return found

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        length = self.common(a, b)
        i, j = self.starts[a] + length, self.starts[b] + length
        a_ends, b_ends = i >= self.ends[a], j >= self.ends[b]
        last = len(self.data) - 1
        smaller = self.data[np.minimum(i, last)] < self.data[np.minimum(j, last)]
        return np.where(a_ends | b_ends, a_ends & (~b_ends | or_equal), smaller)

    def order(self) -> np.ndarray:
        """Mergesort of all suffixes; every element finds its rank in the neighbouring run at once."""
        count = len(self.starts)
        order, place, size = np.arange(count), np.arange(count), 1
        while size < count:
            run = place // size
            right = run % 2 == 1
            low = np.minimum(np.where(right, run - 1, run + 1) * size, count)
            begin, high = low.copy(), np.minimum(low + size, count)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                earlier = self.before(order[middle], order[open_], right[open_])
                low[open_[earlier]] = middle[earlier] + 1
                high[open_[~earlier]] = middle[~earlier]
            target = run // 2 * 2 * size + place - run * size + low - begin
            merged_order = np.empty_like(order)
            merged_order[target] = order
            order, size = merged_order, size * 2
        return order

    def verified(self, order: np.ndarray, depth: int) -> np.ndarray:
        """Common extension of sorted neighbours up to ``depth``, read from the bytes themselves."""
        out = np.zeros(len(order), np.int64)
        for part in range(1, len(order), 4096):
            a, b = order[part - 1:part + 4095], order[part:part + 4096]
            a = a[:len(b)]
            i, j = self.starts[a], self.starts[b]
            most = np.minimum(np.minimum(self.ends[a] - i, self.ends[b] - j), depth)
            along = np.arange(depth)
            last = len(self.data) - 1
            differs = (self.data[np.minimum(i[:, None] + along, last)] != self.data[np.minimum(j[:, None] + along, last)])
            differs |= along >= most[:, None]
            out[part:part + len(b)] = np.where(differs.any(axis=1), differs.argmax(axis=1), depth)
        return out


def repeated_offsets(contexts: list[bytes], at: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context, how far before its anchor its first and last repeated window start.

    A window starting ``o`` bytes before the anchor equals another one when the
    texts agree on ``o`` bytes to the left and ``width - o`` to the right; both
    are classes of neighbours in sorted order.  (-1, width) means none.
    """
    sizes = np.array([len(c) for c in contexts])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.frombuffer(b"".join(contexts), np.uint8)
    right = Suffixes(data, starts + at, ends)
    left = Suffixes(data[::-1].copy(), len(data) - (starts + at), len(data) - starts)
    right_order, left_order = right.order(), left.order()
    right_common, left_common = right.verified(right_order, width), left.verified(left_order, width)
    far, near = np.full(len(sizes), -1), np.full(len(sizes), width)
    right_class, left_class = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for o in range(width - gram + 1):
        right_class[right_order] = np.cumsum(right_common < width - o)
        left_class[left_order] = np.cumsum(left_common < o)
        held = np.flatnonzero((at >= o) & (sizes - at >= width - o))
        if len(held) < 2:
            continue
        both = right_class[held] * (len(sizes) + 1) + left_class[held]
        by = np.argsort(both, kind="stable")
        same = both[by][1:] == both[by][:-1]
        again = held[by[np.append(same, False) | np.append(False, same)]]
        far[again] = o
        near[again] = np.minimum(near[again], o)
    return far, near


def _contexts(width: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bodies(batch)
            out = [(r["anchor"], key, r["lo"], r["at"],
                    data[offsets[i] + r["lo"]:offsets[i] + r["lo"] + r["windows"] - 1 + width].tobytes())
                   for i, (key, runs) in enumerate(zip(batch.column("row_key").to_pylist(), batch.column("runs").to_pylist()))
                   for r in runs]
            if out:
                anchor, key, lo, at, context = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), pa.array(key, pa.int64()), pa.array(lo, pa.int32()),
                     pa.array(at, pa.int32()), pa.array(context, pa.binary())],
                    names=["anchor", "row_key", "lo", "at", "context"])
    return emit


def _sort_groups(width: int, gram: int):
    """Sort contexts chunk by chunk; an anchor's contexts are never parted."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        lo, at = table["lo"].to_numpy().astype(np.int64), table["at"].to_numpy().astype(np.int64)
        far, near = repeated_offsets(table["context"].to_pylist(), at, width, gram)
        hit = far >= 0
        return pa.RecordBatch.from_arrays(
            [pa.array(table["row_key"].to_numpy()[hit]), pa.array((lo + at - far)[hit].astype(np.int32)),
             pa.array((lo + at - near)[hit].astype(np.int32))], names=["row_key", "lo", "last"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, new]) if held is not None else new
            anchors = held["anchor"].to_numpy()
            if len(anchors) >= SORT_CHUNK and anchors[0] != anchors[-1]:
                whole = int(np.searchsorted(anchors, anchors[-1]))
                yield solve(held.slice(0, whole))
                held = held.slice(whole).combine_chunks()
        if held is not None and len(held):
            yield solve(held)
    return emit


def _strip(width: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bodies(batch)
            kept, removed, spans = [], [], []
            for i, (lo, last) in enumerate(zip(batch.column("lo").to_pylist(), batch.column("last").to_pylist())):
                body = data[offsets[i]:offsets[i + 1]]
                starts, ends = merged(np.array(lo or [], np.int64), np.array(last or [], np.int64) + width)
                stay = np.ones(len(body), bool)
                for a, b in zip(starts, ends):
                    stay[a:b] = False
                kept.append(body[stay].tobytes())
                removed.append(len(body) - len(kept[-1]))
                spans.append(len(starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return emit


def remove_repeated_substrings(docs: DataFrame, width: int = 200) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept``, the bytes left."""
    gram = max(1, min(GRAM, width // 2))
    keyed = keyed_bytes(docs)
    settled = settle(keyed, byte_sequences, width, gram)
    crowded = settled.open.groupBy("anchor").count().where(F.col("count") > SORTED_TOGETHER).select("anchor")
    contexts = with_runs(keyed, settled.open.join(crowded, "anchor", "left_anti")).mapInArrow(
        _contexts(width), "anchor long, row_key long, lo int, at int, context binary")
    edges = (contexts.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_sort_groups(width, gram), "row_key long, lo int, last int"))
    counted = compare_windows(keyed, settled.open.join(crowded, "anchor", "left_semi"), byte_codes, width)
    ranges = by_row(settled.repeated.unionByName(edges).unionByName(counted))
    return keyed.join(ranges, "row_key", "left").mapInArrow(
        _strip(width), docs.select("doc_id").schema.add("n_bytes", "long").add("n_removed", "long")
        .add("n_spans", "long").add("kept", "binary"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Documents without byte passages of 200 or more that occur elsewhere, as counts and a digest."""
    return (remove_repeated_substrings(read(spark, root, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
