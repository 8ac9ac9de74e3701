"""Packing documents into training sequences, planned on a histogram of lengths.

A document's token ids end with an end marker.  Only documents longer than a
sequence are cut, into full sequences behind a possibly shorter first piece.
How many pieces have each length is all that best-fit packing needs to know:
the plan treats equal lengths together, so its size and time depend on the
sequence length, never on the corpus.  It says which slots the first, second,
... piece of a length takes, and pieces join it on their rank within their
length.  Ranks are counted in blocks, so a very common length is not ranked by
one task.

Null texts count as empty and hold the end marker alone.  A repeated row is
packed again.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pnlforge.llm.tables import read, stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER = "byte_bpe_50k"
END_ID = 2
#: Words up to this length are remembered, and at most so many; longer ones rarely come again.
CACHED_CHARS, CACHED_WORDS = 24, 400_000
_BROKEN_BEFORE_SPACE = re.compile(r"\s ")


class WordTokens(dict):
    """Token ids, as bytes, of a word with the space before it; filled when a word is first met.

    The vocabulary never joins text across the start of a space that follows
    other text, so a text's ids are those of its words in a row.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, f"{TOKENIZER}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, f"{TOKENIZER}.json"), encoding="utf-8") as file:
            special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        self.special = list(special)
        self.encoding = tiktoken.Encoding(TOKENIZER, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __missing__(self, word: str) -> bytes:
        ids = array("H", self.encoding.encode_ordinary(" " + word)).tobytes()
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u2").tobytes()

    def ids(self, text: str) -> bytes:
        if _BROKEN_BEFORE_SPACE.search(text) or any(token in text for token in self.special):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


_loaded: dict[str, WordTokens] = {}


def _pieces(folder: str, capacity: int, checksums: bool):
    """Cut each text's ids; runs once per worker process and keeps the word cache."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if folder not in _loaded:
            _loaded[folder] = WordTokens(folder)
        words, end = _loaded[folder], np.array([END_ID], "<u2").tobytes()
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                out = []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    ids = (words.ids(text) if text else b"") + end
                    first = (len(ids) // 2 - 1) % capacity + 1
                    cuts = [0, *range(2 * first, len(ids) + 1, 2 * capacity)]
                    out += [(row, piece, a // 2, (b - a) // 2, ids[a:b]) for piece, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                row, piece, start, length, ids = zip(*out)
                ids = pa.array([zlib.crc32(np.frombuffer(i, "<u2").astype("<u4")) for i in ids], pa.int64()) if checksums else pa.array(ids, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), ids], names=["doc_id", "piece", "start", "length", "ids"])
    return emit


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths.

    Each slot range (length, first_rank, end_rank, each, sequence, offset) says:
    pieces of this length from first_rank on go ``each`` to a sequence, from
    ``sequence`` on, starting at ``offset``.
    """
    slots, free, rooms, opened = [], {}, [], 0  # free: room left -> ranges of sequences; rooms: its keys, sorted
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            each = room // length
            if at < len(rooms):
                first, count = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                first, count = opened, -(-left // each)
                opened += count
            full = min(count, left // each)
            last = left - full * each if full < count else 0  # pieces in one more, partly filled sequence
            taken = full * each + last
            slots.append((length, rank, rank + taken, each, first, capacity - room))
            for start, number, rest in ((first, full, room - each * length), (first + full, int(last > 0), room - last * length),
                                        (first + full + (last > 0), count - full - (last > 0), room)):
                if number and rest:
                    if rest not in free:
                        free[rest] = []
                        insort(rooms, rest)
                    free[rest].append((start, number))
            rank, left = rank + taken, left - taken
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of known ``length`` (at most ``capacity``)."""
    spark = pieces.sparkSession
    ranked_in = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(ranked_in)))
    blocks = stored(pieces.groupBy("length", "block").count(), "length-counts")
    histogram = {r.length: r.n for r in blocks.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # <= capacity rows
    slots = spark.createDataFrame(
        plan_slots(histogram, capacity),
        "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long")
    slots = slots.groupBy("length").agg(F.collect_list(F.struct(*slots.columns[1:])).alias("slots"))
    before = blocks.select("length", "block", (F.sum("count").over(
        Window.partitionBy("length").orderBy("block")) - F.col("count")).alias("before"))
    ranked = (pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece")) - 1)
              .join(before, ["length", "block"]).withColumn("rank", F.col("rank") + F.col("before"))
              .join(F.broadcast(slots), "length")
              .withColumn("slot", F.filter("slots", lambda s: (F.col("rank") >= s.first_rank) & (F.col("rank") < s.end_rank))[0])
              .withColumn("rank", F.col("rank") - F.col("slot.first_rank")))
    return (ranked.withColumn("sequence_id", F.expr("slot.first_sequence + rank div slot.each"))
            .withColumn("offset", F.expr("slot.first_offset + rank % slot.each * length"))
            .drop("block", "rank", "before", "slots", "slot"))


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, checksums: bool = False) -> DataFrame:
    """doc_id, piece, start, length, ids: every document's ids, cut to fit; stored, so made only once.

    ``ids`` holds little-endian unsigned 16-bit numbers, which is all that the
    vocabulary needs, or with ``checksums`` the CRC-32 of the ids in 32 bits.
    """
    schema = docs.select("doc_id").schema.add("piece", "integer").add("start", "long").add("length", "long")
    schema = schema.add("ids", "long" if checksums else "binary")
    return stored(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_dir, capacity, checksums), schema), "pieces")


def _widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2").astype("<u4")
        ends = np.concatenate([[0], np.cumsum(4 * batch.column("length").to_numpy())]).astype(np.int32)
        at = batch.schema.get_field_index("ids")
        yield batch.set_column(at, "ids", pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(ids)]))


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024) -> DataFrame:
    """All pieces with their ids, as little-endian unsigned 32-bit numbers, and their place: ``sequence_id`` and ``offset``."""
    packed = pack(token_pieces(docs, tokenizer_dir, capacity), capacity)
    return packed.mapInArrow(_widen, packed.schema)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, with a checksum for each piece's ids."""
    pieces = token_pieces(read(spark, root, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"], checksums=True)
    return (pack(pieces.withColumnRenamed("ids", "ids_crc32"), 1024)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
