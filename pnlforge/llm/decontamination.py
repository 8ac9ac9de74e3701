"""Benchmark passages in training documents, found with a suffix automaton.

Words are runs of ASCII letters, digits and all other non-ASCII characters,
with A-Z in lower case.  A window is ``window`` consecutive words of an item,
or a whole item that is shorter.  One automaton holds every item's words.
Streaming a document through it gives, after each word, the longest stretch
that also stands in some item; a window ends there if that stretch is as long.

Items are read in blocks of bounded size, one automaton each, so their number
is not limited by a task's memory.  Null texts have no words, and a null item
id is not reported.  Rows are judged one by one; repeated rows get equal
results.  Extra columns are kept unless a result column has their name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.llm.repeats import merged
from pnlforge.llm.tables import read, set_aside, slices, stored

#: Item text in one automaton, which takes some 160 bytes of a worker's memory for each character.
BLOCK_CHARS = 2_000_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: What each UTF-8 byte becomes before texts are split at spaces.
WORD_BYTES = np.frombuffer(_FOLD, np.uint8)


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_FOLD).split() if text else []


class SuffixAutomaton:
    """Every stretch of words of every item; states know the windows that end in them."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = []
        for item, text in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            state = 0
            for code in codes:
                state = self._extend(state, code)
            texts.append((item, codes))
        own = defaultdict(lambda: defaultdict(set))
        for item, codes in texts:
            size, state, matched = min(window, len(codes)), 0, 0
            for code in codes:
                state, matched = self.step(state, matched, code)
                if matched >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    own[at][size].add(item)
        #: For each state, the windows that are suffixes of its stretches: (size, items).
        self.windows: list[list[tuple[int, set]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.windows[state] = [*own[state].items(), *self.windows[self.link[state]]] if state in own else self.windows[self.link[state]]

    def _add(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, code: int) -> int:
        """The state of ``last``'s longest stretch followed by ``code``."""
        known = self.next[last].get(code)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._add(self.length[last] + 1, {}, 0)
        at = last
        while new is not None and at >= 0 and code not in self.next[at]:
            self.next[at][code] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][code]
            if self.length[target] > self.length[at] + 1:
                target = self._split(at, code, target)
            if new is None:
                return target
            self.link[new] = target
        return new

    def _split(self, at: int, code: int, target: int) -> int:
        short = self._add(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = short
        while at >= 0 and self.next[at].get(code) == target:
            self.next[at][code] = short
            at = self.link[at]
        return short

    def step(self, state: int, matched: int, code: int) -> tuple[int, int]:
        """State and length of the longest match after one more word."""
        after = self.next[state].get(code)
        while after is None:
            state = self.link[state]
            if state < 0:
                return 0, 0
            matched = self.length[state]
            after = self.next[state].get(code)
        return after, matched + 1

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(first word, end, items) of every window's occurrence, in order of their ends."""
        state = matched = 0
        for end, code in enumerate(map(self.vocabulary.get, words), 1):
            if code is None:
                state = matched = 0
                continue
            state, matched = self.step(state, matched, code)
            for size, items in self.windows[state]:
                if size <= matched:
                    yield end - size, end, items


def _mark(shared):
    """Adds one block's occurrences to ``spans`` (word positions) and ``item_ids``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in slices(batches):
            table = {name: batch.column(name) for name in batch.schema.names}
            spans, items, sizes, hits = [], [], [], []
            for text, known, found in zip(*(table[c].to_pylist() for c in ("text", "spans", "item_ids"))):
                words = words_of(text)
                found = set(found)
                starts, ends = [s["start"] for s in known], [s["stop"] for s in known]
                for start, end, which in automaton.search(words):
                    starts.append(start)
                    ends.append(end)
                    found |= which
                starts, ends = merged(np.array(starts, np.int64), np.array(ends, np.int64))
                spans.append([{"start": a, "stop": b} for a, b in zip(starts.tolist(), ends.tolist())])
                items.append([i for i in found if i is not None])
                sizes.append(len(words))
                hits.append(int((ends - starts).sum()))
            table |= {"spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                      "item_ids": pa.array(items, table["item_ids"].type),
                      "n_words": pa.array(sizes, pa.int64()), "n_hit": pa.array(hits, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(table.values()), names=list(table))
    return emit


def find_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with n_words, n_hit, ``spans`` of hit words and the ``item_ids`` found; needs a ``text`` column."""
    spark = docs.sparkSession
    items = stored(items.where("text <> ''").select("item_id", "text").distinct(), "items")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    kind = items.schema["item_id"].dataType.simpleString()
    marked = (docs.drop("spans", "item_ids", "n_words", "n_hit")
              .withColumn("spans", F.expr("cast(array() as array<struct<start:long,stop:long>>)"))
              .withColumn("item_ids", F.expr(f"cast(array() as array<{kind}>)"))
              .withColumn("n_words", F.lit(0).cast("long")).withColumn("n_hit", F.lit(0).cast("long")))
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about BLOCK_CHARS
        shared = spark.sparkContext.broadcast(SuffixAutomaton([tuple(r) for r in held], window))
        marked = marked.mapInArrow(_mark(shared), marked.schema)
        if blocks > 1:
            marked = stored(marked, "marked")
    return marked


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text").to_pylist()
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            if spans:
                places, kept, at = [m.span() for m in _WORD.finditer(texts[i])], [], 0
                for span in spans:
                    kept.append(texts[i][at:places[span["start"]][0]])
                    at = places[span["stop"] - 1][1]
                texts[i] = "".join([*kept, texts[i][at:]])
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, most_hit: float = 0.5) -> DataFrame:
    """``docs`` without the words of benchmark windows; texts with more than ``most_hit`` of their words hit go."""
    own, back = set_aside(docs, "spans", "item_ids", "n_words", "n_hit")
    # Stored, so that a task never holds the Python processes of both steps.
    marked = stored(find_items(own, items, window).where("n_hit <= n_words * " + repr(most_hit)), "marked")
    return marked.mapInArrow(_cut, marked.schema).select(*own.columns).withColumnsRenamed(back)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a digest of the items found."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = F.array_sort(F.col("item_ids").cast("array<string>"))
    return (find_items(docs, read(spark, root, "benchmark"))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join(found, ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
