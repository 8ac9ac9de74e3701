"""Credentials in texts: three fixed forms, and formats learned from them.

The fixed forms are assignments to a telling name (``assign``), access keys
(``access``) and long hexadecimal strings (``hex``).  Their values, and ordinary
tokens, are samples of a format.  For each, a prefix tree of character classes is
built, and states whose continuations are statistically compatible are merged
until a small probabilistic automaton is left.  A tree of random characters says
little about where values end, so their lengths are learned beside it.  Every token of at least ``TOKEN_CHARS`` characters is then scored: if
a credential format explains it much better than ordinary tokens do, it is
reported as ``format``, unless it overlaps a fixed form.

The automata are learned from at most ``SAMPLE`` distinct values a kind, taken by
hash from those of up to ``LONGEST`` characters.  A few examples are enough, as all
probabilities are smoothed.  Null texts count as empty.  Positions are code
points.  Repeated rows get equal results.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pnlforge.llm.repeats import bodies
from pnlforge.llm.rolling import mix
from pnlforge.llm.tables import keyed_bytes, read, slices

KINDS = ("assign", "access", "hex")
SAMPLE, LONGEST = 400, 256
TOKEN_CHARS = 6
#: Natural log of how much likelier a credential format must make a token.
MARGIN = 10.0
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_HEX_BYTES = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", *"+/_.=-"]
_CLASS_OF = bytes(next((i for i, c in enumerate(_CLASSES) if chr(b) in c), 255) for b in range(256))
_CLASS = np.frombuffer(_CLASS_OF, np.uint8)
#: With fewer tokens left than this, the rest of each is scored on its own.
_TOGETHER = 16


def fixed_forms(body: bytes) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of every fixed form in a text, sorted; kind indexes ``KINDS``."""
    found, lower = [], body.lower()
    assign, access = any(name in lower for name in _NAMES), b"AKIA" in body
    hexadecimal = b"x" * 24 in body.translate(_HEX_BYTES)
    if assign or access or hexadecimal:
        text = body.decode("utf-8", "replace")
        if assign:
            found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        if access:
            found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        if hexadecimal:
            found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and end of each run of credential characters that is long enough; runs end with their row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _CLASS[data] != 255
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
    long = ends - starts >= TOKEN_CHARS
    starts, ends = starts[long], ends[long]
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a batch's own rows, and where each row begins and ends in them."""
    data, offsets = bodies(batch)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each token's length, beginning and end, by which tokens are sampled."""
    out = (ends - starts).astype(np.uint64)
    for i in range(TOKEN_CHARS):
        out = mix(out * np.uint64(65599) + data[starts + i] * np.uint64(256) + data[ends - 1 - i])
    return (out >> np.uint64(1)).astype(np.int64)


class FormatAutomaton:
    """Probabilistic automaton over character classes, learned by merging prefix-tree states."""

    def __init__(self, values: list[bytes], confidence: float = 0.05):
        self._spread = math.sqrt(0.5 * math.log(2 / confidence))
        self.next: list[dict[int, int]] = [{}]
        self.used: list[dict[int, int]] = [{}]  # how often each class was taken
        self.ended = [0]
        self.lengths = np.bincount([len(v) for v in values], minlength=1)
        for value in values:
            state = 0
            for c in value.translate(_CLASS_OF):
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.used.append({})
                    self.ended.append(0)
                self.used[state][c] = self.used[state].get(c, 0) + 1
                state = self.next[state][c]
            self.ended[state] += 1
        self._merge_states()
        self._score()

    def _seen(self, state: int) -> int:
        return self.ended[state] + sum(self.used[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether the two states and all that follows them differ by no more than chance allows."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            m, n = self._seen(a), self._seen(b)
            if not m or not n:
                continue
            bound = self._spread * (1 / math.sqrt(m) + 1 / math.sqrt(n))
            x, y = self.used[a], self.used[b]
            if abs(self.ended[a] / m - self.ended[b] / n) > bound or any(
                    abs(x.get(c, 0) / m - y.get(c, 0) / n) > bound for c in x.keys() | y.keys()):
                return False
            waiting += [(self.next[a][c], self.next[b][c]) for c in x.keys() & y.keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a subtree's counts to a state and its successors."""
        waiting = [(into, tree)]
        while waiting:
            into, tree = waiting.pop()
            self.ended[into] += self.ended[tree]
            for c, times in self.used[tree].items():
                if c in self.next[into]:
                    waiting.append((self.next[into][c], self.next[tree][c]))
                else:
                    self.next[into][c] = self.next[tree][c]
                self.used[into][c] = self.used[into].get(c, 0) + times

    def _merge_states(self) -> None:
        kept = [0]
        while border := [(s, c) for s in kept for c in self.next[s] if self.next[s][c] not in kept]:
            state, c = max(border, key=lambda e: self.used[e[0]][e[1]])
            tree = self.next[state][c]
            same = next((k for k in kept if self._compatible(k, tree)), None)
            if same is None:
                kept.append(tree)
            else:
                self.next[state][c] = same
                self._fold(same, tree)
        self.kept = kept

    def _score(self) -> None:
        """Per state and class: log probability of such a character, and the state it leads to."""
        number = {s: i for i, s in enumerate(self.kept)}
        sizes = np.array([len(c) for c in _CLASSES])
        used = np.array([[self.used[s].get(c, 0) for c in range(len(sizes))] for s in self.kept])
        seen = np.array([self._seen(s) for s in self.kept])
        self.chances = np.log((used + 1) / (seen[:, None] + len(sizes)) / sizes)
        self.leads = np.array([[number[self.next[s].get(c, 0)] for c in range(len(sizes))] for s in self.kept])

    def may_be_as_long(self, lengths: np.ndarray) -> np.ndarray:
        """Whether lengths lie between those of the examples, or beyond them by no more than the mean gap between two."""
        seen = np.flatnonzero(self.lengths)
        gap = (seen[-1] - seen[0]) / max(1, self.lengths.sum() - 1)
        return (lengths >= seen[0] - gap) & (lengths <= seen[-1] + gap)

    def _length_scores(self, lengths: np.ndarray) -> np.ndarray:
        """Log probability of each length; one that no example has counts as a part of one example, less if it is longer."""
        known = np.where(lengths < len(self.lengths), self.lengths[np.minimum(lengths, len(self.lengths) - 1)], 0)
        return np.log((known + 1 / (lengths * (lengths + 1.0))) / (self.lengths.sum() + 1))

    def likelihoods(self, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of every token: of its length, and of its characters one after another."""
        by = np.argsort(starts - ends, kind="stable")  # longest first
        starts, lengths = starts[by], (ends - starts)[by]
        total, state, at = self._length_scores(lengths), np.zeros(len(by), np.int64), 0
        while (left := int(np.searchsorted(-lengths, -at))) >= _TOGETHER:
            c = classes[starts[:left] + at]
            total[:left] += self.chances[state[:left], c]
            state[:left] = self.leads[state[:left], c]
            at += 1
        chances, leads = self.chances.tolist(), self.leads.tolist()
        for i in range(left):
            s = state[i]
            for c in classes[starts[i] + at:starts[i] + lengths[i]].tobytes():
                total[i] += chances[s][c]
                s = leads[s][c]
        out = np.empty(len(by))
        out[by] = total
        return out

    def likelihood(self, value: bytes) -> float:
        return float(self.likelihoods(_CLASS[np.frombuffer(value, np.uint8)], np.array([0]), np.array([len(value)]))[0])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At most ``SAMPLE`` values of each kind from a task: those with the smallest hashes."""
    best: dict[str, dict[bytes, int]] = {kind: {} for kind in (*KINDS, "ordinary")}

    def trim(kind: str) -> None:
        best[kind] = dict(heapq.nsmallest(SAMPLE, best[kind].items(), key=lambda e: (e[1], e[0])))

    for batch in slices(batches):
        data, offsets = _texts(batch)
        secret = np.zeros(len(batch), bool)
        for row, body in enumerate(batch.column("body").to_pylist()):
            for _, kind, _, value in fixed_forms(body):
                if len(value) <= LONGEST:
                    best[KINDS[kind]][value.encode()] = xxhash.xxh3_64_intdigest(value) >> 1
                secret[row] = True
        row, start, end = tokens(data, offsets)
        ordinary = ~secret[row] & (end - start <= LONGEST)
        start, end = start[ordinary], end[ordinary]
        place, first = np.unique(_places(data, start, end), return_index=True)
        for p, i in zip(place[:SAMPLE].tolist(), first[:SAMPLE].tolist()):
            best["ordinary"][data[start[i]:end[i]].tobytes()] = p
        for kind in best:
            trim(kind)
    rows = [(kind, value, place) for kind in best for value, place in best[kind].items()]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.binary(), pa.int64()))],
                                     names=["kind", "value", "place"])


def learn_formats(docs: DataFrame) -> dict[str, FormatAutomaton]:
    """One automaton for each kind that has examples, and one for ordinary tokens."""
    examples = keyed_bytes(docs).mapInArrow(_examples, "kind string, value binary, place long").distinct()
    first = F.row_number().over(Window.partitionBy("kind").orderBy("place", "value"))
    values: dict[str, list[bytes]] = {}
    for r in examples.withColumn("nth", first).where(F.col("nth") <= SAMPLE).orderBy("kind", "nth").collect():  # SAMPLE a kind
        values.setdefault(r.kind, []).append(bytes(r.value))
    return {kind: FormatAutomaton(found) for kind, found in values.items()}


def _scan(shared):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formats = dict(shared.value)
        ordinary = formats.pop("ordinary", None) or FormatAutomaton([])
        for batch in slices(batches):
            data, offsets = _texts(batch)
            texts = batch.column("body").to_pylist()
            spans = [[(start, KINDS[kind], end) for start, kind, end, _ in fixed_forms(body)] for body in texts]
            fixed = [list(s) for s in spans]
            rows, starts, ends = tokens(data, offsets)
            classes = _CLASS[data]
            usual = ordinary.likelihoods(classes, starts, ends) + MARGIN
            likely = np.zeros(len(rows), bool)
            for learned in formats.values():
                likely |= learned.may_be_as_long(ends - starts) & (learned.likelihoods(classes, starts, ends) >= usual)
            for row, start, end in zip(rows[likely].tolist(), starts[likely].tolist(), ends[likely].tolist()):
                at = len(data[offsets[row]:start].tobytes().decode("utf-8", "replace"))
                if not any(a < at + end - start and at < b for a, _, b in fixed[row]):
                    spans[row].append((at, "format", at + end - start))
            order = {kind: i for i, kind in enumerate((*KINDS, "format"))}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in sorted(s, key=lambda x: (x[0], order[x[1]]))] for s in spans],
                          pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "spans"])
    return emit


def find_secrets(docs: DataFrame, formats: dict[str, FormatAutomaton]) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end), sorted by start, for every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed_bytes(docs).mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(formats)),
                                        f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the fixed forms, and all spans."""
    docs = read(spark, root, "documents")
    found = find_secrets(docs, learn_formats(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    count = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    fixed = joined(F.filter("spans", lambda s: s.kind != "format"))
    return found.select("doc_id", *count, F.sha2(fixed.cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
