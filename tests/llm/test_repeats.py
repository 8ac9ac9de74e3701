"""Repeated substrings and passages against a plain count of every window."""

import random

import numpy as np
import pytest

from pnlforge.llm import suffix_dedup
from pnlforge.llm.passage_dedup import compacted_paths, graph_pieces, remove_repeated_passages, repeated_passages, word_sequences
from pnlforge.llm.repeats import count_runs
from pnlforge.llm.suffix_dedup import remove_repeated_substrings
from pnlforge.llm.tables import keyed_bytes
from tests.llm.brute import runs, sha, strip_windows


def made_up_texts(seed, count=60):
    """Random texts that share passages, with edited copies, periodic text and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(60)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(rng.randint(5, 60)) for _ in range(6)]
    texts = [None, "", " ", "a" * 300, "ab " * 200, "a\tb\nc  d" * 40]
    for _ in range(count):
        parts = [text(rng.randint(0, 50))] + [rng.choice(shared) + " " + text(rng.randint(0, 9)) for _ in range(rng.randint(0, 3))]
        texts.append(rng.choice(["", "x"]) + " ".join(parts))
    for t in rng.sample(texts[6:], 8):
        at = rng.randrange(len(t) + 1)
        texts += [t, t[:at] + "!" + t[at:]]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,width,together", [(1, 30, 20_000), (2, 50, 20_000), (3, 30, 1)])
def test_substrings(make_docs, monkeypatch, seed, width, together):
    monkeypatch.setattr(suffix_dedup, "SORTED_TOGETHER", together)
    rows = made_up_texts(seed)
    bodies = [(t or "").encode() for _, t in rows]
    gone = strip_windows(bodies, width)
    want = {i: (len(b), sum(g), runs(g), bytes(x for x, f in zip(b, g) if not f)) for (i, _), b, g in zip(rows, bodies, gone)}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeated_substrings(make_docs(rows), width).collect()}
    assert got == want


@pytest.mark.parametrize("seed,width", [(4, 8), (5, 20)])
def test_passages(make_docs, seed, width):
    rows = made_up_texts(seed)
    words = [(t or "").encode().split() for _, t in rows]
    gone = strip_windows(words, width)
    want = {i: (len(w), sum(g), b" ".join(x for x, f in zip(w, g) if not f).decode()) for (i, _), w, g in zip(rows, words, gone)}
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(make_docs(rows), width).collect()}
    assert got == want


def test_sorted_contexts_that_share_no_window_offset():
    texts = [b"abcdefgh", b"xabcdefg"]  # anchored at "abcd", one window each
    far, near = suffix_dedup.repeated_offsets(texts, np.array([0, 1]), 8, 4)
    assert far.tolist() == [-1, -1] and near.tolist() == [8, 8]


def test_repeated_rows_null_ids_and_empty_tables(make_docs):
    long = " ".join(str(i) for i in range(40))
    rows = make_docs([(1, long), (1, long), (None, "a b"), (None, "c")])
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(rows).collect()) == [(0, 0), (0, 0), (1, 40), (1, 40)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_substrings(rows, 60).collect()) == [
        (0, 0), (0, 0), (1, len(long)), (1, len(long))]
    assert remove_repeated_passages(make_docs([])).count() == 0
    assert remove_repeated_substrings(make_docs([])).count() == 0


def numbered(first, count):
    return " ".join(map(str, range(first, first + count)))


def test_unbranched_paths_are_compacted_whole(make_docs):
    passage = numbered(0, 400)
    keyed = keyed_bytes(make_docs([(1, passage), (2, f"{passage} end"), (3, f"start {passage}")]))
    pieces = graph_pieces(*count_runs(keyed, word_sequences, 10, 4))
    paths = compacted_paths(pieces).collect()
    assert pieces.count() > 60
    assert len(paths) <= 9 and max(p.windows for p in paths) > 350  # only the pieces at the ends differ between texts


def test_paths_end_where_texts_part(make_docs):
    rows = make_docs([(i, f"{numbered(0, 100)} {numbered(1000 * (1 + i % 2), 100)}") for i in range(4)])
    paths = compacted_paths(graph_pieces(*count_runs(keyed_bytes(rows), word_sequences, 10, 4))).collect()
    assert len({(p.lo, p.windows) for p in paths}) < len(paths)
    assert all(sum(p.windows for p in paths if p.row_key == key) == 191 for key in {p.row_key for p in paths})


def test_words_that_hash_alike_are_told_apart_by_their_text(make_docs):
    """Two made-up words whose polynomial hashes modulo 2**64 are equal: a Thue-Morse sequence and its complement."""
    bits = [bin(i).count("1") % 2 for i in range(4096)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    rows = make_docs([(1, f"{numbered(0, 20)} {one} {numbered(20, 20)}"), (2, f"{numbered(0, 20)} {other} {numbered(20, 20)}")])
    assert [r.n_removed for r in remove_repeated_passages(rows, 30).collect()] == [0, 0]


def test_passages_of_texts_longer_than_one_chunk(make_docs):
    rows = make_docs([(1, f"{numbered(0, 600_000)} {numbered(100, 50)}"), (2, numbered(524_270, 60))])
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(rows).collect()) == [(1, 600_050, 160), (2, 60, 60)]


def test_returned_counts_and_digests(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    words = [(r.text or "").encode().split() for r in docs]
    want = sorted((r.doc_id, len(w), sum(g), sha(b" ".join(x for x, f in zip(w, g) if not f)))
                  for r, w, g in zip(docs, words, strip_windows(words, 35)))
    got = repeated_passages(spark, f"{data_dir}/sf0.001").select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == want
