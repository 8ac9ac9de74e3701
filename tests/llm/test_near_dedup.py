"""Near duplicates: alignment, recall against all pairs, and odd rows."""

import random

import numpy as np
import pytest

from pnlforge.llm import near_dedup
from pnlforge.llm.components import components
from pnlforge.llm.near_dedup import aligns, near_duplicate_classes
from pnlforge.llm.tables import stored
from tests.llm.test_decontamination import plain_words

SKETCHED = "row_key long, doc_id long, one long, two long, sketches array<long>, grams long, counts binary"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("seed", range(4))
def test_banded_alignment(seed):
    rng = random.Random(seed)
    for _ in range(150):
        a = [rng.randint(0, 3) for _ in range(rng.randint(0, 14))]
        b = list(a)
        for _ in range(rng.randint(0, 5)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = [rng.randint(0, 3)] * rng.randint(0, 1)
        for edits in range(5):
            assert aligns(np.array(a, np.int64), np.array(b, np.int64), edits) == (edit_distance(a, b) <= edits), (a, b, edits)


def jaccard(a, b):
    a, b = ({tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in (a, b))
    return len(a & b) / len(a | b) if a | b else 0.0


def test_classes_hold_every_similar_pair(make_docs):
    rng = random.Random(7)
    text = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    texts = []
    for size in (8, 30, 100, 400, 150, 90, 60, 1000):  # made-up originals, each with edited copies
        base = text(size)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 40))):
                copy[rng.randrange(size)] = rng.choice(["new", "words"])
            texts.append(copy)
    texts += [text(rng.randint(1, 200)) for _ in range(60)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(make_docs(rows)).collect()}
    similar = [(i, j) for i in range(len(texts)) for j in range(i) if jaccard(texts[i], texts[j]) >= 0.8]
    assert len(similar) > 200
    assert sum(got[i] == got[j] for i, j in similar) >= 0.99 * len(similar)
    lone = set(range(len(texts))) - {i for pair in similar for i in pair}
    assert all(got[i] == i for i in lone)


def edited(rng, text, times, low=0):
    """A copy with ``times`` words replaced, from the word ``low`` on."""
    copy = list(text)
    for at in rng.sample(range(low, len(text)), times):
        copy[at] = f"edit{rng.randint(0, 10**9)}"
    return copy


def test_separately_edited_copies_join_their_original(make_docs):
    rng = random.Random(3)
    base = [f"w{rng.randint(0, 3000)}" for _ in range(1000)]
    texts = [edited(rng, base, 18) for _ in range(300)] + [base]  # made-up text
    assert jaccard(texts[0], texts[1]) < 0.8 < jaccard(texts[0], base)
    got = near_duplicate_classes(make_docs([(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert {(r.class_id, r.class_size) for r in got} == {(0, 301)}


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 7])
def test_members_unlike_their_leader_are_compared_with_each_other(make_docs, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(4)
    base = [f"w{rng.randint(0, 3000)}" for _ in range(600)]
    texts = [base] + [edited(rng, base, 5) for _ in range(40)]
    for _ in range(20):  # pairs of near copies that are too far from the original and from other pairs
        far = edited(rng, base, 24)
        texts += [far, edited(rng, far, 3)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(make_docs([(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    assert all(jaccard(base, t) < 0.8 for t in texts[41:])
    assert got == {i: 0 if i < 41 else i - (i - 41) % 2 for i in range(len(texts))}


def test_odd_rows(make_docs):
    rows = [(5, "Same, words"), (3, "same words"), (None, "same WORDS"), (8, None), (9, ""), (10, "!"), (11, "other words"), (11, "other words")]
    got = sorted((r.doc_id or 0, r.class_id, r.class_size) for r in near_duplicate_classes(make_docs(rows)).collect())
    assert got == [(0, 3, 3), (3, 3, 3), (5, 3, 3), (8, 8, 3), (9, 8, 3), (10, 8, 3), (11, 11, 2), (11, 11, 2)]
    assert near_duplicate_classes(make_docs([])).count() == 0
    assert plain_words("Same, words") == ["same", "words"]


def test_repeated_rows_are_compared_once(make_docs, monkeypatch):
    compared = []
    monkeypatch.setattr(near_dedup, "stored", lambda df, purpose: (compared.append(stored(df, purpose).count()) if purpose == "near-pairs" else None,
                                                                  stored(df, purpose))[1])
    words = [f"w{i}" for i in range(300)]
    rows = [(None, " ".join(words))] * 30 + [(None, " ".join(words[:-1] + ["end"]))] * 30  # made-up near copies
    got = near_duplicate_classes(make_docs(rows)).collect()
    assert {r.class_size for r in got} == {60} and compared[0] == 1


def test_texts_of_two_alternating_words_are_told_apart(make_docs):
    turns = [i.bit_count() % 2 for i in range(1024)]
    rows = [(1, " ".join("ab"[t] for t in turns)), (2, " ".join("ba"[t] for t in turns)), (3, "a b c d e f")]
    keyed = near_dedup.keyed_bytes(make_docs(rows)).mapInArrow(near_dedup._sketch, SKETCHED)
    assert keyed.select("one", "two").distinct().count() == 3


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}
