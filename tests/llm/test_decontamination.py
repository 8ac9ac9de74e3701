"""Benchmark windows against a search for each window in each document."""

import random
import re

import pytest

from pnlforge.llm import decontamination
from pnlforge.llm.decontamination import find_items, remove_items

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        item_words = plain_words(item_text)
        size = min(window, len(item_words))
        for at in range(len(item_words) - size + 1) if size else ():
            for i in range(len(words) - size + 1):
                if words[i:i + size] == item_words[at:at + size]:
                    hit.update(range(i, i + size))
                    found.add(item)
    return len(words), len(hit), found


def made_up_case(seed):
    """Few different words, so that windows overlap, repeat and nearly match."""
    rng = random.Random(seed)
    text = lambda low, high: "".join(rng.choice(["a", "B", "é", "c3", "É"]) + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randint(low, high)))
    items = [(i, text(0, 12)) for i in range(12)] + [(12, None), (13, "a b"), (14, "A, B"), (13, "zz"), (None, "yy yy")]
    return items, [(i, text(0, 60)) for i in range(60)] + [(60, None), (61, ""), (62, "a-b! zz"), (63, "yy yy")]


@pytest.mark.parametrize("seed,block", [(1, 5_000_000), (2, 5_000_000), (3, 60)])
def test_hits(spark, make_docs, monkeypatch, seed, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    items, docs = made_up_case(seed)
    got = {r.doc_id: (r.n_words, r.n_hit, set(r.item_ids)) for r in
           find_items(make_docs(docs), spark.createDataFrame(items, "item_id long, text string"), 5).collect()}
    want = {i: plain_hits(t, items, 5) for i, t in docs}
    assert got == {i: (n, hit, found - {None}) for i, (n, hit, found) in want.items()}


def test_spans_are_cut_and_mostly_hit_texts_go(spark, make_docs):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = make_docs([(1, "Keep this: One, two three FOUR! and that too"), (2, "one two three four x"), (3, None), (4, "one two three")])
    got = {r.doc_id: r.text for r in remove_items(docs, items).collect()}
    assert got == {1: "Keep this: ! and that too", 3: None, 4: "one two three"}
    assert remove_items(docs, items).columns == docs.columns
    assert find_items(docs, items.limit(0)).where("n_hit > 0").count() == 0
