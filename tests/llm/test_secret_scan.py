"""Credential spans.  All credentials here are random strings made up for the tests."""

import math
import random
import re

import numpy as np
import pytest

from pnlforge.llm.secret_scan import _CLASS, _CLASSES, FormatAutomaton, find_secrets, learn_formats, tokens

ASSIGN = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_forms(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def test_fixed_forms(make_docs):
    texts = [None, "", "Password: hunter22 é token='abc.def-1' token = short", "é" * 5 + "API_KEY=\"" + "0a" * 20 + '"',
             "xAKIA" + "Z9" * 8 + "AKIA" + "Q" * 20 + " AKIA1", "0" * 23 + "g" + "0" * 24, "paſſword=abcdefgh toKen=abcdefgh",
             "secret" + " " * 40 + ":" + " " * 40 + "value-1", "secret\n=abcdefgh", "passwd=passwd=secret12"]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(make_docs(list(enumerate(texts))), {}).collect()}
    assert got == {i: plain_forms(t) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    word = lambda low=2, high=22: "".join(rng.choices("etaoinshrdlu", k=rng.randint(low, high)))
    code = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(i, " ".join(word() for _ in range(40)) + (f' token = "{code()}"' if i % 4 == 0 else "")) for i in range(400)]
    return rows, word, code


def test_learned_formats_find_unnamed_credentials(make_docs, corpus):
    rows, word, code = corpus
    formats = learn_formats(make_docs(rows))
    assert {"assign", "hex", "ordinary"} <= set(formats)
    assert len(formats["hex"].kept) < 100
    # Upper-case digits or a dash keep these out of the fixed forms.
    parts = [code()[:20] + "-" + code()[:19] for _ in range(20)]
    tests = [(i, f"é {word()} {p} {word()}") for i, p in enumerate(parts)] + [(100 + i, word(16, 30)) for i in range(100)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(make_docs(tests), formats).collect()}
    found = [got[i] == [("format", t.index(p), t.index(p) + 40)] for (i, t), p in zip(tests, parts)]
    assert sum(found) >= 18
    assert sum(bool(got[100 + i]) for i in range(100)) <= 1
    assert learn_formats(make_docs([])) == {}


def test_merging_generalises_repetition():
    learned = FormatAutomaton([b"ab" * n for n in range(1, 40)] * 3)
    assert len(learned.kept) < 10
    assert learned.likelihood(b"a" * 20) > learned.likelihood(b"0" * 20)


def test_scores_of_many_tokens_equal_a_plain_walk():
    rng = random.Random(2)
    value = lambda: "".join(rng.choices("ab01XY-", k=rng.randint(6, 60))).encode()
    learned, values = FormatAutomaton([value() for _ in range(50)]), [value() for _ in range(40)]
    data = np.frombuffer(b" ".join(values), np.uint8)
    _, starts, ends = tokens(data, np.array([0, len(data)]))
    lengths = learned.lengths.tolist() + [0] * 60

    def walk(value):
        state, total = 0, math.log((lengths[len(value)] + 1 / len(value) / (len(value) + 1)) / 51)
        for c in value:
            kind = next(i for i, chars in enumerate(_CLASSES) if chr(c) in chars)
            total, state = total + learned.chances[state][kind], learned.leads[state][kind]
        return total

    assert learned.likelihoods(_CLASS[data], starts, ends) == pytest.approx([walk(v) for v in values])


def test_tokens_end_with_their_row():
    rows = [b"", b"abcdef", b"ghijkl mno", b"", b"pqrstuv!wxyz", b"short"]
    offsets = np.cumsum([0, *map(len, rows)])
    data = np.frombuffer(b"".join(rows), np.uint8)
    assert [(r, data[a:b].tobytes()) for r, a, b in zip(*tokens(data, offsets))] == [(1, b"abcdef"), (2, b"ghijkl"), (4, b"pqrstuv")]


def test_five_examples_show_a_format_and_its_length(make_docs, corpus):
    _, word, _ = corpus
    rng = random.Random(6)
    mixed = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=n))
    rows = [(i, " ".join(word() for _ in range(40)) + (f" secret: {mixed(32)}" if i < 5 else "")) for i in range(60)]
    formats = learn_formats(make_docs(rows))
    tests = [(i, f"{word()} {mixed(32)} {word()}") for i in range(50)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(make_docs(tests), formats).collect()}
    assert sum(got[i] == [("format", t.index(" ") + 1, t.index(" ") + 33)] for i, t in tests) >= 48


def test_longer_texts_are_told_from_a_format(make_docs, corpus):
    _, word, code = corpus
    digits = lambda n: (code() + code()).upper()[:n]
    rows = [(i, " ".join(word() for _ in range(40)) + (f" token={digits(40)}" if i < 5 else "")) for i in range(60)]
    tests = [(i, f"{word()} {digits(40 if i % 2 else 64)}") for i in range(40)]
    got = {r.doc_id: len(r.spans) for r in find_secrets(make_docs(tests), learn_formats(make_docs(rows))).collect()}
    assert got == {i: i % 2 for i in range(40)}
