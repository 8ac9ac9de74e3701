"""SimHash fingerprints and their trie join against all pairs."""

import random

import numpy as np
import pytest
import xxhash

from pnlforge.llm import simhash
from pnlforge.llm.simhash import Walk, fingerprint, simhash_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else [0]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, ids):
    near = [[j for j, y in enumerate(prints) if (x ^ y).bit_count() <= 3] for x in prints]
    label = list(range(len(prints)))
    while (closer := [min(label[j] for j in n) for n in near]) != label:
        label = closer
    named = [min((i for i, x in zip(ids, label) if x == own and i is not None), default=None) for own in label]
    return [(i, f"{x:016x}", name, len(n) - 1) for i, x, name, n in zip(ids, prints, named, near)]


def test_fingerprints():
    texts = ["", " \n", "Word", "two Words", "a b c", "É Ä ö \x0b x", "same same same same same", "ÉÉ É b c d"]
    texts.append(" ".join(str(i % 977) for i in range(60_000)))  # longer than what is hashed together
    assert [fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("block", [1 << 16, 12])
def test_components(make_docs, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(5)
    rows = [(None, "lone words here"), (900, None), (901, ""), (902, "lone words here"), (7, "same id"), (7, "same id"), (None, "never named")]
    for group in range(12):  # made-up texts with edited copies
        words = [f"w{rng.randint(0, 999)}" for _ in range(300)]
        for copy in range(6):
            words[rng.randrange(300)] = "edited"
            rows.append((group * 10 + copy + 10, " ".join(words)))
    rows += [(500 + i, "text on very many rows") for i in range(60)]
    got = sorted((tuple(r) for r in simhash_components(make_docs(rows)).collect()), key=str)
    want = plain_components([plain_fingerprint(t) for _, t in rows], [i for i, _ in rows])
    assert got == sorted(want, key=str)
    assert 20 < len({w[2] for w in want}) < 80
    assert simhash_components(make_docs([])).count() == 0


def test_walk_counts_every_near_pair_once(monkeypatch):
    monkeypatch.setattr(simhash, "WALKED_TOGETHER", 50)
    rng = random.Random(6)
    prints = {0, 2**64 - 1}
    for _ in range(30):
        center = rng.getrandbits(64)
        prints |= {center ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (2**64 - 1) for _ in range(8)}
    prints = np.array(sorted(prints), np.uint64)
    walk = Walk(prints, np.ones(len(prints), np.int64))
    walk.join(np.array([[0], [len(prints)], [0], [len(prints)], [0]]), 0)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert (walk.links == near.sum(axis=1) - 1).all()
    assert all(walk.label[i] == walk.label[j] for i, j in zip(*np.nonzero(near)))
