"""Packing: exact ids, gapless sequences and a near-optimal number of them."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pnlforge.llm.packing import pack, pack_documents, plan_slots


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_ids_and_places(make_docs, tokenizer_dir):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghié", k=rng.randint(1, 9)))
    texts = [None, "", " ", "a  b\n c \n\n d", "it's 12 o'clock <|endoftext|> x", " lead", "tail ", "a  b   c", "日本 語", "é \t x"]
    texts += [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(40)] + ["z " * 300]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    rows = pack_documents(make_docs(list(enumerate(texts))), tokenizer_dir, capacity=64).collect()
    got, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got[r.doc_id]) and (r.length == 64 or r.piece == 0)
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(make_docs([]), tokenizer_dir).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_equals_best_fit_over_single_pieces(seed):
    rng = random.Random(seed)
    lengths = sorted((rng.randint(1, 50) for _ in range(rng.randint(1, 400))), reverse=True)
    rooms = []
    for length in lengths:
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(50 - length)
    slots = plan_slots({n: lengths.count(n) for n in set(lengths)}, 50)
    assert len({first + k // each for _, a, b, each, first, _ in slots for k in range(b - a)}) == len(rooms)


def test_ranks_without_gaps_for_one_hot_length(spark):
    pieces = spark.range(5000).selectExpr("id as doc_id", "0 as piece", "if(id % 100 = 0, 7L, 3L) as length")
    rows = pack(pieces, 10).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 5000
    assert len({r.sequence_id for r in rows}) == 50 + -(-(4950 - 50) // 3)
