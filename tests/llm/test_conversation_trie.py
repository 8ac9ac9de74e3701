"""The conversation trie against one built in memory."""

from collections import defaultdict

import pytest

from pnlforge.llm import conversation_trie
from pnlforge.llm.conversation_trie import prefix_trie
from tests.llm.brute import sha

SCHEMA = "conv_id long, turn int, role string, text string, depth string, up string"


def plain_trie(rows, others=()):
    """Rows whose order does not depend on digests, as tuples in the order of the result's columns."""
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, said in sorted(turns.items()):
        ends[tuple(said)].append(str(conv))
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return sorted(((m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
                    sha(",".join(ends[p]))) for p, m in members.items()), key=str)


@pytest.mark.parametrize("together", [1 << 14, 12])
def test_trie(spark, monkeypatch, together):
    monkeypatch.setattr(conversation_trie, "TOGETHER", together)
    rows = []
    for conv in range(60):  # made-up chat turns
        for turn in range(conv % 9):
            rows.append((conv, turn or None, "user" if turn % 2 else "assistant", f"turn {turn} {conv % (turn * turn + 1)}"))
    for conv in (100, 101, 102):  # long chains that two or three share, the third one a little shorter
        rows += [(conv, turn, "user", f"é{turn}") for turn in range(90 - conv % 3 // 2)]
    rows += [(200, 1, None, "x"), (201, 1, "", "x"), (202, 1, "x", None), (203, 1, "x", ""), (None, 1, "user", "no id"),
             (204, 1, "a", "b"), (204, 1, "a", "b"), (205, 1, "a", "b")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    turnless = spark.createDataFrame([(c, "x") for c in (9, 300, 301, None)], "conv_id long, turn string")
    got = sorted((tuple(r) for r in prefix_trie(turns, turnless).collect()), key=str)
    assert got == plain_trie(rows, (9, 300, 301))


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
