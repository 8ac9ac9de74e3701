"""Manifest proofs against a plain tree built in memory."""

from pyspark.sql import functions as F

from pnlforge.llm.manifest import inclusion_proofs
from tests.llm.brute import sha

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(row, text):
    values = [text if f == "text" else row[f] for f in FIELDS]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Root and, for every leaf, the digests before and after it on each level."""
    ways, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, a in enumerate(at):
            ways[i].append((level[a - a % 8:a], level[a + 1:a - a % 8 + 8]))
            at[i] = a // 8
        level = [sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], ways


def plain_proofs(rows, received):
    by_lang = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text))):
        by_lang.setdefault(row.lang, []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([leaf(r, r.text) for r in by_lang[x]]) for x in langs}
    root, trunk = tree([trees[x][0] for x in langs])
    for i, x in enumerate(langs):
        for row, way in zip(by_lang[x], trees[x][1]):
            node = leaf(row, received(row.text))
            for before, after in way + trunk[i]:
                node = sha("".join([*before, node, *after]))
            beside = "".join(d for before, after in way + trunk[i] for d in before + after)
            yield (row.doc_id, leaf(row, row.text), trees[x][0], root, sha(beside), node, node == root)


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_proofs_lead_to_the_root(make_docs):
    rows = [(i, f"Text {i}" if i % 5 else None, lang) for lang, n in (("en", 75), ("de", 9), ("", 1), (None, 8), ("ü", 2)) for i in range(n)]
    rows += [(None, "no id", "en"), (None, "", "en"), (3, "Text 3", "en"), (3, "Text 3", "en"), (3, "other text", "en")]
    rows += [(i, "one of many languages", f"x{i}") for i in range(7)]
    docs = make_docs(rows)
    assert ordered(inclusion_proofs(docs).collect()) == ordered(plain_proofs(docs.collect(), lambda text: text))
    got = inclusion_proofs(docs, F.regexp_replace("text", "T", "t")).collect()
    assert ordered(got) == ordered(plain_proofs(docs.collect(), lambda text: text and text.replace("T", "t")))
    assert {r.verified for r in got} == {True, False}


def test_smallest_manifests(make_docs):
    assert inclusion_proofs(make_docs([])).count() == 0
    only = inclusion_proofs(make_docs([(1, "text", "en")])).collect()
    assert [(r.leaf == r.subroot == r.root == r.folded_root, r.proof_sha256, r.verified) for r in only] == [(True, sha(""), True)]
