"""Exact duplicates, URL rules and shared lines against plain versions."""

import random
import re
from collections import defaultdict

import pytest

from pnlforge.llm.exact_dedup import exact_duplicates
from pnlforge.llm.line_dedup import remove_shared_lines, shared_lines
from pnlforge.llm.url_rules import RULES, judge_urls
from tests.llm.brute import sha

RULE_SCHEMA = "host string, path string, verdict string"


@pytest.mark.parametrize("support", [0.002, 0.2])
def test_exact_duplicates(make_docs, support):
    rows = [(i, t) for i, t in enumerate(
        [None, "", " \n", "a b", "ab", "a  b", "é ", "é\u00a0", "x", "x", "x"] + ["hot text"] * 40 + ["hot  text", "hottext"])]
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, sha(k)) for k, g in groups.items() for _, i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact_duplicates(make_docs(rows), support).collect()}
    assert got == want
    assert exact_duplicates(make_docs([])).count() == 0


def test_null_ids_lose_to_named_documents(make_docs):
    got = exact_duplicates(make_docs([(None, "a"), (7, "a"), (7, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 7, False), (7, 7, True), (7, 7, True)]


def plain_verdict(url, rules):
    found = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[2]), found[3]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, default=(0, None, "allow"))[1:])


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://Example.COM/de/x?y=/fr/", "https://a.b.example.com/de", "x://net/",
            "http://a.net", "http://a.net/q#z", "http://m.example.net/en/1", "http://example.net/EN/1", "http://notexample.com/de/",
            "http://ÄB.org/fr/\nx", "a://b://c.net/", "http://a..net/", "http://.net/", "http://org/fr/?a", "http://a.net/en/"] * 2
    rules = [*RULES, ("a.net", "/e", "allow"), ("b.net", "/", "allow"), ("b.net", "/", "block")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA)).collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_no_rules_allow_everything(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, spark.createDataFrame([], RULE_SCHEMA)).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, RULE_SCHEMA)).count() == 0


def without_shared_lines(rows, min_docs=3):
    """Sorted (id, number of lines, kept text, digest) by the rule itself; each row counts as a document."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    rank = lambda i: -1 if i is None else i
    holders = defaultdict(list)
    for i, t in rows:
        for line in {key(line) for line in (t or "").split("\n")}:
            holders[line].append(rank(i))
    stays = lambda i, line: len(key(line)) < 20 or len(holders[key(line)]) < min_docs or max(holders[key(line)]) == rank(i)
    kept = [(rank(i), t or "", "\n".join(x for x in (t or "").split("\n") if stays(i, x))) for i, t in rows]
    return sorted((i, t.count("\n") + 1, text) for i, t, text in kept)


def stripped(docs, **options):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.text) for r in remove_shared_lines(docs, **options).collect())


def test_shared_lines(make_docs):
    shared, accent = "A line that Many documents hold", "é" * 19
    texts = [None, "", "\n", shared, f" {shared.lower()}\t\nown", f"x\n{shared}\n{shared}\r", accent * 1, f"{accent}\n", accent,
             f"{accent}é", f"y\n {accent}é", "twice only, twice only", "twice only, twice only", f"{accent}é\nend", f"{shared}\n{shared}"]
    rows = list(enumerate(texts))
    assert stripped(make_docs(rows)) == without_shared_lines(rows)
    assert remove_shared_lines(make_docs([])).count() == 0


@pytest.mark.parametrize("min_docs, batches", [(3, 1), (3, 9), (2, 5)])
def test_shared_lines_met_in_several_batches(make_docs, min_docs, batches):
    rng = random.Random(batches)
    line = lambda: f"line number {int(rng.paretovariate(0.5)) % 90:03} of the corpus"
    rows = [(rng.choice([None, *range(70)]), "\n".join(line() for _ in range(rng.randint(1, 6)))) for _ in range(80)]
    rows += rows[:10]  # whole rows repeated
    assert stripped(make_docs(rows), min_docs=min_docs, batches=batches) == without_shared_lines(rows, min_docs)


def test_digest_of_kept_lines(make_docs, tmp_path):
    rows = [(i, f"own {i}\nThis line stands in every document.") for i in range(5)] + [(9, None)]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in shared_lines(make_docs(rows).sparkSession, str(tmp_path)).collect())
    before = {i: (t or "").count("\n") + 1 for i, t in rows}
    assert got == [(i, n, before[i] - (text.count("\n") + 1), sha(text)) for i, n, text in without_shared_lines(rows)]
