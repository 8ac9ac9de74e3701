"""Approximate answers against brute force on the landed ledger."""

import math
from collections import Counter

from pyspark.sql import functions as F

from pnlforge import jobs


def _facts(spark, root):
    return jobs.ledger_facts(spark, root).collect()


def test_heavy_hitters_bounds(spark, sf01):
    facts = _facts(spark, sf01)
    n = len(facts)
    counts = Counter(r.sku for r in facts if r.sku is not None)
    got = {r.sku: r.lines_est for r in jobs.heavy_hitter_skus(spark, sf01).collect()}
    for sku, c in counts.items():
        if c >= 0.01 * n:
            assert sku in got
        if c < 0.005 * n:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - counts[sku]) <= 0.005 * n


def test_distinct_skus_within_error(spark, sf01):
    exact = {}
    for r in _facts(spark, sf01):
        if r.kind == "sale" and r.sku is not None:
            exact.setdefault((r.tenant, r.load_day.replace(day=1)), set()).add(r.sku)
    got = {(r.tenant, r.month): r.skus_est for r in jobs.approx_distinct_skus_sold(spark, sf01).collect()}
    assert set(got) == set(exact)
    for key, skus in exact.items():
        if len(skus) < 100:
            assert got[key] == len(skus)
        assert abs(got[key] - len(skus)) <= 0.05 * len(skus)


def test_price_quantiles_within_rank_error(spark, sf01):
    prices = {}
    raw = spark.read.parquet(f"{sf01}/ledger_lines.parquet").dropDuplicates(["rrd_id"])
    for r in raw.where(F.col("supplier_oper_name") == "Продажа").where(
            F.col("retail_price_withdisc_rub").isNotNull()).collect():
        prices.setdefault((r.tenant, r.subject_name), []).append(float(r.retail_price_withdisc_rub))
    for r in jobs.approx_price_quantiles_by_subject(spark, sf01).collect():
        values = sorted(prices[(r.tenant, r.subject)])
        assert r.lines == len(values)
        tol = max(1, math.ceil(0.01 * len(values)))
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            target = q * len(values)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - target) <= tol + 1 for rank in ranks)
        assert r.p50 <= r.p90


def test_audit_sample_is_seeded_and_sized(spark, sf01):
    a = {r.rrd_id for r in jobs.sampled_ledger_audit(spark, sf01, seed=5).collect()}
    b = {r.rrd_id for r in jobs.sampled_ledger_audit(spark, sf01, seed=5).collect()}
    c = {r.rrd_id for r in jobs.sampled_ledger_audit(spark, sf01, seed=6).collect()}
    assert a == b and a != c
    per_tenant = Counter(r.tenant for r in _facts(spark, sf01))
    sampled = Counter(r.tenant for r in jobs.sampled_ledger_audit(spark, sf01, seed=5).collect())
    for tenant, n in per_tenant.items():
        assert abs(sampled[tenant] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
