"""Hand-worked figures for stock, late sales, advertising days, article codes and demand.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pnlforge import jobs
from pnlforge.operators import advertising, costs, ledger, planning
from tests.landing import D, ledger_row, money

DAY = D(2024, 3, 1)
FACTS = "tenant string, load_day date, sku long, net_units long, net_sales decimal(38,4), report_date date"


def facts(spark, *rows):
    """(day number, sku, units[, report day number]) of one shop; each unit costs 10."""
    on = lambda n: DAY + dt.timedelta(days=n)
    return spark.createDataFrame([("shop", on(r[0]), r[1], r[2], money(10 * r[2]), on(r[3] if len(r) > 3 else r[0])) for r in rows], FACTS)


def test_restock_plan(spark):
    sold = facts(spark, (0, 1, 50), (30, 1, 20), (33, 1, 8), (31, 2, 5), (31, 3, 4), (33, 3, -4), (40, 1, 99), (31, None, 3))
    on = lambda n: DAY + dt.timedelta(days=n)
    counts = spark.createDataFrame([("shop", on(30), 1, 9), ("shop", on(32), 1, 6), ("shop", on(32), 1, 4), ("shop", on(34), 1, None),
                                    ("shop", on(36), 1, 70)], "tenant string, load_day date, nmId long, units long")
    intake = spark.createDataFrame([("shop", on(33), 1, 3), ("shop", on(33), 1, 3), ("shop", on(31), 1, 500)],
                                   "tenant string, load_day date, nmId long, count long")
    rows = {r.sku: r[2:] for r in planning.restock_plan(sold, counts, intake, on(35)).collect()}
    assert rows == {1: (28, on(32), 8, pytest.approx(8), 20), 2: (5, None, None, None, None)}  # 10 counted + 6 taken in - 8 sold


def test_expected_final_sales(spark):
    # Of the old dates' sales, 6 of 8 units were in on the day itself, the rest a day later.
    lines = facts(spark, (0, 1, 3), (1, 1, 1, 0), (2, 1, 3), (3, 1, 1, 2), (19, 1, 4), (20, 1, 3))
    days = spark.createDataFrame([("shop", DAY + dt.timedelta(days=n)) for n in range(21)], "tenant string, load_day date")
    rows = {r.age: (r.settled_sales, r.share, r.expected_sales) for r in planning.expected_final_sales(lines, days).collect()}
    assert rows == {0: (30, 0.75, pytest.approx(40)), 1: (40, 1.0, pytest.approx(40))}


def test_ad_sales_lift(spark):
    days = spark.createDataFrame([("shop", DAY + dt.timedelta(days=n)) for n in range(6)], "tenant string, load_day date")
    spend = spark.createDataFrame([("shop", DAY + dt.timedelta(days=n), s, money(x)) for n, s, x in
                                   ((0, 1, 9), (2, 1, 5), (3, 1, 7), (4, 1, 0), (2, 2, 5))], "tenant string, load_day date, sku long, spend decimal(38,4)")
    (row,) = advertising.ad_sales_lift(spend, facts(spark, (1, 1, 1), (2, 1, 6), (5, 1, 2), (9, 1, 50)), days).collect()
    # From the first line on: two days with advertising (6 units and none), three without (3 units).
    assert row[1:] == (1, 2, 3, 12, pytest.approx(30), pytest.approx(10), pytest.approx(40))


def test_article_codes(spark):
    codes = ["  AB-1 (old)", "ab-1", "AB-1 (x) (y) ", "(all remark)", " ", None, "ab (1) c"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in codes], "c string").select(costs.article_code(F.col("c"))).collect()]
    assert got == ["ab-1", "ab-1", "ab-1 (x)", None, None, None, "ab (1) c"]


def test_recovered_skus_join_their_product(spark):
    from pnlforge import schemas
    sale = "\u041f\u0440\u043e\u0434\u0430\u0436\u0430"
    lines = spark.createDataFrame([ledger_row(1, "shop", DAY, 5, sale, 1), ledger_row(2, "shop", DAY, "n/a", sale, 2),
                                   ledger_row(2, "shop", DAY, "n/a", sale, 2)], schemas.LEDGER_LINES)
    assert sorted((r.rrd_id, r.nm_id) for r in ledger.with_recovered_skus(lines).collect()) == [(1, "5"), (2, "5"), (2, "5")]


def test_demand_forecast_beats_the_recent_average(spark, sf01):
    forecast = {(r.tenant, r.sku): r.forecast for r in jobs.sku_demand_forecast(spark, sf01).collect()}
    end = jobs.default_as_of(jobs.Landed(spark, sf01)) - dt.timedelta(days=15)
    sold = ledger.ledger_facts(jobs.Landed(spark, sf01).ledger_lines, (), ("sku", "net_units")).where("sku is not null")
    window = lambda low, high: {(r.tenant, r.sku): r.units for r in sold.where(F.datediff("load_day", F.lit(end)).between(low, high))
                                .groupBy("tenant", "sku").agg(F.sum("net_units").alias("units")).collect()}
    before, after = window(-27, 0), window(1, 14)
    assert forecast.keys() == before.keys() and len(forecast) > 100
    error = lambda guess: sum(abs(guess(k) - after.get(k, 0)) for k in forecast)
    assert error(forecast.get) <= 0.96 * error(lambda k: before[k] / 2)
