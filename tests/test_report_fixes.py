"""Stored report, streams and small rules on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pnlforge import jobs
from pnlforge.functions.columns import lenient_bigint
from pnlforge.operators.advertising import campaign_stats_coverage, multi_day_stats_campaigns
from pnlforge.schemas import TABLES
from pnlforge.sources import Landed
from tests.compare import diff_rows, spark_records

DAY = dt.date(2026, 11, 10)
AS_OF = dt.date(2026, 11, 13)


def table(spark, name, *rows):
    """Rows given as dicts; columns left out are null."""
    schema = TABLES[name] if not isinstance(TABLES[name], str) else spark.createDataFrame([], TABLES[name]).schema
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def cardless_seller(spark, lines):
    """A seller without cards: sales on the first and third day, nothing landed (204) on the second."""
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    from decimal import Decimal
    ledger = [dict(rrd_id=i, tenant="made-up", load_day=days[i], date_from=str(days[i]), currency_name="RUB", nm_id="5",
                   supplier_oper_name="Продажа", quantity=1, retail_price_withdisc_rub=Decimal(10), retail_amount=Decimal(10),
                   ppvz_for_pay=Decimal(8)) for i in lines]
    log = [dict(fetch_id=i, tenant="made-up", source="ledger", load_day=d, fetched_at=dt.datetime(2026, 11, 13, i),
                http_status=204 if i == 1 else 200) for i, d in enumerate(days)]
    empty = {n: table(spark, n) for n in ("card_pages", "storage_charges", "ad_debits", "ad_stats", "cost_sheet")}
    return Landed(spark, "unused", overrides=dict(
        empty, ledger_lines=table(spark, "ledger_lines", *ledger), fetch_log=table(spark, "fetch_log", *log),
        seller_rates=table(spark, "seller_rates", dict(tenant="made-up", tax_rate=Decimal("0.06")))))


def test_streams_read_folders_of_part_files_and_resume(spark, sf01, tmp_path):
    lines = spark.read.parquet(f"{sf01}/ledger_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/ledger_lines.parquet")
    columns = ["tenant", "load_day", "kind", "lines", "net_sales"]
    first = spark_records(jobs.stream_ledger_daily_summary(spark, str(tmp_path), f"{tmp_path}/work").select(columns))
    single = jobs.stream_ledger_daily_summary(spark, sf01).select(columns)
    assert first and not diff_rows(first, spark_records(single), columns)
    lines.limit(1).withColumn("rrd_id", F.lit(-1).cast("long")).write.mode("append").parquet(f"{tmp_path}/ledger_lines.parquet")
    again = jobs.stream_ledger_daily_summary(spark, str(tmp_path), f"{tmp_path}/work").agg(F.sum("lines")).first()[0]
    assert again == sum(r["lines"] for r in first) + 1


def test_report_reads_the_ledger_once(spark, sf01):
    report = jobs.daily_pnl(spark, sf01)
    plan = report._jdf.queryExecution().optimizedPlan()
    kept = {line.strip() for line in plan.toString().splitlines() if "rrd_id" in line and "Relation" in line}
    assert not kept, "only the kept summary may read the ledger"


@pytest.mark.parametrize("text,value", [("5.0000000000000000001", None), ("1e-30", None), ("0e5", 0), ("0.000", 0), ("12.0", 12),
                                        ("1e3", 1000), ("1.2345678e7", 12345678), (" 7", 7), ("7.5", None), ("", None), (".0", 0)])
def test_identifiers_with_tiny_fractions(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(lenient_bigint(F.col("t"))).first()[0] == value


def test_statistics_with_a_day_but_no_products_are_not_empty(spark):
    key = dict(tenant="made-up", load_day=DAY)
    debits = table(spark, "ad_debits", *[dict(key, updNum=i, advertId=i) for i in (1, 2, 3)])
    stats = table(spark, "ad_stats", dict(key, advertId=1, days=[("2026-11-10", [])]), dict(key, advertId=2, days=[]))
    row = campaign_stats_coverage(stats, debits).first()
    assert (row.debited, row.covered, row.empty, row.missing) == (3, 0, 1, 1)
    assert multi_day_stats_campaigns(stats).count() == 0
