"""Hand-worked figures for product, campaign and warehouse economics, and the stored tables built on the report.

All rows are made up for the test.
"""

import datetime as dt

import pytest

from pnlforge import schemas
from pnlforge.operators import advertising, fees, ledger, product_economics as economics
from pnlforge.plans.export import export_report_csv, read_report_csv
from tests.landing import D, ledger_row, money, stats_row

SALE = "Продажа"


def sale(day, sku, units=1, realized=100, profit=0.0, tenant="shop", **more):
    return dict(tenant=tenant, load_day=day, sku=sku, net_units=units, net_realized=realized, net_sales=realized,
                profit_after_vat=profit, **more)


def test_warehouse_rate_covers_matched_charges_only(spark):
    day = D(2024, 3, 1)
    storage = spark.createDataFrame(
        [("a", day, 1, "North", money(6)), ("a", day, 1, "North", money(6)), ("a", day, None, "North", money(2)),
         ("b", day, 1, "North", money(50)), ("a", day, 1, None, money(3))], schemas.STORAGE_CHARGES)
    stock = spark.createDataFrame(
        [(1, "a", day, "North", 1, 3), (2, "a", day, "North", None, 1), (3, "a", day, None, 1, 0), (4, "a", day, "South", 1, 5)],
        schemas.STOCK_COUNTS)
    rows = {r.warehouse: r[1:] for r in fees.fee_rate_by_warehouse(storage, stock).collect()}
    assert rows == {"North": (58, 4, 8, 4, 2.0), None: (3, 0, 0, 0, None), "South": (0, 5, 0, 0, None)}


def test_campaigns_share_a_products_sales(spark):
    day = D(2024, 3, 1)
    stats = spark.createDataFrame([stats_row("a", day, 1, [(7, 30), (None, 5)]), stats_row("a", day, 2, [(7, 10), (8, 10)]),
                                   stats_row("a", day, 3, [(7, 99)])], schemas.AD_STATS)
    debits = spark.createDataFrame([(i, "a", day, dt.datetime(2024, 3, 1), i, "c", None, money(1)) for i in (1, 2)], schemas.AD_DEBITS)
    facts = ledger.ledger_facts(spark.createDataFrame(
        [ledger_row(1, "a", day, 7, SALE, quantity=2, price=200), ledger_row(2, "a", day, 9, SALE, quantity=1, price=50)],
        schemas.LEDGER_LINES))
    days = spark.createDataFrame([("a", day)], "tenant string, load_day date")
    rows = {r.advertId: r[2:] for r in advertising.campaign_sales_return(stats, debits, facts, days).collect()}
    assert rows == {1: (1, 1, 35, 300.0, pytest.approx(35 / 300)), 2: (1, 2, 20, 100.0, pytest.approx(0.2))}


def test_barcodes_recover_skus_of_the_same_seller(spark):
    day = D(2024, 3, 1)

    def line(rrd_id, tenant, sku, barcode):
        row = list(ledger_row(rrd_id, tenant, day, sku, SALE, quantity=1, price=10))
        row[7] = barcode
        return tuple(row)

    lines = [line(1, "a", 5, "77"), line(2, "a", "?", " 77.0 "), line(2, "a", "?", " 77.0 "), line(3, "b", None, "77"),
             line(4, "a", 5, "88"), line(5, "a", 6, "88"), line(6, "a", None, "88"), line(7, "a", None, None)]
    found = ledger.recovered_line_skus(spark.createDataFrame(lines, schemas.LEDGER_LINES)).collect()
    assert sorted((r.rrd_id, r.candidates, r.recovered_sku) for r in found) == [(2, 1, 5), (3, 0, None), (6, 2, None), (7, 0, None)]
