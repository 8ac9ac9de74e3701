"""Three hand-worked days covering every operation kind and the storage and ad traps.

All rows below are made up for the test.
"""

import datetime as dt

import pytest

from pnlforge import jobs
from tests.landing import D, cards_page, ledger_row, money, stats_row, write_tables

DAY1, DAY2, DAY3 = D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3)
AS_OF = D(2024, 3, 4)
T = "shop"
SALE, RET, COMP, LOG = "Продажа", "Возврат", "Добровольная компенсация при возврате", "Логистика"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    ledger = [
        ledger_row(1, T, DAY1, 101, SALE, quantity=3, price=100, retail=270, pay=240, subject="Shirts"),
        ledger_row(2, T, DAY1, 101, RET, quantity=1, price=100, retail=90, pay=80, subject="Shirts"),
        ledger_row(2, T, DAY1, 101, RET, quantity=1, price=100, retail=90, pay=80, subject="Shirts"),
        ledger_row(3, T, DAY1, 101, LOG, delivery_rub=30, delivery_amount=3, return_amount=1,
                   subject="Shirts"),
        ledger_row(4, T, DAY1, 102, SALE, quantity=2, price=300, retail=560, pay=500, acceptance=5,
                   delivery_rub=99, subject="Shoes"),
        ledger_row(5, T, DAY1, 102, COMP, pay=20, subject="Shoes"),
        ledger_row(6, T, DAY1, 102, "Штраф", pay=77, penalty=15, subject="Shoes"),
        ledger_row(7, T, DAY3, 101, SALE, quantity=1, price=100, retail=90, pay=80, currency="BYN",
                   subject="Shirts"),
    ]
    pages = [cards_page(1, T, [(101, "Shirts"), (102, "Shoes"), (103, "Hats"), (101, "Shirts")], 103)]
    storage = [
        (T, DAY1, 101, "A", money(4)), (T, DAY1, 101, "B", money(6)), (T, DAY1, 103, "A", money(2)),
        (T, DAY1, 104, "A", money(7)), (T, DAY1, 104, "A", money(7)),
        (T, DAY2, 104, "A", money(7)), (T, DAY3, 101, "A", money(10)),
    ]
    debits = [
        (11, T, DAY1, dt.datetime(2024, 3, 1, 8), 1, "camp", "Баланс", money(50)),
        (12, T, DAY1, dt.datetime(2024, 3, 1, 9), 1, "camp", "Счёт", money(30)),
        (13, T, DAY2, dt.datetime(2024, 3, 2, 9), 1, "camp", "Баланс", money(40)),
    ]
    stats = [
        stats_row(T, DAY1, 1, [(101, 50), (102, 30)]),
        stats_row(T, DAY1, 2, [(101, 999)]),
        stats_row(T, DAY2, 1, [(101, 40)]),
    ]
    costs = [(T, 2, "a", 101, money(40)), (T, 3, "b", 101, money(60)), (T, 4, "c", 102, money(120)),
             (T, 5, "d", 105, money(10))]
    fetches = [(i, T, "ledger", day, dt.datetime.combine(day, dt.time(23)), status, None)
               for i, (day, status) in enumerate([(DAY1, 200), (DAY2, 204), (DAY3, 200)])]
    root = write_tables(spark, root, ledger_lines=ledger, card_pages=pages, storage_charges=storage,
                        ad_debits=debits, ad_stats=stats, cost_sheet=costs,
                        seller_rates=[(T, money(0.06))], fetch_log=fetches)
    return root


def _rows(df):
    return {(r.load_day, r.sku, r.currency): r for r in df.collect()}


def test_golden_report(spark, golden):
    rows = _rows(jobs.daily_pnl(spark, golden, as_of=AS_OF))
    assert len(rows) == 13
    expect = {
        (DAY1, 101, "RUB"): dict(net_units=2, net_sales=200, net_realized=180, payable=160,
                                 storage_fee=10, ad_cost=20, payout=100, tax=10.8, vat=9, cogs=100,
                                 profit_before_vat=-10.8, profit_after_vat=-19.8, commission=40),
        (DAY1, 102, "RUB"): dict(net_units=2, net_sales=600, net_realized=560, payable=520,
                                 storage_fee=0, ad_cost=60, payout=440, tax=33.6, vat=28, cogs=240,
                                 profit_before_vat=166.4, profit_after_vat=138.4, commission=80),
        (DAY1, 103, "RUB"): dict(net_units=0, storage_fee=2, ad_cost=0, payout=-2,
                                 profit_after_vat=-2),
        (DAY1, 104, None): dict(net_units=0, storage_fee=7, ad_cost=0, payout=0,
                                profit_after_vat=0),
        (DAY2, 104, None): dict(storage_fee=7, payout=-7, profit_after_vat=-7),
        (DAY2, None, "RUB"): dict(ad_cost=40, payout=-40, profit_after_vat=-40),
        (DAY3, 101, "BYN"): dict(net_units=1, net_sales=100, net_realized=90, payable=80,
                                 storage_fee=10, payout=70, tax=5.4, vat=4.5, cogs=50,
                                 profit_before_vat=14.6, profit_after_vat=10.1, commission=20),
        (DAY3, 101, "RUB"): dict(storage_fee=10, payout=-10, profit_after_vat=-10),
    }
    for key, fields in expect.items():
        row = rows[key]
        for name, value in fields.items():
            assert float(getattr(row, name)) == pytest.approx(value, abs=1e-9), (key, name)
    for key in [(DAY2, 101, "RUB"), (DAY2, 102, "RUB"), (DAY2, 103, "RUB"),
                (DAY3, 102, "RUB"), (DAY3, 103, "RUB")]:
        assert rows[key].payout == 0 and rows[key].net_sales == 0
    assert rows[(DAY1, 101, "RUB")].unit_cost == pytest.approx(50)
    assert all(r.report_date == r.load_day for r in rows.values())


def test_golden_corrected(spark, golden):
    rows = _rows(jobs.daily_pnl_corrected(spark, golden, as_of=AS_OF))
    assert rows[(DAY1, 104, None)].payout == pytest.approx(-7)
    assert rows[(DAY1, 104, None)].profit_after_vat == pytest.approx(-7)
    assert rows[(DAY3, 101, "RUB")].storage_fee == 0
    assert rows[(DAY3, 101, "RUB")].payout == 0
    assert rows[(DAY3, 101, "BYN")].storage_fee == 10


def test_golden_allocation(spark, golden):
    alloc = jobs.ad_allocation(spark, golden, as_of=AS_OF).collect()
    per_day = {}
    for r in alloc:
        per_day[r.load_day] = per_day.get(r.load_day, 0) + r.ad_cost
    assert per_day == {DAY1: pytest.approx(80), DAY2: pytest.approx(40)}
    extra = [r for r in alloc if r.extra]
    assert len(extra) == 1 and extra[0].load_day == DAY2 and extra[0].sku is None


def test_golden_incremental_and_backfill(spark, golden):
    full = sorted((r.load_day, r.sku or 0, r.currency or "", round(r.payout, 6))
                  for r in jobs.daily_pnl(spark, golden, as_of=AS_OF).collect())
    inc = sorted((r.load_day, r.sku or 0, r.currency or "", round(r.payout, 6))
                 for r in jobs.incremental_pnl(spark, golden, as_of=AS_OF).collect())
    assert inc == full
    back = jobs.backfill_until_current(spark, golden, as_of=AS_OF).collect()
    assert sorted({(r.load_day, r.round) for r in back}) == [(DAY1, 1), (DAY2, 2), (DAY3, 3)]
    assert len(back) == len(full)
