"""Write small hand-built landed tables for tests."""

import datetime as dt
from decimal import Decimal

from pnlforge import schemas

D = dt.date


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def ledger_row(rrd_id, tenant, day, sku, oper, quantity=0, price=0, retail=0, pay=0,
               delivery_rub=0, delivery_amount=0, return_amount=0, penalty=0, acceptance=0,
               currency="RUB", subject=None, date_from=None, brand=None, size=None):
    return (rrd_id, tenant, day, date_from or day.isoformat(), currency, subject,
            None if sku is None else str(sku), "4600000000001", brand, size, oper, "art", "Koledino",
            dt.datetime.combine(day, dt.time(9)), quantity, delivery_amount, return_amount,
            money(price), money(retail), money(delivery_rub), money(pay), money(penalty),
            money(acceptance))


def cards_page(page_id, tenant, cards, cursor_sku=None):
    return (page_id, tenant, [(sku, subj) for sku, subj in cards],
            ("2024-03-01T00:00:00Z", cursor_sku))


def stats_row(tenant, day, advert, entries, extra_days=()):
    first = (day.isoformat(), [(1, [(sku, money(v)) for sku, v in entries])])
    days = [first] + [(d.isoformat(), [(1, [(sku, money(v)) for sku, v in e])]) for d, e in extra_days]
    return (tenant, day, advert, days)


def write_tables(spark, root, **rows):
    """Write each named table's rows (tuples in schema order) as ``<root>/<name>.parquet``."""
    for name, schema in schemas.TABLES.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return str(root)
