"""Which days a run processes: failures, pending days and resumed runs (made-up rows)."""

import datetime as dt

from pnlforge.operators.fetches import loadable_days
from tests.landing import D, money

AS_OF = D(2024, 3, 4)


def _log(spark, rows):
    from pnlforge import schemas
    return spark.createDataFrame(rows, schemas.FETCH_LOG)


def test_failed_ledger_day_stops_only_that_seller(spark):
    t = dt.datetime(2024, 3, 5)
    rows = []
    for i, day in enumerate([D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3)]):
        rows.append((10 + i, "a", "ledger", day, t, 200, None))
        rows.append((20 + i, "b", "ledger", day, t, 500 if i == 1 else 200,
                     "timeout" if i == 1 else None))
    rows.append((30, "b", "storage", D(2024, 3, 3), t, 500, "down"))
    rows.append((31, "a", "ledger", D(2024, 3, 2), t - dt.timedelta(hours=1), 500, "x"))
    rates = spark.createDataFrame([("a", money(0.06)), ("b", money(0.06))], "tenant string, tax_rate decimal(6,4)")
    got = sorted((r.tenant, r.load_day) for r in loadable_days(_log(spark, rows), rates, AS_OF, 109).collect())
    assert got == [("a", D(2024, 3, 1)), ("a", D(2024, 3, 2)), ("a", D(2024, 3, 3)),
                   ("b", D(2024, 3, 1))]


def test_later_success_replaces_failure_and_duplicates_tie_on_fetch_id(spark):
    t = dt.datetime(2024, 3, 5)
    rows = [(1, "a", "ledger", D(2024, 3, 1), t, 200, None),
            (2, "a", "ledger", D(2024, 3, 1), t, 204, None),
            (3, "a", "ledger", D(2024, 3, 1), t - dt.timedelta(hours=2), 500, "x")]
    rates = spark.createDataFrame([("a", money(0.06))], "tenant string, tax_rate decimal(6,4)")
    got = loadable_days(_log(spark, rows), rates, AS_OF, 109).collect()
    assert [(r.load_day, r.no_content) for r in got] == [(D(2024, 3, 1), True)]
