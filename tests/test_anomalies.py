"""Fee anomaly flags on a made-up seller series with one spike."""

import datetime as dt
from decimal import Decimal

from pnlforge.operators.forecast import fee_anomaly_flags


def test_one_spike_is_flagged(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(40):
        fee = 1000 if i == 30 else 100 + (i % 5)
        rows.append(("shop", start + dt.timedelta(days=i), Decimal(fee), Decimal(0), Decimal(0),
                     Decimal(0), 0.0, Decimal(0), Decimal(500)))
    report = spark.createDataFrame(
        rows, "tenant string, load_day date, logistics decimal(38,4), penalties decimal(38,4), "
              "acceptance_fee decimal(38,4), storage_fee decimal(38,4), ad_cost double, "
              "commission decimal(38,4), net_sales decimal(38,4)")
    flags = {r.load_day: r for r in fee_anomaly_flags(report).collect()}
    flagged = sorted(day for day, r in flags.items() if r.flagged)
    assert flagged == [start + dt.timedelta(days=30)]
    assert flags[start].history == 0 and not flags[start].flagged
    assert flags[start + dt.timedelta(days=30)].fee_share == 2.0
