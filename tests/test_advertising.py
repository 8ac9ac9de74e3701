"""Advertising jobs on hand-made statistics."""

from decimal import Decimal

from pnlforge.operators.advertising import multi_day_stats_campaigns

SCHEMA = ("tenant string, load_day string, advertId long, "
          "days array<struct<date: string, apps: array<struct<nms: array<struct<nmId: long, sum: decimal(18,4)>>>>>>")


def test_first_date_does_not_depend_on_row_order(spark):
    def day(date, spend):
        return date, [([(1, Decimal(spend))],)]

    rows = [("a", "2024-05-03", 7, [day("2024-05-02", 1), day("2024-05-03", 4)]),
            ("a", "2024-05-03", 7, [day("2024-05-01", 1), day("2024-05-02", 5), day("2024-05-03", 6)]),
            ("a", "2024-05-03", 8, [day("2024-05-03", 9)])]
    for order in (rows, rows[::-1]):
        found = multi_day_stats_campaigns(spark.createDataFrame(order, SCHEMA).coalesce(1)).collect()
        assert [(r.advertId, r.entries, r.first_date, r.ignored_spend) for r in found] == [(7, 3, "2024-05-01", Decimal(15))]
