"""How the daily summary's work is dealt out to tasks."""

import datetime as dt

from pyspark.sql import functions as F

from pnlforge.operators.summary import facts_on_days, zero_spine
from pnlforge.schemas import LEDGER_LINES


def test_zero_rows_of_a_short_catalogue_are_made_by_several_tasks(spark):
    cards = spark.range(6000).coalesce(1).select(F.lit("shop").alias("tenant"), F.col("id").alias("sku"), F.lit("Hats").alias("subject"))
    first = F.lit(dt.date(2024, 3, 1))
    days = spark.range(100).select(F.lit("shop").alias("tenant"), F.date_add(first, F.col("id").cast("int")).alias("load_day"))
    tasks = zero_spine(cards, days).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 600_000
    assert max(t["count"] for t in tasks) < 300_000


def test_copies_of_a_large_ledger_are_removed_by_several_tasks(spark):
    day = dt.date(2024, 3, 1)
    known = {"rrd_id": F.col("id") % 600_000, "tenant": F.lit("shop"), "load_day": F.lit(day)}
    lines = spark.range(600_100).coalesce(1).select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LEDGER_LINES])
    days = spark.range(1).select(known["tenant"].alias("tenant"), known["load_day"].alias("load_day"))
    tasks = facts_on_days(lines, days, day, day).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 600_000
    assert max(t["count"] for t in tasks) < 300_000
