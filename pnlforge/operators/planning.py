"""What to expect next: late settlement lines still to come, and stock that runs out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.functions import lsum0, sum0

K = ["tenant", "load_day"]
SKU = ["tenant", "sku"]


def restock_plan(facts: DataFrame, counts: DataFrame, intake: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """How long each selling product's stock lasts, and what is missing to sell as much again in ``days`` days.

    Stock is the latest count in all warehouses, moved on by later intake and
    sales.  A product never counted has unknown stock.  ``facts`` needs sku and net_units.
    """
    earlier = F.col("load_day") < F.lit(as_of)
    recent = F.col("load_day") >= F.lit(as_of - dt.timedelta(days=days))
    none = F.lit(0).cast("bigint")
    moves = (
        facts.where(earlier).select(*K, "sku", F.when(recent, F.col("net_units")).otherwise(none).alias("sold"),
                                    (-F.col("net_units")).alias("moved"))
        .unionByName(intake.where(earlier).select(*K, F.col("nmId").alias("sku"), none.alias("sold"), F.col("count").alias("moved")))
        .where("sku is not null").groupBy(*K, "sku").agg(lsum0("sold").alias("sold"), lsum0("moved").alias("moved"))
    )
    latest = (
        counts.where(earlier & F.col("nmId").isNotNull() & F.col("units").isNotNull())
        .groupBy(*K, F.col("nmId").alias("sku")).agg(F.sum("units").alias("units"))
        .groupBy(*SKU).agg(F.max(F.struct("load_day", "units")).alias("latest"))
        .select(*SKU, F.col("latest.load_day").alias("counted_on"), F.col("latest.units").alias("counted"))
    )
    left = F.greatest(F.col("counted") + F.coalesce("moved_since", none), none)
    return (
        moves.join(latest, SKU, "left").groupBy(*SKU, "counted_on", "counted")
        .agg(F.sum("sold").alias("sold"), F.sum(F.when(F.col("load_day") > F.col("counted_on"), F.col("moved"))).alias("moved_since"))
        .where("sold > 0").withColumn("units_left", F.when(F.col("counted").isNotNull(), left))
        .select(*SKU, "sold", "counted_on", "units_left", (F.col("units_left") / (F.col("sold") / days)).alias("days_left"),
                F.when(F.col("units_left").isNotNull(), F.greatest(F.col("sold") - F.col("units_left"), none)).alias("restock_units"))
    )


def expected_final_sales(facts: DataFrame, days: DataFrame, open_days: int = 14) -> DataFrame:
    """Sales of the latest dates so far, and what they come to once late lines are in.

    How much of a date's sales is in after so many days is learned from each
    seller's older dates.  ``facts`` needs report_date and net_sales; ``days``
    lists the processed seller-days.
    """
    spans = days.groupBy("tenant").agg(F.min("load_day").alias("oldest"), F.max("load_day").alias("newest"))
    by_date = (
        facts.where("report_date is not null").join(days.select(*K), K, "left_semi")
        .groupBy("tenant", "report_date", F.datediff("load_day", "report_date").alias("delay")).agg(sum0("net_sales").alias("net_sales"))
        .join(spans, "tenant").withColumn("age", F.datediff("newest", "report_date"))
    )
    arrived = (by_date.where((F.col("age") >= open_days) & (F.col("report_date") >= F.col("oldest")))
               .groupBy("tenant", "delay").agg(F.sum("net_sales").alias("arrived")))
    fresh = (by_date.where(F.col("age").between(0, open_days - 1)).groupBy("tenant", "report_date", "age")
             .agg(F.sum("net_sales").cast("decimal(38,4)").alias("settled_sales")))
    in_time = F.sum(F.when(F.col("delay") <= F.col("age"), F.col("arrived")))
    share = F.when((F.col("in_time") > 0) & (F.col("total") > 0), F.col("in_time").cast("double") / F.col("total").cast("double"))
    # At most ``open_days`` dates of a seller meet its delays, each a single row by now.
    return (
        fresh.join(arrived, "tenant", "left").groupBy("tenant", "report_date", "settled_sales", "age")
        .agg(in_time.alias("in_time"), F.sum("arrived").alias("total")).withColumn("share", share)
        .select("tenant", "report_date", "age", "settled_sales", "share", (F.col("settled_sales").cast("double") / F.col("share")).alias("expected_sales"))
    )
