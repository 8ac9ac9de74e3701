"""Storage and warehouse intake fees.

Storage rows landed twice are identical in every column, so removing repeats
and summing per SKU can share one exchange: rows are hash-partitioned by
``(tenant, load_day, nmId)`` once, and both the de-duplication and the per-SKU
sum run inside those partitions.  A SKU has at most one charge per warehouse a
day, so these groups stay small even for the dominant seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.functions import lsum0, safe_ratio, sum0

STORAGE_KEY = ["tenant", "load_day", "nmId"]


def storage_by_sku(storage: DataFrame) -> DataFrame:
    """Paid storage per seller, day and SKU; landing repeats count once."""
    distinct_rows = (
        storage.select("tenant", "load_day", "nmId", "warehouse", "warehousePrice")
        .repartition(*STORAGE_KEY)
        .dropDuplicates()
    )
    return (
        distinct_rows.groupBy(*STORAGE_KEY)
        .agg(sum0("warehousePrice").alias("storage_fee"), F.count(F.lit(1)).alias("charges"))
        .withColumnRenamed("nmId", "sku")
    )


def warehouse_storage_by_day(storage: DataFrame) -> DataFrame:
    """Paid storage per seller, day and warehouse; landing repeats count once."""
    key = ["tenant", "load_day", "warehouse"]
    return (
        storage.select("tenant", "load_day", "nmId", "warehouse", "warehousePrice")
        .dropDuplicates()
        .groupBy(*key)
        .agg(
            sum0("warehousePrice").alias("storage_fee"),
            F.countDistinct("nmId").alias("skus"),
            F.count(F.when(F.col("warehousePrice") < 0, 1)).alias("refunds"),
        )
    )


def fee_rate_by_warehouse(storage: DataFrame, stock: DataFrame) -> DataFrame:
    """What each warehouse charges for one unit and day, over all sellers.

    Charges and counts of the same seller, day, product and warehouse are
    matched by grouping them together, where null equals null.  Only charges
    with counted units enter the rate.
    """
    key = [*STORAGE_KEY, "warehouse"]
    charged = (storage.select(*key, "warehousePrice").distinct()
               .select(*key, F.col("warehousePrice").alias("fee"), F.lit(True).alias("charged")))
    counted = stock.select(*key, "units")
    matched = F.col("charged") & (F.col("units") > 0)
    return (
        charged.unionByName(counted, allowMissingColumns=True)
        .groupBy(*key).agg(sum0("fee").alias("fee"), lsum0("units").alias("units"), F.max("charged").alias("charged"))
        .groupBy("warehouse")
        .agg(sum0("fee").alias("storage_fee"), lsum0("units").alias("unit_days"),
             sum0(F.when(matched, F.col("fee"))).alias("matched_fee"),
             lsum0(F.when(matched, F.col("units"))).alias("matched_unit_days"))
        .withColumn("fee_per_unit_day", safe_ratio(F.col("matched_fee"), F.col("matched_unit_days")))
    )


def acceptance_by_sku(intake: DataFrame) -> DataFrame:
    """Paid warehouse intake per seller, day and SKU from the intake feed.

    The feed has no line id, so every row counts.  This figure stands apart
    from the profit-and-loss report, which uses the ledger's intake fee.
    """
    return (
        intake.groupBy("tenant", "load_day", "nmId")
        .agg(
            sum0("total").alias("intake_fee"),
            lsum0("count").alias("units"),
            F.countDistinct("giId").alias("supplies"),
        )
        .withColumnRenamed("nmId", "sku")
    )


def acceptance_reconciliation(facts: DataFrame, intake: DataFrame) -> DataFrame:
    """Ledger intake fee against the intake feed, per seller and day."""
    ledger = facts.groupBy("tenant", "load_day").agg(sum0("acceptance_fee").alias("ledger_fee"))
    feed = intake.groupBy("tenant", "load_day").agg(sum0("total").alias("intake_fee"))
    zero = F.lit(0).cast("decimal(38,4)")
    return (
        ledger.join(feed, ["tenant", "load_day"], "full")
        .select(
            "tenant", "load_day",
            F.coalesce("ledger_fee", zero).alias("ledger_fee"),
            F.coalesce("intake_fee", zero).alias("intake_fee"),
        )
        .withColumn("gap", (F.col("ledger_fee") - F.col("intake_fee")).cast("decimal(38,4)"))
    )
