"""Which products earn money: margin trends, break-even prices and what moved the profit.

All three start from the daily report, first summed per seller, product and
period, so that later steps see one row where the report has many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.functions import lsum0, month_start, week_start

FIRST_MONDAY = "1970-01-05"


def sku_margin_trend(report: DataFrame) -> DataFrame:
    """Latest weekly margin per seller and SKU, and the slope of a straight line through all of them.

    Weeks without realized sales have no margin.  They are left out, but keep
    their place in time.
    """
    week = week_start(F.col("load_day"))
    weekly = (
        report.where("sku is not null").groupBy("tenant", "sku", week.alias("week"))
        .agg(F.sum("net_realized").alias("realized"), F.sum("profit_after_vat").alias("profit"))
        .where("realized > 0")
        .select("tenant", "sku", "week", (F.col("profit") / F.col("realized").cast("double")).alias("margin"))
    )
    place = F.datediff("week", F.lit(FIRST_MONDAY).cast("date")) / 7
    return (
        weekly.groupBy("tenant", "sku")
        .agg(F.count("margin").alias("weeks"), F.max_by("margin", "week").alias("last_margin"),
             F.regr_slope("margin", place).alias("slope"))
        .where("weeks >= 2")
    )


def break_even_price(corrected: DataFrame) -> DataFrame:
    """The unit price at which each sold product stops losing money, next to its mean price.

    Takes the corrected report, where each fee is deducted exactly once.
    Commission, tax and VAT grow with the price; all other costs are per unit.
    """
    sums = (
        corrected.where("sku is not null").groupBy("tenant", "sku")
        .agg(lsum0("net_units").alias("net_units"),
             *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c)
               for c in ("net_sales", "payable", "tax", "vat", "logistics", "penalties", "acceptance_fee",
                         "storage_fee", "ad_cost", "cogs")])
        .where("net_units > 0 and net_sales > 0")
    )
    return (
        sums.withColumn("price", F.expr("net_sales / net_units"))
        .withColumn("kept", F.expr("(payable - tax - vat) / net_sales"))
        .withColumn("unit_burden", F.expr(
            "(logistics + penalties + acceptance_fee + storage_fee + ad_cost + cogs) / net_units"))
        .select("tenant", "sku", "net_units", "price", "kept", "unit_burden",
                F.expr("case when kept > 0 then unit_burden / kept end").alias("break_even_price"))
    )


def profit_change_drivers(report: DataFrame) -> DataFrame:
    """Each seller's change of profit against the month before, split by what caused it.

    Every product-month counts once as the later and once as the earlier month,
    so both meet in one aggregation and no month is joined with another.
    """
    monthly = report.groupBy("tenant", "sku", month_start(F.col("load_day")).alias("month")).agg(
        lsum0("net_units").alias("units"), F.coalesce(F.sum("profit_after_vat"), F.lit(0.0)).alias("profit"))
    sides = monthly.select("tenant", "sku", F.inline(F.array(
        F.struct("month", F.lit(True).alias("later"), "units", "profit"),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("later"), "units", "profit"))))
    pairs = sides.groupBy("tenant", "sku", "month").agg(
        *[F.coalesce(F.sum(F.when(F.col("later") == later, F.col(c))), F.lit(0)).alias(f"{c}_{name}")
          for c in ("units", "profit") for name, later in (("now", True), ("before", False))],
        F.max("later").alias("later"), F.min("later").alias("all_later"))
    change = F.expr("profit_now - profit_before")
    volume = F.expr("(units_now - units_before) * (profit_before / units_before)")
    sold_now, sold_before = F.col("units_now") > 0, F.col("units_before") > 0

    def total(value, where):
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0.0))

    return (
        pairs.groupBy("tenant", "month")
        .agg(F.max("later").alias("has_now"), (~F.min("all_later")).alias("has_before"),
             F.sum(change).alias("profit_change"),
             total(volume, sold_now & sold_before).alias("volume_effect"),
             total(change - volume, sold_now & sold_before).alias("margin_effect"),
             total(change, sold_now & ~sold_before).alias("started_effect"),
             total(change, ~sold_now & sold_before).alias("stopped_effect"),
             total(change, ~sold_now & ~sold_before).alias("other_effect"))
        .where("has_now and has_before").drop("has_now", "has_before")
    )


def repaired_product_profit(reported: DataFrame, repaired: DataFrame, sheet_costs: DataFrame, code_costs: DataFrame) -> DataFrame:
    """Each product's profit in the report and in a repaired one, and where its unit cost comes from."""
    none, no_units = F.lit(0.0), F.lit(0).cast("bigint")
    both = repaired.select("tenant", "sku", "net_units", none.alias("was"), F.col("profit_after_vat").alias("now")).unionByName(
        reported.select("tenant", "sku", no_units.alias("net_units"), F.col("profit_after_vat").alias("was"), none.alias("now")))
    sources = (sheet_costs.select("tenant", "sku", F.lit("sheet").alias("cost_source"))
               .unionByName(code_costs.select("tenant", "sku", F.lit("article_code").alias("cost_source"))))
    return (
        both.groupBy("tenant", "sku").agg(lsum0("net_units").alias("net_units"), F.sum("was").alias("reported_profit"),
                                          F.sum("now").alias("repaired_profit"))
        .join(sources, ["tenant", "sku"], "left")
        .select("tenant", "sku", "net_units", F.coalesce("cost_source", F.lit("none")).alias("cost_source"), "reported_profit", "repaired_profit")
    )
