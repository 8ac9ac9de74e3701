"""Cost sheets: unit cost prices per seller and SKU.

A sheet row landed twice is the same ``(tenant, row_no)`` and equal in every
column; such copies count once.  The unit cost is the plain mean of a SKU's sheet rows, computed as a
decimal sum divided by a count so that it does not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlforge.functions.columns import lenient_bigint


def sheet_rows(sheet: DataFrame) -> DataFrame:
    return sheet.select("tenant", "row_no", "nm_id", "cost_rub").distinct()


def mean_unit_cost(sheet: DataFrame) -> DataFrame:
    """Each seller's SKU with the unweighted mean of its sheet costs."""
    return (
        sheet_rows(sheet)
        .where(F.col("nm_id").isNotNull())
        .groupBy("tenant", F.col("nm_id").alias("sku"))
        .agg(
            (F.sum("cost_rub").cast("double") / F.count("cost_rub")).alias("unit_cost"),
            F.count(F.lit(1)).alias("cost_rows"),
        )
    )


def cost_sheet_conflicts(sheet: DataFrame) -> DataFrame:
    """SKUs listed on a sheet more than once with differing costs."""
    return (
        sheet_rows(sheet)
        .where(F.col("nm_id").isNotNull() & F.col("cost_rub").isNotNull())
        .groupBy("tenant", F.col("nm_id").alias("sku"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("cost_rub").alias("min_cost"),
            F.max("cost_rub").alias("max_cost"),
            (F.sum("cost_rub").cast("double") / F.count("cost_rub")).alias("mean_cost"),
            F.countDistinct("cost_rub").alias("costs"),
        )
        .where(F.col("costs") >= 2)
        .drop("costs")
    )


def sheet_row_status(sheet: DataFrame) -> DataFrame:
    """Every sheet row, whether its cost can be used, and the unit cost that results for its SKU."""
    rows = sheet_rows(sheet).select(
        "tenant", F.col("row_no").alias("sheet_row"), F.col("nm_id").alias("sku"), F.col("cost_rub").alias("cost"),
        F.when(F.col("nm_id").isNull(), "missing_sku").when(F.col("cost_rub").isNull(), "missing_cost")
        .otherwise("usable").alias("status"))
    unit_costs = rows.where("status = 'usable'").groupBy("tenant", "sku", "status").agg(
        (F.sum("cost").cast("double") / F.count("cost")).alias("unit_cost"))
    return rows.join(unit_costs, ["tenant", "sku", "status"], "left").select(
        "tenant", "sheet_row", "sku", "cost", "status", "unit_cost")


def article_code(text: Column) -> Column:
    """A seller's article code without case, outer white space and a closing remark in parentheses; null if blank."""
    code = F.regexp_replace(F.lower(text), r"^\s+|\s*(\([^()]*\)\s*)?$", "")
    return F.when(code != "", code)


def article_code_costs(lines: DataFrame, sheet: DataFrame) -> DataFrame:
    """Unit cost of each SKU from the sheet rows that carry one of its article codes, whatever SKU stands there."""
    codes = (lines.select("tenant", lenient_bigint(F.col("nm_id")).alias("sku"), article_code(F.col("sa_name")).alias("code"))
             .where("sku is not null and code is not null").distinct())
    costs = (sheet.where("cost_rub is not null").select("tenant", "row_no", article_code(F.col("vendor_code")).alias("code"), "cost_rub")
             .distinct())
    return (codes.join(costs, ["tenant", "code"]).select("tenant", "sku", "row_no", "cost_rub").distinct()
            .groupBy("tenant", "sku").agg(F.count("*").alias("sheet_rows"), (F.sum("cost_rub").cast("double") / F.count("*")).alias("unit_cost")))


def costs_by_article_code(uncosted: DataFrame, lines: DataFrame, sheet: DataFrame) -> DataFrame:
    """Sold products without a unit cost, with the cost that their article codes lead to."""
    return uncosted.join(article_code_costs(lines, sheet), ["tenant", "sku"], "left").select(
        "tenant", "sku", "net_units", F.coalesce("sheet_rows", F.lit(0)).cast("bigint").alias("sheet_rows"), "unit_cost",
        (F.col("unit_cost") * F.col("net_units")).alias("missing_cogs"))
