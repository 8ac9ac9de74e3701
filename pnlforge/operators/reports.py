"""Roll-ups and rankings over the daily report and the ledger facts.

Per-seller time series (running profit, trailing averages, day-over-day change)
are windows over one row per seller-day, so a window partition holds at most the
processed days of one seller.  Rankings of products within a seller filter on
``row_number``; Spark then applies a partial per-task group limit before the
shuffle, so a seller with millions of SKUs sends only its local top rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlforge.functions import lsum0, month_start, safe_ratio, sum0, week_start

K = ["tenant", "load_day"]


def _dsum(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0)).alias(c)


# --- over the daily report -------------------------------------------------------

def payout_by_tenant_day(report: DataFrame) -> DataFrame:
    return report.groupBy(*K).agg(
        sum0("payable").alias("payable"), sum0("logistics").alias("logistics"),
        sum0("storage_fee").alias("storage_fee"), _dsum("ad_cost"), _dsum("payout"),
        _dsum("tax"), _dsum("cogs"), _dsum("profit_after_vat"),
    )


def tenant_daily_kpis(report: DataFrame) -> DataFrame:
    per_sku = report.where(F.col("sku").isNotNull()).groupBy(*K, "sku").agg(
        F.sum("net_units").alias("units"))
    active = per_sku.where(F.col("units") != 0).groupBy(*K).agg(
        F.count(F.lit(1)).alias("active_skus"))
    day = report.groupBy(*K).agg(
        lsum0("net_units").alias("net_units"), sum0("net_sales").alias("net_sales"),
        sum0("net_realized").alias("net_realized"), sum0("commission").alias("commission"),
        F.sum("ad_cost").alias("ad_cost"), F.sum("profit_after_vat").alias("profit"),
    )
    return day.join(active, K, "left").select(
        *K, "net_units", "net_sales", "net_realized",
        safe_ratio(F.col("commission"), F.col("net_sales")).alias("commission_rate"),
        safe_ratio(F.col("ad_cost"), F.col("net_sales")).alias("ad_share"),
        safe_ratio(F.col("profit"), F.col("net_realized")).alias("margin"),
        F.coalesce("active_skus", F.lit(0).cast("bigint")).alias("active_skus"),
    )


def ad_cost_share_by_subject(report: DataFrame) -> DataFrame:
    by_subject = report.where(F.col("ad_cost") != 0).groupBy(*K, "subject").agg(
        F.sum("ad_cost").alias("ad_cost"))
    day_total = F.sum("ad_cost").over(Window.partitionBy(*K))
    return by_subject.select(
        *K, "subject", "ad_cost",
        safe_ratio(F.col("ad_cost"), day_total).alias("share"),
    )


def monthly_pnl_by_tenant(report: DataFrame) -> DataFrame:
    return report.groupBy("tenant", month_start(F.col("load_day")).alias("month")).agg(
        F.countDistinct("load_day").alias("days"),
        lsum0("net_units").alias("net_units"), sum0("net_sales").alias("net_sales"),
        sum0("payable").alias("payable"), sum0("storage_fee").alias("storage_fee"),
        _dsum("ad_cost"), _dsum("payout"), _dsum("tax"), _dsum("vat"), _dsum("cogs"),
        _dsum("profit_after_vat"),
    )


def weekly_pnl_by_subject(report: DataFrame) -> DataFrame:
    return report.groupBy("tenant", week_start(F.col("load_day")).alias("week"), "subject").agg(
        lsum0("net_units").alias("net_units"), sum0("net_sales").alias("net_sales"),
        _dsum("ad_cost"), _dsum("profit_after_vat"),
    )


def fee_breakdown_by_tenant_month(report: DataFrame) -> DataFrame:
    sums = report.groupBy("tenant", month_start(F.col("load_day")).alias("month")).agg(
        sum0("logistics").alias("logistics"), sum0("penalties").alias("penalties"),
        sum0("acceptance_fee").alias("acceptance_fee"), sum0("storage_fee").alias("storage_fee"),
        _dsum("ad_cost"), sum0("commission").alias("commission"),
    )
    total = (F.col("logistics").cast("double") + F.col("penalties").cast("double")
             + F.col("acceptance_fee").cast("double") + F.col("storage_fee").cast("double")
             + F.col("ad_cost") + F.col("commission").cast("double"))
    return sums.withColumn("total_fees", total)


def sku_totals(report: DataFrame) -> DataFrame:
    """Per seller and SKU over all days: profit and net units."""
    return report.where(F.col("sku").isNotNull()).groupBy("tenant", "sku").agg(
        F.coalesce(F.sum("profit_after_vat"), F.lit(0.0)).alias("profit"),
        lsum0("net_units").alias("net_units"),
    )


def top_profit_skus(report: DataFrame, k: int = 10) -> DataFrame:
    """Each seller's ``k`` most profitable SKUs; ties go to the smaller SKU."""
    order = Window.partitionBy("tenant").orderBy(F.col("profit").desc(), F.col("sku").asc())
    return (
        sku_totals(report)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("tenant", F.col("rank").cast("int").alias("rank"), "sku", "profit", "net_units")
    )


def loss_making_skus(report: DataFrame) -> DataFrame:
    daily = report.where(F.col("sku").isNotNull()).groupBy("tenant", "sku", "load_day").agg(
        F.sum("profit_after_vat").alias("day_profit"), F.sum("net_units").alias("day_units"))
    return (
        daily.groupBy("tenant", "sku").agg(
            F.coalesce(F.sum("day_profit"), F.lit(0.0)).alias("profit"),
            lsum0("day_units").alias("net_units"),
            F.count(F.when(F.col("day_profit") < 0, 1)).alias("loss_days"),
        )
        .where((F.col("profit") < 0) & (F.col("net_units") > 0))
    )


def running_profit_by_tenant(report: DataFrame) -> DataFrame:
    daily = report.groupBy(*K).agg(
        F.coalesce(F.sum("profit_after_vat"), F.lit(0.0)).alias("day_profit"))
    upto = Window.partitionBy("tenant").orderBy("load_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_profit", F.sum("day_profit").over(upto))


def subject_margin_ranking(report: DataFrame) -> DataFrame:
    per_subject = report.where(F.col("subject").isNotNull()).groupBy("tenant", "subject").agg(
        sum0("net_realized").alias("net_realized"),
        F.coalesce(F.sum("profit_after_vat"), F.lit(0.0)).alias("profit"),
    ).where(F.col("net_realized") > 0)
    ranked = per_subject.withColumn(
        "margin", F.col("profit") / F.col("net_realized").cast("double"))
    order = Window.partitionBy("tenant").orderBy(F.col("margin").desc(), F.col("subject").asc())
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def uncosted_sold_skus(report: DataFrame, unit_costs: DataFrame, sheet: DataFrame) -> DataFrame:
    costed = unit_costs.where(F.col("unit_cost").isNotNull()).select("tenant", "sku")
    sheets = sheet.select("tenant").distinct().withColumn("has_sheet", F.lit(True))
    sold = report.where(F.col("sku").isNotNull()).groupBy("tenant", "sku").agg(
        lsum0("net_units").alias("net_units"), sum0("net_sales").alias("net_sales"))
    return (
        sold.where(F.col("net_units") != 0)
        .join(costed, ["tenant", "sku"], "left_anti")
        .join(sheets, "tenant", "left")
        .select("tenant", "sku", "net_units", "net_sales",
                F.coalesce("has_sheet", F.lit(False)).alias("has_sheet"))
    )


def sku_ad_spend_vs_allocated(report: DataFrame, spend_by_sku: DataFrame,
                              days: DataFrame) -> DataFrame:
    direct = (
        spend_by_sku.where(F.col("sku").isNotNull() & (F.col("spend") != 0))
        .join(days.select(*K), K, "left_semi")
        .select(*K, "sku", F.col("spend").alias("direct_spend"))
    )
    allocated = (
        report.where(F.col("sku").isNotNull()).groupBy(*K, "sku")
        .agg(F.sum("ad_cost").alias("allocated")).where(F.col("allocated") != 0)
    )
    joined = direct.join(allocated, K + ["sku"], "full")
    return joined.select(
        *K, "sku",
        F.coalesce("direct_spend", F.lit(0).cast("decimal(38,4)")).alias("direct_spend"),
        F.coalesce("allocated", F.lit(0.0)).alias("allocated"),
    ).withColumn("gap", F.col("allocated") - F.col("direct_spend").cast("double"))


def storage_fee_attribution(summary: DataFrame, storage: DataFrame,
                            unallocated: DataFrame) -> DataFrame:
    rows = summary.groupBy(*K, "sku").agg(F.count(F.lit(1)).alias("summary_rows"))
    s, r = storage.alias("s"), rows.alias("r")
    joined = s.join(
        r, (F.col("s.tenant") == F.col("r.tenant")) & (F.col("s.load_day") == F.col("r.load_day"))
        & F.col("s.sku").eqNullSafe(F.col("r.sku")), "left",
    ).select("s.tenant", "s.load_day", "s.sku", "s.storage_fee",
             F.coalesce("r.summary_rows", F.lit(0).cast("bigint")).alias("summary_rows"))
    flagged = joined.join(unallocated.select(*K).withColumn("unallocated", F.lit(True)), K, "left")
    outcome = (
        F.when(F.col("summary_rows") == 1, "once")
        .when(F.col("summary_rows") > 1, "duplicated")
        .when(F.col("unallocated").isNull(), "undeducted")
        .otherwise("storage_only_deducted")
    )
    return flagged.select(
        *K, "sku", "storage_fee", "summary_rows", outcome.alias("outcome"),
        (F.col("storage_fee") * F.greatest(F.col("summary_rows"), F.lit(1)))
        .cast("decimal(38,4)").alias("booked"),
    )


# --- per-seller daily sales series -------------------------------------------------

def net_sales_7day_avg(day_sales: DataFrame) -> DataFrame:
    day_no = F.datediff(F.col("load_day"), F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("tenant").orderBy(day_no).rangeBetween(-6, 0)
    return day_sales.select(
        *K, "day_sales",
        F.count(F.lit(1)).over(week).cast("int").alias("days_in_window"),
        (F.sum(F.col("day_sales").cast("double")).over(week)
         / F.count(F.lit(1)).over(week)).alias("avg_sales"),
    )


def day_over_day_sales_change(day_sales: DataFrame) -> DataFrame:
    order = Window.partitionBy("tenant").orderBy("load_day")
    return day_sales.select(
        *K, "day_sales",
        F.lag("load_day").over(order).alias("prev_day"),
        F.lag("day_sales").over(order).alias("prev_sales"),
    ).withColumn("change", (F.col("day_sales") - F.col("prev_sales")).cast("decimal(38,4)"))


# --- over the ledger facts ----------------------------------------------------------------

def operation_kind_totals(facts: DataFrame) -> DataFrame:
    """Facts carrying the landed ``supplier_oper_name`` and raw amounts."""
    return facts.groupBy(*K, "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        lsum0("quantity").alias("quantity"),
        sum0("retail_amount").alias("retail_amount"),
        sum0("ppvz_for_pay").alias("ppvz_for_pay"),
        sum0("delivery_rub").alias("delivery_rub"),
        sum0("penalty").alias("penalty"),
        F.countDistinct("supplier_oper_name").alias("named"),
        F.max(F.col("supplier_oper_name").isNull().cast("int")).alias("unnamed"),
    ).withColumn("other_names", (F.col("named") + F.col("unnamed")).cast("bigint")).drop(
        "named", "unnamed")


def return_rate_by_sku(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("sku").isNotNull() & F.col("kind").isin("sale", "return"))
    sums = rows.groupBy("tenant", "sku").agg(
        lsum0(F.when(F.col("kind") == "sale", F.col("quantity"))).alias("sold_units"),
        lsum0(F.when(F.col("kind") == "return", F.col("quantity"))).alias("returned_units"),
    )
    return sums.withColumn("return_rate", safe_ratio(F.col("returned_units"), F.col("sold_units")))


def logistics_cost_per_unit(facts: DataFrame) -> DataFrame:
    rows = facts.where((F.col("kind") == "logistics") & F.col("sku").isNotNull())
    sums = rows.groupBy("tenant", "sku").agg(
        sum0("logistics").alias("logistics"),
        lsum0("delivered_units").alias("deliveries"),
        lsum0("refused_units").alias("refusals"),
    )
    return sums.withColumn(
        "cost_per_unit", safe_ratio(F.col("logistics"), F.col("deliveries") + F.col("refusals")))


def brand_sales_summary(facts: DataFrame) -> DataFrame:
    return facts.groupBy("tenant", F.upper(F.col("brand_name")).alias("brand")).agg(
        F.count(F.lit(1)).alias("lines"), lsum0("net_units").alias("net_units"),
        sum0("net_sales").alias("net_sales"), F.countDistinct("sku").alias("skus"),
    )


def currency_mix_by_tenant(facts: DataFrame) -> DataFrame:
    per = facts.groupBy("tenant", "currency").agg(
        F.count(F.lit(1)).alias("lines"), sum0("net_sales").alias("net_sales"))
    return per.withColumn(
        "line_share", F.col("lines") / F.sum("lines").over(Window.partitionBy("tenant")))


def late_settlement_lines(facts: DataFrame) -> DataFrame:
    late = facts.where(F.col("report_date").isNotNull()
                       & (F.col("report_date") != F.col("load_day")))
    return late.groupBy(*K, "report_date").agg(
        F.count(F.lit(1)).alias("lines"), sum0("net_sales").alias("net_sales"),
        sum0("payable").alias("payable"),
    ).select(*K, "report_date",
             F.datediff("load_day", "report_date").cast("int").alias("lag_days"),
             "lines", "net_sales", "payable")


def size_mix_by_subject(facts: DataFrame) -> DataFrame:
    sales = facts.where(F.col("kind") == "sale")
    per = sales.groupBy("tenant", "subject", F.col("ts_name").alias("size")).agg(
        lsum0("quantity").alias("units"))
    total = F.sum("units").over(Window.partitionBy("tenant", "subject"))
    return per.withColumn("share", safe_ratio(F.col("units"), total))


def penalty_lines_by_tenant(facts: DataFrame) -> DataFrame:
    fined = facts.where(F.col("penalties") != 0)
    return fined.groupBy("tenant", month_start(F.col("load_day")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), sum0("penalties").alias("penalties"),
        F.countDistinct("sku").alias("skus"), F.countDistinct("kind").alias("kinds"),
    )


def tenants_without_rates(tables: dict[str, DataFrame], lines: DataFrame,
                          rates: DataFrame) -> DataFrame:
    """Sellers found in any landed table but absent from the rate table."""
    seen = None
    for df in tables.values():
        names = df.select("tenant").distinct()
        seen = names if seen is None else seen.union(names)
    missing = seen.distinct().where(F.col("tenant").isNotNull()).join(
        rates.select("tenant"), "tenant", "left_anti")
    ledger = lines.join(missing, "tenant", "left_semi").groupBy("tenant").agg(
        F.countDistinct("rrd_id").alias("ledger_lines"),
        F.min("load_day").alias("first_day"), F.max("load_day").alias("last_day"))
    return missing.join(ledger, "tenant", "left").select(
        "tenant", F.coalesce("ledger_lines", F.lit(0).cast("bigint")).alias("ledger_lines"),
        "first_day", "last_day")
