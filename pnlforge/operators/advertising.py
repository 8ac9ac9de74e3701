"""Advertising: debits, campaign statistics and the day's spend.

Debit documents landed twice are equal in every column.  They are
hash-partitioned once by ``(tenant, load_day, advertId)``; removing copies (a
``distinct`` over the document's columns) and summing per campaign then need no
further exchange.  Campaign statistics are nested per day, app and product and
are unnested with generators; only the first day entry of each row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlforge.functions import BILLED_PAYMENT_TYPES, business_day, sum0
from pnlforge.schemas import SUM_MONEY

K = ["tenant", "load_day"]
CAMPAIGN = K + ["advertId"]


def debit_documents(debits: DataFrame) -> DataFrame:
    """Each debit document once, partitioned by seller, day and campaign."""
    return (
        debits.select(*CAMPAIGN, "updNum", "paymentType", "updSum")
        .repartition(*CAMPAIGN)
        .distinct()
    )


def debited_campaigns(debits: DataFrame) -> DataFrame:
    """Campaigns debited per seller and day, whatever the payment type."""
    return (
        debit_documents(debits)
        .groupBy(*CAMPAIGN)
        .agg(F.count(F.lit(1)).alias("documents"), sum0("updSum").alias("debited"))
    )


def first_day_entries(stats: DataFrame) -> DataFrame:
    """Every product entry of the first day element of each statistics row.

    A null or empty ``days`` list contributes nothing; repeated rows, apps and
    entries each count.
    """
    return (
        stats.select(*CAMPAIGN, F.explode(F.get(F.col("days"), 0)["apps"]).alias("app"))
        .select(*CAMPAIGN, F.inline(F.col("app")["nms"]))
        .select(*CAMPAIGN, F.col("nmId").alias("sku"), F.col("sum").alias("spend"))
    )


def billed_stats_entries(stats: DataFrame, debits: DataFrame) -> DataFrame:
    """First-day entries of campaigns that were debited that day."""
    debited = debits.select(*CAMPAIGN).distinct()
    return first_day_entries(stats.join(debited, CAMPAIGN, "left_semi"))


def ad_spend_per_day(stats: DataFrame, debits: DataFrame) -> DataFrame:
    """Seller-days with spend in debited campaigns' statistics, and that spend."""
    return billed_stats_entries(stats, debits).groupBy(*K).agg(sum0("spend").alias("ad_total"))


def ad_spend_by_sku(stats: DataFrame, debits: DataFrame) -> DataFrame:
    """Advertising spend per seller, day and SKU from debited campaigns."""
    return (
        billed_stats_entries(stats, debits)
        .groupBy("tenant", "load_day", "sku")
        .agg(sum0("spend").alias("spend"))
    )


def campaign_sales_return(stats: DataFrame, debits: DataFrame, facts: DataFrame, days: DataFrame) -> DataFrame:
    """Each campaign's spend against the sales of the products it advertised.

    A product's net sales of a day are shared among its campaigns in proportion
    to their spend on it that day.
    """
    product = [*K, "sku"]
    spend = (
        billed_stats_entries(stats, debits).join(days.select(*K), K, "left_semi")
        .groupBy(*CAMPAIGN, "sku").agg(sum0("spend").alias("spend")).where("spend > 0")
    )
    advertised = spend.where("sku is not null").groupBy(*product).agg(F.sum("spend").alias("product_spend"))
    sales = facts.where("sku is not null").groupBy(*product).agg(F.sum("net_sales").alias("net_sales"))
    share = F.col("spend").cast("double") / F.col("product_spend").cast("double")
    return (
        spend.join(advertised.join(sales, product), product, "left")
        .groupBy("tenant", "advertId")
        .agg(F.countDistinct("load_day").alias("days"), F.countDistinct("sku").alias("skus"), sum0("spend").alias("spend"),
             F.coalesce(F.sum(F.col("net_sales").cast("double") * share), F.lit(0.0)).alias("attributed_sales"))
        .withColumn("ad_share", F.when(F.col("attributed_sales") > 0,
                                       F.col("spend").cast("double") / F.col("attributed_sales")))
    )


def ad_days(stats: DataFrame, debits: DataFrame) -> DataFrame:
    """Seller-days present in either advertising feed."""
    return stats.select(*K).union(debits.select(*K)).distinct()


def ad_spend_total(stats: DataFrame, debits: DataFrame) -> DataFrame:
    """The day's advertising spend per seller: the figure the report allocates."""
    totals = (
        billed_stats_entries(stats, debits)
        .groupBy(*K)
        .agg(sum0("spend").alias("ad_total"), F.countDistinct("advertId").alias("campaigns"))
    )
    return ad_days(stats, debits).join(totals, K, "left").select(
        *K,
        F.coalesce("ad_total", F.lit(0).cast("decimal(38,4)")).alias("ad_total"),
        F.coalesce("campaigns", F.lit(0).cast("bigint")).alias("campaigns"),
    )


def ad_billed_total(debits: DataFrame) -> DataFrame:
    """Debits paid from balance or account per seller and business day (+03:00)."""
    paid = debits.where(F.col("paymentType").isin(*BILLED_PAYMENT_TYPES))
    key = ["tenant", "business_day"]
    return (
        paid.select("tenant", business_day(F.col("updTime")).alias("business_day"),
                    "updNum", "updSum")
        .distinct()
        .groupBy(*key)
        .agg(sum0("updSum").alias("billed"), F.count(F.lit(1)).alias("documents"))
    )


def ad_spend_reconciliation(stats: DataFrame, debits: DataFrame) -> DataFrame:
    """Spend in campaign statistics against amounts debited, per seller and day."""
    docs = debit_documents(debits)
    debited = docs.groupBy(*K).agg(
        sum0("updSum").alias("debited_all"),
        sum0(F.when(F.col("paymentType").isin(*BILLED_PAYMENT_TYPES), F.col("updSum")))
        .alias("debited_paid"),
    )
    stats_only = (
        stats.select(*CAMPAIGN).distinct()
        .join(docs.select(*CAMPAIGN).distinct(), CAMPAIGN, "left_anti")
        .groupBy(*K).agg(F.count(F.lit(1)).alias("stats_only_campaigns"))
    )
    zero = F.lit(0).cast("decimal(38,4)")
    return (
        ad_spend_total(stats, debits)
        .join(debited, K, "left")
        .join(stats_only, K, "left")
        .select(
            *K,
            F.col("ad_total").alias("stats_total"),
            F.coalesce("debited_all", zero).alias("debited_all"),
            F.coalesce("debited_paid", zero).alias("debited_paid"),
            F.coalesce("stats_only_campaigns", F.lit(0).cast("bigint")).alias("stats_only_campaigns"),
        )
        .withColumn("gap", (F.col("debited_all") - F.col("stats_total")).cast("decimal(38,4)"))
        .select(*K, "stats_total", "debited_all", "debited_paid", "gap", "stats_only_campaigns")
    )


def campaign_spend_by_day(stats: DataFrame, debits: DataFrame) -> DataFrame:
    """Debited amount and statistics spend per seller, day and campaign."""
    debited = debited_campaigns(debits).select(*CAMPAIGN, "debited")
    spent = (
        first_day_entries(stats)
        .groupBy(*CAMPAIGN)
        .agg(sum0("spend").alias("stats_spend"), F.countDistinct("sku").alias("skus"))
    )
    present = stats.select(*CAMPAIGN).union(debits.select(*CAMPAIGN)).distinct()
    zero = F.lit(0).cast("decimal(38,4)")
    return (
        present.join(debited, CAMPAIGN, "left").join(spent, CAMPAIGN, "left")
        .select(
            *CAMPAIGN,
            F.coalesce("debited", zero).alias("debited"),
            F.coalesce("stats_spend", zero).alias("stats_spend"),
            F.coalesce("skus", F.lit(0).cast("bigint")).alias("skus"),
        )
    )


def campaign_stats_coverage(stats: DataFrame, debits: DataFrame) -> DataFrame:
    """How well debited campaigns are covered by usable statistics."""
    debited = debit_documents(debits).select(*CAMPAIGN).distinct()
    usable = first_day_entries(stats).select(*CAMPAIGN).distinct().withColumn("usable", F.lit(True))
    any_stats = stats.groupBy(*CAMPAIGN).agg(
        F.lit(True).alias("has_stats"), F.max(F.coalesce(F.size("days") > 0, F.lit(False))).alias("has_days"))
    per_debited = (
        debited.join(usable, CAMPAIGN, "left").join(any_stats, CAMPAIGN, "left")
        .groupBy(*K)
        .agg(
            F.count(F.lit(1)).alias("debited"),
            F.count(F.col("usable")).alias("covered"),
            F.count(F.when(~F.col("has_days"), 1)).alias("empty"),
            F.count(F.when(F.col("has_stats").isNull(), 1)).alias("missing"),
        )
    )
    stats_only = (
        stats.select(*CAMPAIGN).distinct()
        .join(debited, CAMPAIGN, "left_anti")
        .groupBy(*K).agg(F.count(F.lit(1)).alias("stats_only"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        ad_days(stats, debits)
        .join(per_debited, K, "left")
        .join(stats_only, K, "left")
        .select(*K, *[F.coalesce(c, zero).alias(c)
                      for c in ["debited", "covered", "empty", "missing", "stats_only"]])
    )


def multi_day_stats_campaigns(stats: DataFrame) -> DataFrame:
    """Statistics rows carrying more than one day, with the spend that is ignored."""
    multi = stats.where(F.size("days") > 1)
    later = (
        multi.select(*CAMPAIGN, F.explode(F.slice("days", 2, F.size("days"))).alias("d"))
        .select(*CAMPAIGN, F.explode(F.col("d")["apps"]).alias("app"))
        .select(*CAMPAIGN, F.inline(F.col("app")["nms"]))
        .groupBy(*CAMPAIGN).agg(sum0("sum").alias("ignored_spend"))
    )
    heads = multi.groupBy(*CAMPAIGN).agg(
        F.max(F.size("days")).cast("int").alias("entries"),
        F.min(F.get(F.col("days"), 0)["date"]).alias("first_date"),
    )
    return heads.join(later, CAMPAIGN, "left").select(
        *CAMPAIGN, "entries", "first_date",
        F.coalesce("ignored_spend", F.lit(0).cast("decimal(38,4)")).alias("ignored_spend"),
    )


def ad_sales_lift(spend_by_sku: DataFrame, facts: DataFrame, days: DataFrame) -> DataFrame:
    """Each advertised product's mean sales on days with and without advertising.

    Days count from the first processed one with a line of the product.  ``facts``
    needs sku and net_sales; ``days`` lists the processed seller-days.
    """
    key, sku = ["tenant", "load_day"], ["tenant", "sku"]
    # Days left in the period, this one included; a seller has one row a day.
    left = days.select(*key, F.row_number().over(Window.partitionBy("tenant").orderBy(F.desc("load_day"))).cast("bigint").alias("days"))
    sales = (facts.where("sku is not null").join(days.select(*key), key, "left_semi")
             .groupBy(*key, "sku").agg(sum0("net_sales").alias("net_sales")))
    sold = sales.groupBy(*sku).agg(F.min("load_day").alias("first_day"), F.sum("net_sales").alias("total"))
    advertised = (
        spend_by_sku.where("spend > 0").join(days.select(*key), key, "left_semi").join(sold, sku)
        .where("load_day >= first_day").join(sales, [*key, "sku"], "left").groupBy(*sku, "first_day", "total")
        .agg(F.count("*").alias("ad_days"), F.sum("spend").cast(SUM_MONEY).alias("spend"), sum0("net_sales").alias("ad_sales"))
    )
    per_ad_day = F.col("ad_sales").cast("double") / F.col("ad_days")
    per_other_day = (F.col("total") - F.col("ad_sales")).cast("double") / F.col("other_days")
    return (
        advertised.join(left.withColumnRenamed("load_day", "first_day"), ["tenant", "first_day"])
        .withColumn("other_days", F.col("days") - F.col("ad_days")).where("other_days > 0")
        .select(*sku, "ad_days", "other_days", "spend", per_ad_day.alias("sales_per_ad_day"), per_other_day.alias("sales_per_other_day"),
                ((per_ad_day - per_other_day) * F.col("ad_days")).alias("extra_sales"))
    )
