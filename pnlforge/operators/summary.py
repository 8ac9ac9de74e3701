"""Daily sales summary: ledger facts per seller-day, date, currency, subject and SKU.

Every catalogue card of a processed seller gets a zero row on each processed day
(the spine), so idle products still appear.  Facts and spine are unioned and
summed; the aggregation is partial before its exchange, so a dominant SKU
collapses to one row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.functions import lsum0, sum0
from pnlforge.operators.ledger import MONEY_MEASURES, UNIT_MEASURES, ledger_facts
from pnlforge.schemas import SUM_MONEY

K = ["tenant", "load_day"]
SUMMARY_KEY = ["tenant", "load_day", "report_date", "currency", "subject", "sku"]
SUMMARY_MEASURES = UNIT_MEASURES + [
    "net_sales", "returns_amount", "gross_realized", "net_realized", "payable",
    "logistics", "penalties", "acceptance_fee",
]
SUMMARY_COLUMNS = SUMMARY_KEY + SUMMARY_MEASURES
#: Zero rows that one task makes; summing them takes about half a kilobyte each.
SPINE_ROWS_PER_TASK = 250_000
#: Landed ledger lines that one task frees of copies and sums.
LINES_PER_TASK = 250_000


def lines_on_days(lines: DataFrame, days: DataFrame, first, last) -> DataFrame:
    """Landed ledger rows of the given seller-days.

    ``first`` and ``last`` bound the days; the range becomes a scan filter that
    Parquet pushes down (and that prunes ``load_day`` partitions), and the semi
    join then keeps exactly the listed seller-days.  Copies of a line share its
    seller and day, so restricting before removing copies is exact.
    """
    return (
        lines.where(F.col("load_day").between(first, last))
        .join(days.select(*K), K, "left_semi")
    )


def zero_spine(cards: DataFrame, days: DataFrame) -> DataFrame:
    """One zero row per processed seller-day and catalogue card of that seller.

    A short list of cards becomes a hundred times as many rows, which its size in
    bytes does not show.  So the rows are counted first, and the cards dealt out to
    as many tasks as the rows need.
    """
    listed = days.groupBy("tenant").agg(F.collect_list("load_day").alias("days"))
    due = cards.select("tenant", "sku", "subject").join(listed, "tenant")
    rows = due.agg(F.sum(F.size("days"))).first()[0] or 0
    return due.repartition(rows // SPINE_ROWS_PER_TASK + 2, "tenant", "sku", "subject").select(
        "tenant", F.explode("days").alias("load_day"), "sku", "subject",
    ).select("*", F.col("load_day").alias("report_date"), F.lit("RUB").alias("currency"))


def daily_sales_summary(facts: DataFrame, cards: DataFrame, days: DataFrame) -> DataFrame:
    """Summed facts plus zero spine rows, per summary key.

    ``facts`` must already be restricted to ``days``.
    """
    zero_units = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast(SUM_MONEY)
    spine = zero_spine(cards, days).select(
        *SUMMARY_KEY,
        *[zero_units.alias(c) for c in UNIT_MEASURES],
        *[zero_money.alias(c) for c in MONEY_MEASURES],
    )
    rows = facts.select(*SUMMARY_KEY, *UNIT_MEASURES, *MONEY_MEASURES).unionByName(spine)
    return (
        rows.groupBy(*SUMMARY_KEY)
        .agg(*[lsum0(c).alias(c) for c in UNIT_MEASURES],
             *[sum0(c).alias(c) for c in MONEY_MEASURES])
        .withColumn("net_realized",
                    (F.col("gross_realized") + F.col("returns_amount")).cast(SUM_MONEY))
        .select(*SUMMARY_COLUMNS)
    )


def facts_on_days(lines: DataFrame, days: DataFrame, first, last) -> DataFrame:
    """Typed facts, each line once, of the given seller-days.

    The lines are counted first, so that each task removes the copies of about as
    many lines however large the ledger is.
    """
    landed = lines.where(F.col("load_day").between(first, last)).count()
    return ledger_facts(lines_on_days(lines, days, first, last), tasks=landed // LINES_PER_TASK + 2)


def day_sales_total(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Net sales of each processed seller-day, all currencies added.

    ``currencies`` counts the distinct currencies of the day's ledger lines.
    """
    per_day = facts.groupBy(*K).agg(
        sum0("net_sales").alias("day_sales"),
        F.countDistinct("currency").alias("currencies"),
    )
    return days.select(*K).join(per_day, K, "left").select(
        *K,
        F.coalesce("day_sales", F.lit(0).cast(SUM_MONEY)).alias("day_sales"),
        F.coalesce("currencies", F.lit(0).cast("bigint")).alias("currencies"),
    )
