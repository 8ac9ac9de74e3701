"""Daily profit and loss per seller, day and product.

The report starts from the daily sales summary and adds, in this order:

1. storage fees, matched on SKU alone (null matches null) by a full outer join,
   so a SKU on several summary rows carries its whole fee on each of them and a
   SKU found only in storage adds a row of its own;
2. the day's advertising spend, spread over summary rows in proportion to net
   sales, or booked on one extra unallocated row when the day's sales are not
   positive;
3. payout, tax, VAT, cost of goods, profits and commission.

Null handling follows the established report: payout is 0 when any of its terms
is null (rows found only in storage therefore never reach profit), except on
days with an unallocated advertising row, where every null counts as 0.  The
``corrected`` variant charges storage once per SKU and day and always deducts it.

All days of all sellers form one plan.  Per-day figures (advertising total,
day sales, tax rate) are a small table with one row per seller-day, joined back
on ``(tenant, load_day)`` instead of an unordered window, so a large seller-day
never has to sit in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlforge import BACKFILL_DAYS, VAT_RATE
from pnlforge.functions import sum0
from pnlforge.operators.advertising import ad_spend_per_day
from pnlforge.operators.catalog import catalog_cards
from pnlforge.operators.costs import mean_unit_cost
from pnlforge.operators.fees import storage_by_sku
from pnlforge.operators.fetches import loadable_days, window_bounds
from pnlforge.operators.ledger import MONEY_MEASURES, UNIT_MEASURES
from pnlforge.operators.summary import (
    SUMMARY_KEY, SUMMARY_MEASURES, daily_sales_summary, facts_on_days,
)
from pnlforge.schemas import SUM_MONEY
from pnlforge.session import stored
from pnlforge.sources import Landed

K = ["tenant", "load_day"]

PNL_COLUMNS = SUMMARY_KEY + SUMMARY_MEASURES + [
    "storage_fee", "ad_cost", "payout", "tax", "vat", "unit_cost", "cogs",
    "profit_before_vat", "profit_after_vat", "commission",
]

# Report headers in export order, paired with our column names.
REPORT_HEADERS = [
    ("report_date", "Дата"),
    ("currency", "Валюта отчёта"),
    ("subject", "Предмет"),
    ("sku", "Артикул WB"),
    ("refused_units", "Отказы, шт"),
    ("delivered_units", "Доставки, шт"),
    ("net_units", "Продажи, шт"),
    ("returned_units", "Возвраты, шт"),
    ("net_sales", "Продажи, руб"),
    ("returns_amount", "Возвраты, руб"),
    ("gross_realized", "Вайлдберриз реализовал Товар (Пр)"),
    ("net_realized", "Сумма реализации, руб"),
    ("payable", "К перечислению за товар, руб"),
    ("logistics", "Логистика, руб"),
    ("penalties", "Штрафы, руб"),
    ("acceptance_fee", "Платная приемка, руб"),
    ("storage_fee", "Хранение, руб"),
    ("ad_cost", "Затраты на рекламу, руб"),
    ("payout", "Перечисление на РС, руб"),
    ("tax", "Налоги, руб"),
    ("vat", "НДС, руб"),
    ("unit_cost", "Себестоимость, руб"),
    ("cogs", "Себестоимость продаж, руб"),
    ("profit_before_vat", "Чистая прибыль без НДС, руб"),
    ("profit_after_vat", "Чистая прибыль с НДС(5%), руб"),
    ("commission", "Комиссия WB, руб"),
]


@dataclass
class PnlInputs:
    """Cleaned inputs of a report run, before they are narrowed to seller-days.

    ``loadable`` (with each seller's tax rate) is stored: every branch of the plan
    filters by it, and it is small, at most ``backfill_days`` rows per seller.  Storage and advertising of a full run can hold days that are not
    processed; the inner join with the per-day figures drops them.
    """

    as_of: dt.date
    first: dt.date
    last: dt.date
    loadable: DataFrame
    facts: DataFrame
    cards: DataFrame
    storage: DataFrame
    ads: DataFrame
    unit_costs: DataFrame


def pnl_inputs(landed: Landed, as_of: dt.date, backfill_days: int = BACKFILL_DAYS,
               days: DataFrame | None = None) -> PnlInputs:
    """Cleaned report inputs for the loadable seller-days as of ``as_of``.

    ``days`` restricts the run to some seller-days (for incremental loads); it
    is intersected with the loadable days.
    """
    first, last = window_bounds(as_of, backfill_days)
    loadable = loadable_days(landed.fetch_log, landed.seller_rates, as_of, backfill_days)
    if days is not None:
        loadable = loadable.join(days.select(*K), K, "left_semi")
    loadable = stored(loadable.join(landed.seller_rates.select("tenant", "tax_rate"), "tenant"), "loadable-days")
    if days is not None:
        # Scans are bounded by the days to process; with none, the bounds exclude every row.
        first, last = loadable.agg(F.min("load_day"), F.max("load_day")).first()
        first, last = first or as_of, last or as_of - dt.timedelta(days=1)
    in_window = F.col("load_day").between(first, last)

    def needed(table: DataFrame) -> DataFrame:
        table = table.where(in_window)
        return table if days is None else table.join(loadable.select(*K), K, "left_semi")

    return PnlInputs(
        as_of=as_of, first=first, last=last, loadable=loadable,
        facts=facts_on_days(landed.ledger_lines, loadable, first, last),
        cards=catalog_cards(landed.card_pages),
        storage=storage_by_sku(needed(landed.storage_charges)),
        ads=ad_spend_per_day(needed(landed.ad_stats), needed(landed.ad_debits)),
        unit_costs=mean_unit_cost(landed.cost_sheet),
    )


@dataclass
class PnlParts:
    """The intermediate relations of one report run, for the seller-days in ``loadable``."""

    loadable: DataFrame
    facts: DataFrame
    cards: DataFrame
    storage: DataFrame
    ads: DataFrame
    unit_costs: DataFrame

    @property
    def days(self) -> DataFrame:
        return self.loadable.select(*K, "no_content")

    @cached_property
    def summary(self) -> DataFrame:
        """Stored when first needed: report rows and day figures both come from it, so the ledger is read once."""
        return stored(daily_sales_summary(self.facts, self.cards, self.loadable), "summary")

    @cached_property
    def day_figures(self) -> DataFrame:
        """One row per processed seller-day: tax rate, advertising total and net sales.

        Stored, so Spark knows how small it is and joins it to report rows where they
        lie, instead of gathering each seller-day's rows in one task.
        """
        day_sales = self.summary.groupBy(*K).agg(sum0("net_sales").alias("day_sales"))
        return stored(self.loadable.join(self.ads, K, "left").join(day_sales, K, "left").select(
            *K, "tax_rate",
            F.coalesce("ad_total", F.lit(0).cast(SUM_MONEY)).alias("ad_total"),
            F.coalesce("day_sales", F.lit(0).cast(SUM_MONEY)).alias("day_sales"),
        ), "day-figures")


def parts_for(inputs: PnlInputs, days: DataFrame | None = None) -> PnlParts:
    """The report's relations for the loadable seller-days, or some of them."""
    loadable, facts = inputs.loadable, inputs.facts
    if days is not None:
        loadable = loadable.join(days.select(*K), K, "left_semi")
        facts = facts.join(days.select(*K), K, "left_semi")
    return PnlParts(loadable, facts, inputs.cards, inputs.storage, inputs.ads, inputs.unit_costs)


def pnl_parts(landed: Landed, as_of: dt.date, backfill_days: int = BACKFILL_DAYS,
              days: DataFrame | None = None) -> PnlParts:
    """Build the report's relations for the processed seller-days."""
    return parts_for(pnl_inputs(landed, as_of, backfill_days, days))


def day_allocation(day_figures: DataFrame) -> DataFrame:
    """Per seller-day: whether ad spend is allocated by sales or booked unallocated."""
    has_ads = F.col("ad_total") != 0
    return day_figures.select(
        "*",
        (has_ads & (F.col("day_sales") > 0)).alias("allocated"),
        (has_ads & (F.col("day_sales") <= 0)).alias("unallocated"),
        F.try_divide(F.col("ad_total").cast("double"), F.col("day_sales").cast("double"))
        .alias("ratio"),
    )


def ad_cost_of(net_sales: Column) -> Column:
    """A summary row's share of its day's advertising spend."""
    return (
        F.when(F.col("ad_total") == 0, F.lit(0.0))
        .when(F.col("allocated"), net_sales.cast("double") * F.col("ratio"))
        .otherwise(F.lit(0.0))
    )


def ad_allocation(parts: PnlParts) -> DataFrame:
    """Summary rows of days with advertising spend and their allocated share."""
    days = day_allocation(parts.day_figures).where(F.col("ad_total") != 0)
    rows = parts.summary.join(days, K).select(
        *SUMMARY_KEY, F.lit(False).alias("extra"), "net_sales",
        ad_cost_of(F.col("net_sales")).alias("ad_cost"),
    )
    extra = days.where("unallocated").select(
        *K, F.col("load_day").alias("report_date"), F.lit("RUB").alias("currency"),
        F.lit(None).cast("string").alias("subject"), F.lit(None).cast("bigint").alias("sku"),
        F.lit(True).alias("extra"), F.lit(0).cast(SUM_MONEY).alias("net_sales"),
        F.col("ad_total").cast("double").alias("ad_cost"),
    )
    return rows.unionByName(extra)


def unallocated_ad_days(parts: PnlParts) -> DataFrame:
    """Seller-days whose ad spend could not be spread because sales were not positive."""
    return day_allocation(parts.day_figures).where("unallocated").select(
        *K, "ad_total", "day_sales")


def _zero_money() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def daily_pnl(parts: PnlParts, vat_rate: float = VAT_RATE, corrected: bool = False) -> DataFrame:
    """All report columns for every processed seller-day."""
    summary = parts.summary.withColumn("from_ledger", F.lit(True))
    if corrected:
        first_row = Window.partitionBy("tenant", "load_day", "sku").orderBy(
            F.col("report_date").asc_nulls_first(), F.col("currency").asc_nulls_first(),
            F.col("subject").asc_nulls_first())
        summary = summary.withColumn("storage_slot", F.row_number().over(first_row) == 1)
    else:
        summary = summary.withColumn("storage_slot", F.lit(True))

    # Fees are few and narrow: hashing them spares each task a sort of its wide summary rows.
    r, s = summary.alias("r"), parts.storage.hint("shuffle_hash").alias("s")
    joined = r.join(
        s,
        (F.col("r.tenant") == F.col("s.tenant")) & (F.col("r.load_day") == F.col("s.load_day"))
        & F.col("r.sku").eqNullSafe(F.col("s.sku")),
        "full",
    ).select(
        F.coalesce("r.tenant", "s.tenant").alias("tenant"),
        F.coalesce("r.load_day", "s.load_day").alias("load_day"),
        F.when(F.col("r.from_ledger").isNull(), F.coalesce("r.load_day", "s.load_day"))
        .otherwise(F.col("r.report_date")).alias("report_date"),
        "r.currency", "r.subject",
        F.coalesce("r.sku", "s.sku").alias("sku"),
        *[F.col(f"r.{m}") for m in SUMMARY_MEASURES],
        F.when(F.col("r.storage_slot").isNull() | F.col("r.storage_slot"),
               F.coalesce("s.storage_fee", _zero_money()))
        .otherwise(_zero_money()).alias("storage_fee"),
        F.col("r.from_ledger").isNotNull().alias("from_ledger"),
    )

    days = day_allocation(parts.day_figures)
    with_day = joined.join(days, K)
    rows = with_day.withColumn("ad_cost", ad_cost_of(F.col("net_sales")))

    extra = days.where("unallocated").select(
        *K, F.col("load_day").alias("report_date"), F.lit("RUB").alias("currency"),
        F.lit(None).cast("string").alias("subject"), F.lit(None).cast("bigint").alias("sku"),
        *[F.lit(0).cast("bigint").alias(m) for m in UNIT_MEASURES],
        *[_zero_money().alias(m) for m in MONEY_MEASURES + ["net_realized"]],
        _zero_money().alias("storage_fee"), F.lit(True).alias("from_ledger"),
        *[F.col(c) for c in days.columns if c not in K],
        F.col("ad_total").cast("double").alias("ad_cost"),
    )
    rows = rows.unionByName(extra)

    fill = F.lit(True) if corrected else F.col("unallocated")

    def term(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(fill, F.coalesce(value, F.lit(0.0))).otherwise(value)

    payout = (term("payable") - term("logistics") - term("penalties") - term("storage_fee")
              - term("ad_cost") - term("acceptance_fee"))
    rate = F.col("tax_rate").cast("double")
    costed = rows.join(parts.unit_costs.select("tenant", "sku", "unit_cost"),
                       ["tenant", "sku"], "left")
    out = costed.select(
        *K,
        F.coalesce("report_date", "load_day").alias("report_date"),
        "currency", "subject", "sku",
        *[F.coalesce(m, F.lit(0).cast("bigint")).alias(m) for m in UNIT_MEASURES],
        *[F.coalesce(m, _zero_money()).alias(m)
          for m in ["net_sales", "returns_amount", "gross_realized", "net_realized", "payable",
                    "logistics", "penalties", "acceptance_fee", "storage_fee"]],
        F.coalesce("ad_cost", F.lit(0.0)).alias("ad_cost"),
        F.coalesce(payout, F.lit(0.0)).alias("payout"),
        F.coalesce(F.col("net_realized").cast("double") * rate, F.lit(0.0)).alias("tax"),
        F.coalesce(F.col("net_realized").cast("double") * F.lit(float(vat_rate)), F.lit(0.0))
        .alias("vat"),
        F.coalesce("unit_cost", F.lit(0.0)).alias("unit_cost"),
        F.coalesce(F.col("unit_cost") * F.col("net_units").cast("double"), F.lit(0.0))
        .alias("cogs"),
        F.coalesce((F.col("net_sales") - F.col("payable")).cast(SUM_MONEY), _zero_money())
        .alias("commission"),
    )
    out = out.withColumn("profit_before_vat", F.col("payout") - F.col("cogs") - F.col("tax"))
    out = out.withColumn("profit_after_vat", F.col("profit_before_vat") - F.col("vat"))
    return out.select(*PNL_COLUMNS)
