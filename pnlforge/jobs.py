"""Runnable jobs: each takes a session and the folder of landed tables.

Every function here reads the landed tables below ``root`` and returns a
DataFrame; only single totals and dates reach the driver.  Run dates default to the day after the last
landed day (``as_of``), so a job processes everything landed so far; pass
``as_of`` to process as of another run date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge import BACKFILL_DAYS, VAT_RATE
from pnlforge.operators import (
    advertising, catalog, costs, fees, fetches, forecast, ledger, planning, pnl, product_economics, reports,
    sketches, summary,
)
from pnlforge.plans import export, report_table
from pnlforge.plans.versions import latest_version
from pnlforge.session import new_work_dir
from pnlforge.sources import Landed
from pnlforge.streaming import feeds


def default_as_of(landed: Landed) -> dt.date:
    """The run date that covers every landed day: the day after the last one."""
    last = landed.fetch_log.agg(F.max("load_day")).first()[0]
    if last is None:
        raise ValueError("no fetch attempts are landed; pass as_of explicitly")
    return last + dt.timedelta(days=1)


def _as_of(landed: Landed, as_of) -> dt.date:
    if as_of is None:
        return default_as_of(landed)
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def _parts(spark: SparkSession, root: str, as_of=None, backfill_days: int = BACKFILL_DAYS):
    landed = Landed(spark, root)
    return landed, pnl.pnl_parts(landed, _as_of(landed, as_of), backfill_days)


# --- ledger -----------------------------------------------------------------

def ledger_facts(spark: SparkSession, root: str) -> DataFrame:
    """Typed settlement line facts, each landed line once."""
    return ledger.ledger_facts(Landed(spark, root).ledger_lines).select(*ledger.FACT_COLUMNS)


def ledger_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed settlement lines with unusable values, one row per reason, written to a table of their own."""
    table = new_work_dir(spark, "quarantine")
    ledger.ledger_quarantine(Landed(spark, root).ledger_lines).write.parquet(table)
    return spark.read.parquet(table)


def parsed_ledger_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed SKU and barcode texts with their integer reading."""
    return ledger.parsed_ledger_ids(Landed(spark, root).ledger_lines)


def recovered_line_skus(spark: SparkSession, root: str) -> DataFrame:
    """Lines without a readable SKU, with the product their barcode points to."""
    return ledger.recovered_line_skus(Landed(spark, root).ledger_lines)


def duplicate_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    """Settlement lines landed more than once."""
    return ledger.duplicate_ledger_lines(Landed(spark, root).ledger_lines)


# --- catalogue, fees, costs, fetches ------------------------------------------

def catalog_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every seller's distinct product cards."""
    return catalog.catalog_cards(Landed(spark, root).card_pages)


def card_page_chain(spark: SparkSession, root: str) -> DataFrame:
    """Completeness and repeats of each seller's landed catalogue pages."""
    return catalog.card_page_chain(Landed(spark, root).card_pages)


def duplicate_cards(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue cards occurring more than once."""
    return catalog.duplicate_cards(Landed(spark, root).card_pages)


def idle_cards(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products without any settlement line."""
    landed = Landed(spark, root)
    facts = ledger.ledger_facts(landed.ledger_lines, facts=("sku",), once=False)
    return catalog.idle_cards(catalog.catalog_cards(landed.card_pages), facts)


def storage_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Paid storage per seller, day and SKU."""
    return fees.storage_by_sku(Landed(spark, root).storage_charges)


def warehouse_storage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Paid storage per seller, day and warehouse."""
    return fees.warehouse_storage_by_day(Landed(spark, root).storage_charges)


def fee_rate_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """What each warehouse charges for storing one unit for one day."""
    landed = Landed(spark, root)
    return fees.fee_rate_by_warehouse(landed.storage_charges, landed.stock_counts)


def acceptance_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Paid warehouse intake per seller, day and SKU from the intake feed."""
    return fees.acceptance_by_sku(Landed(spark, root).intake_charges)


def acceptance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger intake fee against the intake feed per seller and day."""
    landed = Landed(spark, root)
    return fees.acceptance_reconciliation(ledger.ledger_facts(landed.ledger_lines, facts=("acceptance_fee",)),
                                          landed.intake_charges)


def mean_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Unit cost per seller and SKU as the mean of its sheet rows."""
    return costs.mean_unit_cost(Landed(spark, root).cost_sheet)


def cost_sheet_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """SKUs listed on a cost sheet with differing costs."""
    return costs.cost_sheet_conflicts(Landed(spark, root).cost_sheet)


def latest_fetch_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and latest outcome per seller, source and day."""
    return fetches.latest_fetch_outcome(Landed(spark, root).fetch_log)


def loadable_days(spark: SparkSession, root: str, as_of=None,
                  backfill_days: int = BACKFILL_DAYS) -> DataFrame:
    """Seller-days of the backfill window that can be processed."""
    landed = Landed(spark, root)
    return fetches.loadable_days(landed.fetch_log, landed.seller_rates,
                                 _as_of(landed, as_of), backfill_days)


def source_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per seller and feed: last day with usable data, lag and failed days."""
    landed = Landed(spark, root)
    return fetches.source_freshness(landed.fetch_log, _as_of(landed, as_of))


# --- advertising ----------------------------------------------------------------

def debited_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns debited per seller and day."""
    return advertising.debited_campaigns(Landed(spark, root).ad_debits)


def ad_spend_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Spend of debited campaigns per seller, day and SKU."""
    landed = Landed(spark, root)
    return advertising.ad_spend_by_sku(landed.ad_stats, landed.ad_debits)


def ad_spend_total(spark: SparkSession, root: str) -> DataFrame:
    """The day's advertising spend per seller."""
    landed = Landed(spark, root)
    return advertising.ad_spend_total(landed.ad_stats, landed.ad_debits)


def ad_billed_total(spark: SparkSession, root: str) -> DataFrame:
    """Billed advertising per seller and business day at +03:00."""
    return advertising.ad_billed_total(Landed(spark, root).ad_debits)


def ad_spend_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Statistics spend against debits per seller and day."""
    landed = Landed(spark, root)
    return advertising.ad_spend_reconciliation(landed.ad_stats, landed.ad_debits)


def campaign_spend_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Debited amount and statistics spend per seller, day and campaign."""
    landed = Landed(spark, root)
    return advertising.campaign_spend_by_day(landed.ad_stats, landed.ad_debits)


def campaign_sales_return(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each campaign's spend against the sales of the products it advertised."""
    landed = Landed(spark, root)
    return advertising.campaign_sales_return(landed.ad_stats, landed.ad_debits, _facts(spark, root, "sku", "net_sales"),
                                             loadable_days(spark, root, as_of))


def campaign_stats_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of debited campaigns by usable statistics."""
    landed = Landed(spark, root)
    return advertising.campaign_stats_coverage(landed.ad_stats, landed.ad_debits)


def multi_day_stats_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaign statistics with extra, ignored days."""
    return advertising.multi_day_stats_campaigns(Landed(spark, root).ad_stats)


# --- summary, allocation, report ------------------------------------------------------

def zero_spine(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Zero rows for every catalogue card on every processed day."""
    landed = Landed(spark, root)
    days = fetches.loadable_days(landed.fetch_log, landed.seller_rates,
                                 _as_of(landed, as_of), BACKFILL_DAYS)
    return summary.zero_spine(catalog.catalog_cards(landed.card_pages), days)


def daily_sales_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Settlement lines summed per processed day, date, currency, subject and SKU."""
    _, parts = _parts(spark, root, as_of)
    return summary.daily_sales_summary(parts.facts, parts.cards, parts.days)


def day_sales_total(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Net sales per processed seller-day."""
    _, parts = _parts(spark, root, as_of)
    return summary.day_sales_total(parts.facts, parts.days)


def ad_allocation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Advertising spend spread over summary rows, or booked unallocated."""
    return pnl.ad_allocation(_parts(spark, root, as_of)[1])


def unallocated_ad_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Seller-days whose advertising could not be allocated."""
    return pnl.unallocated_ad_days(_parts(spark, root, as_of)[1])


def daily_pnl(spark: SparkSession, root: str, as_of=None, vat_rate: float = VAT_RATE) -> DataFrame:
    """The daily profit-and-loss report as the established report figures it."""
    return pnl.daily_pnl(_parts(spark, root, as_of)[1], vat_rate=vat_rate)


def daily_pnl_corrected(spark: SparkSession, root: str, as_of=None,
                        vat_rate: float = VAT_RATE) -> DataFrame:
    """The report with storage charged once per SKU-day and always deducted."""
    return pnl.daily_pnl(_parts(spark, root, as_of)[1], vat_rate=vat_rate, corrected=True)


# --- analyses of the report ------------------------------------------------------------

def _report(spark: SparkSession, root: str, as_of=None):
    landed, parts = _parts(spark, root, as_of)
    return landed, parts, pnl.daily_pnl(parts)


def _rolled_up(spark: SparkSession, root: str, as_of, report: DataFrame | None) -> DataFrame:
    """The report that a roll-up sums: the given one, such as a stored table, or one made now."""
    return daily_pnl(spark, root, as_of) if report is None else report


def payout_by_tenant_day(spark: SparkSession, root: str, as_of=None,
                         report: DataFrame | None = None) -> DataFrame:
    """Payout and earnings per processed seller-day."""
    return reports.payout_by_tenant_day(_rolled_up(spark, root, as_of, report))


def tenant_daily_kpis(spark: SparkSession, root: str, as_of=None,
                      report: DataFrame | None = None) -> DataFrame:
    """Daily commission rate, advertising share and margin per seller."""
    return reports.tenant_daily_kpis(_rolled_up(spark, root, as_of, report))


def ad_cost_share_by_subject(spark: SparkSession, root: str, as_of=None,
                             report: DataFrame | None = None) -> DataFrame:
    """How each seller-day's allocated advertising splits across subjects."""
    return reports.ad_cost_share_by_subject(_rolled_up(spark, root, as_of, report))


def monthly_pnl_by_tenant(spark: SparkSession, root: str, as_of=None,
                          report: DataFrame | None = None) -> DataFrame:
    """The report rolled up to seller and calendar month."""
    return reports.monthly_pnl_by_tenant(_rolled_up(spark, root, as_of, report))


def weekly_pnl_by_subject(spark: SparkSession, root: str, as_of=None,
                          report: DataFrame | None = None) -> DataFrame:
    """The report rolled up to seller, week (from Monday) and subject."""
    return reports.weekly_pnl_by_subject(_rolled_up(spark, root, as_of, report))


def fee_breakdown_by_tenant_month(spark: SparkSession, root: str, as_of=None,
                                  report: DataFrame | None = None) -> DataFrame:
    """Monthly marketplace costs per seller by kind."""
    return reports.fee_breakdown_by_tenant_month(_rolled_up(spark, root, as_of, report))


def top_profit_skus(spark: SparkSession, root: str, k: int = 10, as_of=None,
                    report: DataFrame | None = None) -> DataFrame:
    """Each seller's most profitable products over the processed period."""
    return reports.top_profit_skus(_rolled_up(spark, root, as_of, report), k)


def loss_making_skus(spark: SparkSession, root: str, as_of=None,
                     report: DataFrame | None = None) -> DataFrame:
    """Products sold over the period at an overall loss."""
    return reports.loss_making_skus(_rolled_up(spark, root, as_of, report))


def running_profit_by_tenant(spark: SparkSession, root: str, as_of=None,
                             report: DataFrame | None = None) -> DataFrame:
    """Each seller's cumulative profit day by day."""
    return reports.running_profit_by_tenant(_rolled_up(spark, root, as_of, report))


def subject_margin_ranking(spark: SparkSession, root: str, as_of=None,
                           report: DataFrame | None = None) -> DataFrame:
    """Each seller's subjects ranked by profit margin."""
    return reports.subject_margin_ranking(_rolled_up(spark, root, as_of, report))


def sku_margin_trend(spark: SparkSession, root: str, as_of=None, report: DataFrame | None = None) -> DataFrame:
    """How each product's weekly margin moves over the processed period."""
    return product_economics.sku_margin_trend(_rolled_up(spark, root, as_of, report))


def profit_change_drivers(spark: SparkSession, root: str, as_of=None, report: DataFrame | None = None) -> DataFrame:
    """Why each seller's monthly profit rose or fell."""
    return product_economics.profit_change_drivers(_rolled_up(spark, root, as_of, report))


def break_even_price(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The unit price at which each sold product stops losing money."""
    return product_economics.break_even_price(daily_pnl_corrected(spark, root, as_of))


def uncosted_sold_skus(spark: SparkSession, root: str) -> DataFrame:
    """Products sold without a known unit cost."""
    landed, parts, report = _report(spark, root)
    return reports.uncosted_sold_skus(report, parts.unit_costs, landed.cost_sheet)


def sku_ad_spend_vs_allocated(spark: SparkSession, root: str) -> DataFrame:
    """Each product's own ad spend against the share allocated to it."""
    landed, parts, report = _report(spark, root)
    spend = advertising.ad_spend_by_sku(landed.ad_stats, landed.ad_debits)
    return reports.sku_ad_spend_vs_allocated(report, spend, parts.days)


def storage_fee_attribution(spark: SparkSession, root: str) -> DataFrame:
    """How the report books each stored product's fee."""
    _, parts = _parts(spark, root)
    stored = parts.storage.join(parts.days, ["tenant", "load_day"], "left_semi")
    return reports.storage_fee_attribution(parts.summary, stored, pnl.unallocated_ad_days(parts))


def net_sales_7day_avg(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day average of each seller's daily net sales."""
    return reports.net_sales_7day_avg(day_sales_total(spark, root))


def day_over_day_sales_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily net sales against the seller's previous processed day."""
    return reports.day_over_day_sales_change(day_sales_total(spark, root))


def daily_sales_forecast(spark: SparkSession, root: str, as_of=None,
                         horizon: int = 14) -> DataFrame:
    """Forecast of the last ``horizon`` processed days from the days before them."""
    landed = Landed(spark, root)
    run_date = _as_of(landed, as_of)
    train_end = run_date - dt.timedelta(days=horizon + 1)
    return forecast.daily_sales_forecast(day_sales_total(spark, root, run_date), train_end, horizon)


def sku_demand_forecast(spark: SparkSession, root: str, as_of=None, horizon: int = 14) -> DataFrame:
    """Units each product sells in the last ``horizon`` days, forecast from the days before them."""
    last_day = _as_of(Landed(spark, root), as_of) - dt.timedelta(days=horizon + 1)
    return forecast.sku_demand_forecast(_facts(spark, root, "sku", "net_units"), last_day, horizon)


def fee_anomaly_flags(spark: SparkSession, root: str, as_of=None,
                      report: DataFrame | None = None) -> DataFrame:
    """Seller-days whose fees stray from the seller's own recent history."""
    return forecast.fee_anomaly_flags(_rolled_up(spark, root, as_of, report))


def costs_by_article_code(spark: SparkSession, root: str) -> DataFrame:
    """Unit costs of uncosted products, found through the seller's article codes."""
    landed = Landed(spark, root)
    return costs.costs_by_article_code(uncosted_sold_skus(spark, root), landed.ledger_lines, landed.cost_sheet)


def repaired_product_profit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """What products earn once unreadable SKUs, missing unit costs and misbooked storage fees are put right."""
    landed = Landed(spark, root)
    known = costs.mean_unit_cost(landed.cost_sheet).where("unit_cost is not null").select("tenant", "sku", "unit_cost")
    coded = costs.article_code_costs(landed.ledger_lines, landed.cost_sheet).join(known, ["tenant", "sku"], "left_anti").drop("sheet_rows")
    parts = pnl.pnl_parts(landed.replace(ledger_lines=ledger.with_recovered_skus(landed.ledger_lines)), _as_of(landed, as_of))
    repaired = pnl.daily_pnl(replace(parts, unit_costs=known.unionByName(coded)), corrected=True)
    return product_economics.repaired_product_profit(daily_pnl(spark, root, as_of), repaired, known, coded)


def ad_sales_lift(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each product's sales on days with and without advertising."""
    return advertising.ad_sales_lift(ad_spend_by_sku(spark, root), _facts(spark, root, "sku", "net_sales"),
                                     loadable_days(spark, root, as_of))


def expected_final_sales(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The latest dates' sales once late settlement lines are in."""
    return planning.expected_final_sales(_facts(spark, root, "report_date", "net_sales"), loadable_days(spark, root, as_of))


def restock_plan(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How long each product's stock lasts and how many units to send."""
    landed = Landed(spark, root)
    return planning.restock_plan(_facts(spark, root, "sku", "net_units"), landed.stock_counts, landed.intake_charges, _as_of(landed, as_of))


# --- analyses of the ledger facts -----------------------------------------------------

def _facts(spark: SparkSession, root: str, *facts: str, keep: tuple[str, ...] = (), once: bool = True) -> DataFrame:
    return ledger.ledger_facts(Landed(spark, root).ledger_lines, keep, facts, once)


def operation_kind_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines and landed amounts per seller, day and operation kind."""
    keep = ("supplier_oper_name", "quantity", "retail_amount", "ppvz_for_pay", "delivery_rub",
            "penalty")
    return reports.operation_kind_totals(_facts(spark, root, "kind", keep=keep))


def return_rate_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Share of sold units that came back, per seller and product."""
    return reports.return_rate_by_sku(_facts(spark, root, "sku", "kind", keep=("quantity",)))


def logistics_cost_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Logistics cost per delivered or refused unit."""
    return reports.logistics_cost_per_unit(
        _facts(spark, root, "sku", "kind", "logistics", "delivered_units", "refused_units"))


def brand_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per seller and upper-cased brand."""
    return reports.brand_sales_summary(_facts(spark, root, "sku", "net_units", "net_sales", keep=("brand_name",)))


def currency_mix_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Report currencies of each seller's settlement lines."""
    return reports.currency_mix_by_tenant(_facts(spark, root, "currency", "net_sales"))


def late_settlement_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose settlement date differs from the requested day."""
    return reports.late_settlement_lines(_facts(spark, root, "report_date", "net_sales", "payable"))


def size_mix_by_subject(spark: SparkSession, root: str) -> DataFrame:
    """How sold units split across sizes per seller and subject."""
    return reports.size_mix_by_subject(_facts(spark, root, "subject", "kind", keep=("ts_name", "quantity")))


def penalty_lines_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Fines charged per seller and month."""
    return reports.penalty_lines_by_tenant(_facts(spark, root, "sku", "kind", "penalties"))


def tenants_without_rates(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with landed data but no tax rate."""
    landed = Landed(spark, root)
    names = ["ledger_lines", "card_pages", "storage_charges", "intake_charges", "ad_debits",
             "ad_stats", "cost_sheet", "fetch_log"]
    return reports.tenants_without_rates({n: landed.table(n) for n in names},
                                         landed.ledger_lines, landed.seller_rates)


def approx_distinct_skus_sold(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products sold per seller and month."""
    return sketches.approx_distinct_skus_sold(_facts(spark, root, "sku", "kind", once=False))


def approx_price_quantiles_by_subject(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th-percentile sale price per seller and subject."""
    return sketches.approx_price_quantiles_by_subject(
        _facts(spark, root, "subject", "kind", keep=("retail_price_withdisc_rub",)))


def heavy_hitter_skus(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all settlement lines."""
    return sketches.heavy_hitter_skus(_facts(spark, root, "sku"), support)


def sampled_ledger_audit(spark: SparkSession, root: str, fraction: float = 0.01,
                         seed: int = 17) -> DataFrame:
    """A seeded random sample of settlement lines for manual audit."""
    lines = Landed(spark, root).ledger_lines
    sample = ledger.ledger_facts(sketches.sampled_ledger_audit(lines, fraction, seed))
    return sample.select("rrd_id", "tenant", "load_day", "kind", "sku", "net_sales", "payable")


# --- stored report: incremental runs, backfill, export ------------------------------------

def previous_month_start(as_of: dt.date) -> dt.date:
    """First day of the calendar month before ``as_of``'s month."""
    first = as_of.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def _stored_report(spark: SparkSession, landed: Landed, as_of: dt.date) -> DataFrame:
    table = new_work_dir(spark, "report")
    report_table.run_report(spark, landed, table, as_of)
    return report_table.read_report(spark, table)


def last_loaded_day(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest stored day per seller of a report last run a month and more ago."""
    landed = Landed(spark, root)
    run_date = _as_of(landed, as_of)
    report = _stored_report(spark, landed, previous_month_start(run_date))
    return report_table.last_loaded_day(report, run_date)


def pending_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Days each seller still needs, given a report last run a month and more ago."""
    landed = Landed(spark, root)
    run_date = _as_of(landed, as_of)
    report = _stored_report(spark, landed, previous_month_start(run_date))
    return report_table.pending_days(report, landed.seller_rates, run_date)


REPORT_VIEW = ["tenant", "load_day", "report_date", "currency", "subject", "sku", "net_units",
               "net_sales", "payable", "storage_fee", "ad_cost", "payout", "profit_after_vat"]


def incremental_pnl(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """A stored report kept current by three scheduled runs.

    The first run is as of the start of the previous month, then the report is
    brought current as of ``as_of`` and run again on the same date, which adds
    nothing.  Returns the stored table.
    """
    landed = Landed(spark, root)
    run_date = _as_of(landed, as_of)
    table = new_work_dir(spark, "report")
    for date in (previous_month_start(run_date), run_date, run_date):
        report_table.run_report(spark, landed, table, date)
    return report_table.read_report(spark, table).select(*REPORT_VIEW)


def refresh_monthly_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly seller totals kept current beside a stored report.

    Report and totals are stored as of the middle of the previous month.  Then
    the report is brought current and the totals are refreshed from it.
    ``refreshed`` marks the totals that the last refresh summed.
    """
    landed = Landed(spark, root)
    run_date = _as_of(landed, as_of)
    table = new_work_dir(spark, "report")
    for date in (previous_month_start(run_date) + dt.timedelta(days=15), run_date):
        report_table.run_report(spark, landed, table, date)
        report_table.refresh_monthly_totals(spark, table)
    return report_table.read_monthly_totals(spark, table).withColumn(
        "refreshed", F.col("built_in") == latest_version(spark, table)).drop("built_in")


def backfill_until_current(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The report backfilled one day per seller per round, with each row's round."""
    landed = Landed(spark, root)
    run_date = _as_of(landed, as_of)
    table = new_work_dir(spark, "backfill")
    report_table.backfill_rounds(landed, table, run_date)
    return report_table.read_report(spark, table, extra=("round",)).select(
        "tenant", "load_day", "round", "report_date", "currency", "subject", "sku", "net_sales",
        "ad_cost", "payout", "profit_after_vat")


def _exported(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    out = new_work_dir(spark, "export")
    export.export_report_csv(daily_pnl(spark, root, as_of), out)
    return export.read_report_csv(spark, out)


def export_pnl_csv(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The report exported as one CSV file per seller, read back from the files."""
    return _exported(spark, root, as_of).select(
        "tenant", "report_date", "currency", "subject", "sku", "net_units", "net_sales",
        "payable", "storage_fee", "ad_cost", "payout", "profit_after_vat")


def read_prior_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per-seller CSV reports read back into typed rows by their header names."""
    return _exported(spark, root, as_of).select(
        "tenant", "report_date", "currency", "subject", "sku", "net_units", "net_sales",
        "payout", "profit_after_vat")


# --- streams ------------------------------------------------------------------------------

def _stream(spark: SparkSession, root: str, table: str, build, keys: list[str], work: str | None) -> DataFrame:
    """Run a stream over all landed files; the same ``work`` folder resumes where it stopped."""
    work = work or new_work_dir(spark, f"stream-{table}")
    feeds.run_once(build(feeds.landed_table_stream(spark, root, table)), f"{work}/result", f"{work}/checkpoint")
    return feeds.current_result(spark, f"{work}/result", keys)


def stream_ledger_daily_summary(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running per seller, day and kind summary of settlement lines as files land."""
    return _stream(spark, root, "ledger_lines", feeds.ledger_daily_summary, ["tenant", "load_day", "kind"], work)


def stream_ad_billed_by_business_day(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Billed advertising per seller and business day as debit documents land."""
    return _stream(spark, root, "ad_debits", feeds.ad_billed_by_business_day, ["tenant", "business_day"], work)


def stream_storage_by_sku(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Paid storage per seller, day and SKU as storage files land."""
    return _stream(spark, root, "storage_charges", feeds.storage_by_sku, ["tenant", "load_day", "sku"], work)


def stream_fetch_failures(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Live list of seller, source and day whose latest fetch failed."""
    return feeds.failed_fetches(_stream(spark, root, "fetch_log", feeds.fetch_outcomes, fetches.GROUP, work))
