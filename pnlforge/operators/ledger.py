"""Settlement ledger: typed line facts and the analyses built on them.

A landed ledger line can arrive twice; copies carry the same ``rrd_id`` and are
equal in every column.  Because copies are equal, a ``distinct`` over the landed
columns a job reads keeps each line once: a hash aggregation with partial
de-duplication before the shuffle, where keeping "any" value per ``rrd_id`` would
force a sort of the whole ledger.  Every column is part of the key, so the rows
spread evenly even when one seller or SKU dominates the data.  The shuffle
carries the landed columns (18-digit decimals stay eight bytes wide); parsing,
classifying and signing happen after it, spread over all shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlforge.functions import iso_date, lenient_bigint, long0, money0, operation_kind
from pnlforge.schemas import SUM_MONEY

FACT_COLUMNS = [
    "rrd_id", "tenant", "load_day", "report_date", "currency", "subject", "sku", "kind",
    "refused_units", "delivered_units", "net_units", "returned_units",
    "net_sales", "returns_amount", "gross_realized", "payable",
    "logistics", "penalties", "acceptance_fee",
]

UNIT_MEASURES = ["refused_units", "delivered_units", "net_units", "returned_units"]
MONEY_MEASURES = [
    "net_sales", "returns_amount", "gross_realized", "payable",
    "logistics", "penalties", "acceptance_fee",
]


def fact_expressions() -> dict[str, Column]:
    """The typed fact columns computed from one landed ledger row."""
    kind = operation_kind(F.col("supplier_oper_name"))
    qty = long0(F.col("quantity"))
    price = money0(F.col("retail_price_withdisc_rub"))
    retail = money0(F.col("retail_amount"))
    pay = money0(F.col("ppvz_for_pay"))
    zero_units = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast(SUM_MONEY)
    sale = kind == "sale"
    ret = kind == "return"
    return {
        "report_date": iso_date(F.col("date_from")),
        "currency": F.col("currency_name"),
        "subject": F.col("subject_name"),
        "sku": lenient_bigint(F.col("nm_id")),
        "kind": kind,
        "refused_units": long0(F.col("return_amount")),
        "delivered_units": long0(F.col("delivery_amount")),
        "net_units": F.when(sale, qty).when(ret, -qty).otherwise(zero_units),
        "returned_units": F.when(ret, qty).otherwise(zero_units),
        "net_sales": F.when(sale, price * qty).when(ret, -(price * qty))
        .otherwise(zero_money).cast(SUM_MONEY),
        "returns_amount": F.when(ret, -retail).otherwise(zero_money).cast(SUM_MONEY),
        "gross_realized": F.when(sale, retail).otherwise(zero_money).cast(SUM_MONEY),
        "payable": F.when(kind.isin("sale", "compensation"), pay).when(ret, -pay)
        .otherwise(zero_money).cast(SUM_MONEY),
        "logistics": F.when(kind == "logistics", money0(F.col("delivery_rub")))
        .otherwise(zero_money).cast(SUM_MONEY),
        "penalties": money0(F.col("penalty")),
        "acceptance_fee": money0(F.col("acceptance")),
    }


_KIND = ("supplier_oper_name",)
#: The landed columns that each fact is made from.
FACT_SOURCES = {
    "report_date": ("date_from",), "currency": ("currency_name",), "subject": ("subject_name",),
    "sku": ("nm_id",), "kind": _KIND, "refused_units": ("return_amount",),
    "delivered_units": ("delivery_amount",), "net_units": (*_KIND, "quantity"),
    "returned_units": (*_KIND, "quantity"),
    "net_sales": (*_KIND, "quantity", "retail_price_withdisc_rub"),
    "returns_amount": (*_KIND, "retail_amount"), "gross_realized": (*_KIND, "retail_amount"),
    "payable": (*_KIND, "ppvz_for_pay"), "logistics": (*_KIND, "delivery_rub"),
    "penalties": ("penalty",), "acceptance_fee": ("acceptance",),
}


def ledger_facts(lines: DataFrame, keep: tuple[str, ...] = (), facts: tuple[str, ...] = tuple(FACT_SOURCES),
                 once: bool = True, tasks: int | None = None) -> DataFrame:
    """One typed fact row per distinct ``rrd_id``.

    ``keep`` names landed columns to carry along (for example ``brand_name``
    or ``quantity``).  ``facts`` names the facts an analysis needs; only the
    columns behind them are read and shuffled.  Where copies of a line do no
    harm, ``once=False`` saves the shuffle that removes them.  With ``tasks``, lines
    are dealt out to that many tasks before copies are removed, so no task that
    reads landed files has to hold their lines.
    """
    sources = dict.fromkeys([*(source for name in facts for source in FACT_SOURCES[name]), *keep])
    landed = lines.select("rrd_id", "tenant", "load_day", *sources)
    if tasks:
        landed = landed.repartition(tasks, "rrd_id")
    exprs = fact_expressions()
    return (landed.distinct() if once else landed).select(
        "rrd_id", "tenant", "load_day", *[exprs[name].alias(name) for name in facts], *keep)


def ledger_quarantine(lines: DataFrame) -> DataFrame:
    """One row per landed line and reason its values cannot be used as landed.

    Reasons: ``bad_sku`` (SKU text present but not an integer),
    ``missing_sku`` (null or blank SKU), ``bad_date`` (settlement date null or
    not ``YYYY-MM-DD``), ``unknown_operation`` (operation not recognised) and
    ``missing_currency``.  The lines stay in the facts; this is an audit table.
    """
    once = lines.select(
        "rrd_id", "tenant", "load_day", "nm_id", "date_from", "supplier_oper_name",
        "currency_name",
    ).distinct()
    sku = lenient_bigint(F.col("nm_id"))
    reasons = F.array(
        F.when(F.col("nm_id").isNotNull() & sku.isNull(),
               F.struct(F.lit("bad_sku").alias("reason"), F.col("nm_id").alias("raw_value"))),
        F.when(F.col("nm_id").isNull() | (F.trim(F.col("nm_id")) == ""),
               F.struct(F.lit("missing_sku").alias("reason"), F.col("nm_id").alias("raw_value"))),
        F.when(iso_date(F.col("date_from")).isNull(),
               F.struct(F.lit("bad_date").alias("reason"), F.col("date_from").alias("raw_value"))),
        F.when(operation_kind(F.col("supplier_oper_name")) == "other",
               F.struct(F.lit("unknown_operation").alias("reason"),
                        F.col("supplier_oper_name").alias("raw_value"))),
        F.when(F.col("currency_name").isNull(),
               F.struct(F.lit("missing_currency").alias("reason"),
                        F.lit(None).cast("string").alias("raw_value"))),
    )
    return (
        once.select("rrd_id", "tenant", "load_day",
                    F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("r"))
        .select("rrd_id", "tenant", "load_day", "r.reason", "r.raw_value")
    )


def parsed_ledger_ids(lines: DataFrame) -> DataFrame:
    """Each distinct landed SKU and barcode text with its lenient integer reading."""
    pairs = lines.select(
        "rrd_id",
        F.explode(F.array(
            F.struct(F.lit("nm_id").alias("field"), F.col("nm_id").alias("raw")),
            F.struct(F.lit("barcode").alias("field"), F.col("barcode").alias("raw")),
        )).alias("p"),
    ).select("rrd_id", "p.field", "p.raw").where(F.col("raw").isNotNull())
    return (
        pairs.groupBy("field", "raw")
        .agg(F.countDistinct("rrd_id").alias("lines"))
        .select("field", "raw", lenient_bigint(F.col("raw")).alias("parsed"), "lines")
    )


def duplicate_ledger_lines(lines: DataFrame) -> DataFrame:
    """Settlement lines landed more than once, with their number of copies."""
    return (
        lines.groupBy("rrd_id", "tenant", "load_day")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def recovered_line_skus(lines: DataFrame) -> DataFrame:
    """Lines with an unreadable SKU, and the SKU that the seller's other lines give their barcode.

    A barcode seen with several SKUs recovers none.
    """
    barcode = lenient_bigint(F.col("barcode")).alias("barcode")
    known = (
        lines.select("tenant", barcode, lenient_bigint(F.col("nm_id")).alias("sku"))
        .where("barcode is not null and sku is not null").distinct()
        .groupBy("tenant", "barcode").agg(F.count("sku").alias("candidates"), F.min("sku").alias("only"))
    )
    return (
        ledger_facts(lines, ("barcode",), ("sku", "net_sales", "payable")).where("sku is null")
        .select("rrd_id", "tenant", "load_day", barcode, "net_sales", "payable")
        .join(known, ["tenant", "barcode"], "left")
        .select("rrd_id", "tenant", "load_day", "barcode", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                F.when(F.col("candidates") == 1, F.col("only")).alias("recovered_sku"), "net_sales", "payable")
    )


def with_recovered_skus(lines: DataFrame) -> DataFrame:
    """Landed lines in which an unreadable SKU is replaced by the one that the barcode gives."""
    found = recovered_line_skus(lines).where("recovered_sku is not null").select("rrd_id", "recovered_sku")
    return (lines.join(found, "rrd_id", "left")
            .withColumn("nm_id", F.coalesce(F.col("recovered_sku").cast("string"), "nm_id")).select(*lines.columns))
