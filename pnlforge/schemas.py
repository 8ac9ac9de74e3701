"""Declared schemas of the landed tables.

Nothing is inferred on read: each table is read with its schema so that a
malformed landing fails loudly or yields nulls instead of silently changing
types.  Money is ``DECIMAL(18,4)``; sums widen to ``DECIMAL(38,4)``.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
SUM_MONEY = T.DecimalType(38, 4)
RATE = T.DecimalType(6, 4)


def _fields(*pairs):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


LEDGER_LINES = _fields(
    ("rrd_id", T.LongType()),
    ("tenant", T.StringType()),
    ("load_day", T.DateType()),
    ("date_from", T.StringType()),
    ("currency_name", T.StringType()),
    ("subject_name", T.StringType()),
    ("nm_id", T.StringType()),
    ("barcode", T.StringType()),
    ("brand_name", T.StringType()),
    ("ts_name", T.StringType()),
    ("supplier_oper_name", T.StringType()),
    ("sa_name", T.StringType()),
    ("office_name", T.StringType()),
    ("rr_dt", T.TimestampNTZType()),
    ("quantity", T.LongType()),
    ("delivery_amount", T.LongType()),
    ("return_amount", T.LongType()),
    ("retail_price_withdisc_rub", MONEY),
    ("retail_amount", MONEY),
    ("delivery_rub", MONEY),
    ("ppvz_for_pay", MONEY),
    ("penalty", MONEY),
    ("acceptance", MONEY),
)

CARD = _fields(("nmID", T.LongType()), ("subjectName", T.StringType()))

CARD_PAGES = _fields(
    ("page_id", T.LongType()),
    ("tenant", T.StringType()),
    ("cards", T.ArrayType(CARD, True)),
    ("cursor", _fields(("updatedAt", T.StringType()), ("nmID", T.LongType()))),
)

STORAGE_CHARGES = _fields(
    ("tenant", T.StringType()),
    ("load_day", T.DateType()),
    ("nmId", T.LongType()),
    ("warehouse", T.StringType()),
    ("warehousePrice", MONEY),
)

STOCK_COUNTS = _fields(
    ("stock_id", T.LongType()),
    ("tenant", T.StringType()),
    ("load_day", T.DateType()),
    ("warehouse", T.StringType()),
    ("nmId", T.LongType()),
    ("units", T.LongType()),
)

INTAKE_CHARGES = _fields(
    ("tenant", T.StringType()),
    ("load_day", T.DateType()),
    ("giId", T.LongType()),
    ("nmId", T.LongType()),
    ("count", T.LongType()),
    ("total", MONEY),
)

AD_DEBITS = _fields(
    ("updNum", T.LongType()),
    ("tenant", T.StringType()),
    ("load_day", T.DateType()),
    ("updTime", T.TimestampNTZType()),
    ("advertId", T.LongType()),
    ("campName", T.StringType()),
    ("paymentType", T.StringType()),
    ("updSum", MONEY),
)

AD_NM = _fields(("nmId", T.LongType()), ("sum", MONEY))
AD_APP = _fields(("appType", T.LongType()), ("nms", T.ArrayType(AD_NM, True)))
AD_DAY = _fields(("date", T.StringType()), ("apps", T.ArrayType(AD_APP, True)))

AD_STATS = _fields(
    ("tenant", T.StringType()),
    ("load_day", T.DateType()),
    ("advertId", T.LongType()),
    ("days", T.ArrayType(AD_DAY, True)),
)

COST_SHEET = _fields(
    ("tenant", T.StringType()),
    ("row_no", T.LongType()),
    ("vendor_code", T.StringType()),
    ("nm_id", T.LongType()),
    ("cost_rub", MONEY),
)

SELLER_RATES = _fields(("tenant", T.StringType()), ("tax_rate", RATE))

FETCH_LOG = _fields(
    ("fetch_id", T.LongType()),
    ("tenant", T.StringType()),
    ("source", T.StringType()),
    ("load_day", T.DateType()),
    ("fetched_at", T.TimestampNTZType()),
    ("http_status", T.IntegerType()),
    ("error", T.StringType()),
)

TABLES = {
    "ledger_lines": LEDGER_LINES,
    "card_pages": CARD_PAGES,
    "storage_charges": STORAGE_CHARGES,
    "stock_counts": STOCK_COUNTS,
    "intake_charges": INTAKE_CHARGES,
    "ad_debits": AD_DEBITS,
    "ad_stats": AD_STATS,
    "cost_sheet": COST_SHEET,
    "seller_rates": SELLER_RATES,
    "fetch_log": FETCH_LOG,
}
"""Every landed table and its schema."""
