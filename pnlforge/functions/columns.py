"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pnlforge.schemas import SUM_MONEY

# Settlement operation names as the marketplace writes them, matched exactly.
SALE = "Продажа"
RETURN = "Возврат"
COMPENSATION = "Добровольная компенсация при возврате"
LOGISTICS = "Логистика"

# Payment types of advertising debits that are billed money: balance and account.
BILLED_PAYMENT_TYPES = ("Баланс", "Счёт")

# Fixed offset of the marketplace business day (UTC+03:00), in hours.
BUSINESS_DAY_OFFSET_HOURS = 3


def lenient_bigint(text: Column) -> Column:
    """Read an identifier written as text the way a lenient numeric parser does.

    Surrounding white space is ignored; decimal and exponent notations are
    accepted when the value is integral and fits 64 bits (``'12.0'`` is 12,
    ``'1e3'`` is 1000).  Fractions, words, empty text and overflow give null.
    """
    text = F.trim(text)
    value = text.try_cast("decimal(38,18)")
    # The cast rounds to 18 places, so what it would round away is ruled out in the text.
    whole = ~text.rlike(r"^[^eE]*\.\d*[1-9]\d*$") & ((value != 0) | ~text.rlike(r"^[^eE]*[1-9]"))
    return F.when(whole & (value == F.floor(value)), value.try_cast("bigint"))


def operation_kind(name: Column) -> Column:
    """Classify a settlement operation name; anything unrecognised is 'other'."""
    return (
        F.when(name == SALE, "sale")
        .when(name == RETURN, "return")
        .when(name == COMPENSATION, "compensation")
        .when(name == LOGISTICS, "logistics")
        .otherwise("other")
    )


def iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date; anything else gives null."""
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(well_formed, F.try_to_date(text, "yyyy-MM-dd"))


def money0(c: Column) -> Column:
    """A money value with null counting 0, widened to the sum type."""
    return F.coalesce(c.cast(SUM_MONEY), F.lit(0).cast(SUM_MONEY))


def long0(c: Column) -> Column:
    return F.coalesce(c.cast("bigint"), F.lit(0).cast("bigint"))


def sum0(c: Column | str, dtype=SUM_MONEY) -> Column:
    """Sum where an empty or all-null group gives 0 rather than null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0).cast(dtype)).cast(dtype)


def lsum0(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def business_day(ts_utc: Column) -> Column:
    """Calendar date of a UTC wall-clock timestamp at the fixed offset +03:00."""
    return F.to_date(ts_utc + F.make_dt_interval(F.lit(0), F.lit(BUSINESS_DAY_OFFSET_HOURS)))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """Monday of the week of ``d``."""
    return F.trunc(d, "week")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))
