"""Column functions: lenient parsing, operation kinds, null-safe sums, dates."""

from pnlforge.functions.columns import (
    BILLED_PAYMENT_TYPES,
    business_day,
    iso_date,
    lenient_bigint,
    long0,
    lsum0,
    money0,
    month_start,
    operation_kind,
    safe_ratio,
    sum0,
    week_start,
)

__all__ = [
    "BILLED_PAYMENT_TYPES",
    "business_day",
    "iso_date",
    "lenient_bigint",
    "long0",
    "lsum0",
    "money0",
    "month_start",
    "operation_kind",
    "safe_ratio",
    "sum0",
    "week_start",
]
