"""Properties checked on generated values and on the landed tables."""

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pnlforge import jobs
from pnlforge.functions import lenient_bigint
from pnlforge.sources import Landed
from tests.compare import diff_rows, spark_records


def _python_reading(text):
    if text is None or "_" in text:
        # Digit-group underscores are Python syntax, not a plain decimal number.
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite() or value != value.to_integral_value():
        return None
    number = int(value)
    return number if -(2 ** 63) <= number < 2 ** 63 else None


NUMBERISH = st.one_of(
    st.integers(-10 ** 12, 10 ** 12).map(str),
    st.integers(0, 10 ** 9).map(lambda n: f"{n}.0"),
    st.integers(1, 10 ** 6).map(lambda n: f"{n}e3"),
    st.tuples(st.integers(0, 10 ** 6), st.integers(1, 99)).map(lambda t: f"{t[0]}.{t[1]:02d}"),
    st.integers(0, 10 ** 6).map(lambda n: f"  {n} "),
    st.sampled_from(["", " ", "n/a", "1e", ".", "-", "9" * 25, "0x1A", "1_000"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBERISH, min_size=20, max_size=60))
def test_lenient_reading_matches_decimal_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(lenient_bigint(F.col("t")).alias("v")).collect()]
    assert got == [_python_reading(t) for t in texts]


def test_sellers_do_not_affect_each_other(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    full = jobs.daily_pnl(spark, root)
    landed = Landed(spark, root)
    tenant = full.groupBy("tenant").count().orderBy("count").first()["tenant"]
    alone = landed.replace(**{
        name: landed.table(name).where(F.col("tenant") == tenant)
        for name in ["ledger_lines", "card_pages", "storage_charges", "intake_charges",
                     "ad_debits", "ad_stats", "cost_sheet", "seller_rates"]
    })
    from pnlforge.operators.pnl import daily_pnl, pnl_parts
    as_of = jobs.default_as_of(landed)
    own = daily_pnl(pnl_parts(alone, as_of))
    problems = diff_rows(spark_records(own), spark_records(full.where(F.col("tenant") == tenant)),
                         own.columns)
    assert not problems, problems
