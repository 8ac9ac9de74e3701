"""Column functions on hand-picked values."""

import datetime as dt

from pyspark.sql import functions as F

from pnlforge.functions import business_day, iso_date, lenient_bigint, operation_kind


def test_lenient_sku_reading(spark):
    texts = ["12", "12.0", "1e3", "x", "", "1.5", " 123", "0.9999991e7", "n/a", None,
             "99999999999999999999", "-4", "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(lenient_bigint(F.col("t")).alias("v")).collect()]
    assert got == [12, 12, 1000, None, None, None, 123, 9999991, None, None, None, -4, 7]


def test_operation_kinds_match_exactly(spark):
    names = ["Продажа", "Возврат", "Добровольная компенсация при возврате", "Логистика",
             "продажа", "Продажа ", "Штраф", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.k for r in df.select(operation_kind(F.col("n")).alias("k")).collect()]
    assert got == ["sale", "return", "compensation", "logistics", "other", "other", "other", "other"]


def test_business_day_boundary(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 20, 59, 59),), (dt.datetime(2024, 3, 1, 21, 0, 0),)],
        "ts timestamp_ntz")
    got = [r.d for r in df.select(business_day(F.col("ts")).alias("d")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_iso_date(spark):
    df = spark.createDataFrame([("2024-03-01",), ("2024-3-1",), ("2024-02-30",), (None,)], "s string")
    got = [r.d for r in df.select(iso_date(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(2024, 3, 1), None, None, None]
