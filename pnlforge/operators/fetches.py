"""Fetch outcomes and the days that can be processed.

Every fetch attempt of a feed is logged.  The latest attempt of a
``(tenant, source, load_day)`` decides its outcome; a later successful retry
replaces an earlier failure.  A seller whose ledger fetch failed on some day is
processed only up to the day before, while other sellers continue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["tenant", "source", "load_day"]


def attempt_ok(source: Column, status: Column, error: Column) -> Column:
    """A usable outcome: 200 or 204, or 400 meaning no debits; no error text."""
    good = status.isin(200, 204) | ((source == "ad_debits") & (status == 400))
    return good & error.isNull()


def latest_fetch_outcome(log: DataFrame) -> DataFrame:
    """Attempts and the latest outcome per seller, source and day."""
    ok = attempt_ok(F.col("source"), F.col("http_status"), F.col("error"))
    return (
        log.groupBy(*GROUP)
        .agg(
            F.countDistinct("fetched_at").alias("attempts"),
            F.max(F.struct("fetched_at", "fetch_id", "http_status", "error")).alias("latest"),
            F.max((~ok).cast("int")).alias("any_failed"),
        )
        .select(
            *GROUP, "attempts",
            F.col("latest.http_status").alias("http_status"),
            F.col("latest.error").alias("error"),
            attempt_ok(F.col("source"), F.col("latest.http_status"), F.col("latest.error"))
            .alias("ok"),
            F.col("any_failed"),
        )
        .select(*GROUP, "attempts", "http_status", "error", "ok",
                (F.col("ok") & (F.col("any_failed") == 1)).alias("recovered"))
    )


def window_bounds(as_of: dt.date, backfill_days: int) -> tuple[dt.date, dt.date]:
    """First and last day of the backfill window ending the day before ``as_of``."""
    return as_of - dt.timedelta(days=backfill_days), as_of - dt.timedelta(days=1)


def loadable_days(log: DataFrame, rates: DataFrame, as_of: dt.date,
                  backfill_days: int) -> DataFrame:
    """Per seller with a tax rate, the days of the window that can be processed."""
    first, last = window_bounds(as_of, backfill_days)
    ledger = (
        log.where((F.col("source") == "ledger") & F.col("load_day").between(first, last))
        .join(rates.select("tenant"), "tenant", "left_semi")
        .groupBy("tenant", "load_day")
        .agg(F.max(F.struct("fetched_at", "fetch_id", "http_status", "error")).alias("latest"))
        .select(
            "tenant", "load_day",
            (F.col("latest.http_status").isin(200, 204) & F.col("latest.error").isNull())
            .alias("succeeded"),
            (F.col("latest.http_status") == 204).alias("no_content"),
        )
    )
    # At most backfill_days rows per seller, so a seller-wide window is small.
    first_failure = F.min(F.when(~F.col("succeeded"), F.col("load_day"))).over(
        Window.partitionBy("tenant"))
    return (
        ledger.withColumn("stop", first_failure)
        .where(F.col("succeeded") & (F.col("stop").isNull() | (F.col("load_day") < F.col("stop"))))
        .select("tenant", "load_day", "no_content")
    )


def source_freshness(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Per seller and feed: the last day with usable data and how far it lags.

    ``failed_days`` counts days whose latest attempt is not usable; ``days_behind``
    is the number of days between the last usable day and ``as_of``, minus one
    (0 means current).  Built on the per-day latest outcomes, so it has one row
    per seller and source however many attempts were logged.
    """
    outcomes = latest_fetch_outcome(log)
    attempts = log.groupBy("tenant", "source").agg(F.max("fetched_at").alias("last_attempt_at"))
    per_source = outcomes.groupBy("tenant", "source").agg(
        F.max(F.when(F.col("ok"), F.col("load_day"))).alias("last_ok_day"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed_days"),
    )
    return per_source.join(attempts, ["tenant", "source"]).select(
        "tenant", "source", "last_ok_day",
        (F.datediff(F.lit(as_of), F.col("last_ok_day")) - 1).cast("int").alias("days_behind"),
        "failed_days", "last_attempt_at",
    )
