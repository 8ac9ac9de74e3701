"""Per-seller daily sales forecast and fee anomaly flags.

Both work on one row per seller-day, so a seller's whole series is at most the
backfill window long: the forecast fits each series in a grouped pandas task,
the anomaly flags use a trailing window over the seller's own days.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIL = 28
#: Periods on which a model must beat the trailing mean, and its error relative to it.
HOLDOUTS, CLEAR_WIN = 3, 0.9


def _candidates(history: pd.DataFrame, days: pd.Series) -> dict[str, np.ndarray]:
    """Forecasts of three simple models for ``days`` from ``history``."""
    y = history["y"].to_numpy(dtype=float)
    level = y[-TRAIL:].mean()
    overall = y.mean()
    weekday = history.groupby(history["day"].dt.dayofweek)["y"].mean()
    factors = days.dt.dayofweek.map(weekday / overall if overall else weekday * 0 + 1.0)
    weights = 0.5 ** (np.arange(len(y))[::-1] / TRAIL)
    return {
        "trailing_mean": np.full(len(days), level),
        "weekday_adjusted": level * factors.fillna(1.0).to_numpy(dtype=float),
        "weighted_mean": np.full(len(days), float((weights * y).sum() / weights.sum())),
    }


def _forecaster(train_end: dt.date, horizon: int, holdout: int):
    cut = pd.Timestamp(train_end)
    target = pd.Series(pd.date_range(cut + pd.Timedelta(days=1), periods=horizon, freq="D"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(day=pd.to_datetime(pdf["load_day"]), y=pdf["day_sales"].astype(float))
        train = pdf[pdf["day"] <= cut].sort_values("day")
        if len(train) < TRAIL:
            return pd.DataFrame({"tenant": pd.Series([], dtype=object),
                                 "load_day": pd.Series([], dtype=object),
                                 "forecast": pd.Series([], dtype=float)})
        # Leave the trailing mean only for a model that beat it in every holdout
        # period and by a clear margin overall; one good fortnight may be chance.
        scores = []
        for back in range(HOLDOUTS):
            end = cut - pd.Timedelta(days=holdout * back)
            start = end - pd.Timedelta(days=holdout)
            early, late = train[train["day"] <= start], train[(train["day"] > start) & (train["day"] <= end)]
            if len(early) >= TRAIL and len(late) > 0:
                scores.append({name: np.abs(late["y"].to_numpy() - f).sum()
                               for name, f in _candidates(early, late["day"]).items()})
        choice = "trailing_mean"
        if len(scores) == HOLDOUTS:
            total = {name: sum(s[name] for s in scores) for name in scores[0]}
            best = min(total, key=total.get)
            if total[best] < CLEAR_WIN * total[choice] and all(s[best] < s[choice] for s in scores):
                choice = best
        forecast = _candidates(train, target)[choice]
        return pd.DataFrame({
            "tenant": pdf["tenant"].iloc[0],
            "load_day": target.dt.date,
            "forecast": forecast.astype(float),
        })

    return fit


def daily_sales_forecast(day_sales: DataFrame, train_end: dt.date, horizon: int = 14,
                         holdout: int = 14) -> DataFrame:
    """Forecast ``horizon`` days after ``train_end`` for sellers with enough history."""
    return (
        day_sales.where(F.col("load_day") <= train_end)
        .select("tenant", "load_day", F.col("day_sales").cast("double").alias("day_sales"))
        .groupBy("tenant")
        .applyInPandas(_forecaster(train_end, horizon, holdout),
                       "tenant string, load_day date, forecast double")
    )


FEE_COLUMNS = ["logistics", "penalties", "acceptance_fee", "storage_fee", "ad_cost", "commission"]


def fee_anomaly_flags(report: DataFrame, history_days: int = 28, min_history: int = 7,
                      threshold: float = 3.0) -> DataFrame:
    """Seller-days whose total marketplace fees stray from the seller's recent days.

    Fees per seller-day are compared with the mean and standard deviation of the
    seller's previous ``history_days`` calendar days; a day is flagged when its
    z-score exceeds ``threshold`` and at least ``min_history`` earlier days exist.
    After constant fees the z-score is null, and any change is flagged.
    The fee share of net sales is reported alongside.
    """
    fees = sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEE_COLUMNS)
    daily = report.groupBy("tenant", "load_day").agg(
        F.sum(fees).alias("fees"), F.sum(F.col("net_sales").cast("double")).alias("net_sales"))
    day_no = F.datediff(F.col("load_day"), F.lit("1970-01-01").cast("date"))
    past = Window.partitionBy("tenant").orderBy(day_no).rangeBetween(-history_days, -1)
    scored = daily.select(
        "tenant", "load_day", "fees", "net_sales",
        F.count(F.lit(1)).over(past).alias("history"),
        F.avg("fees").over(past).alias("mean_fees"),
        F.stddev_samp("fees").over(past).alias("sd_fees"),
    ).withColumn(
        "z", F.try_divide(F.col("fees") - F.col("mean_fees"), F.nullif(F.col("sd_fees"), F.lit(0.0))))
    return scored.select(
        "tenant", "load_day", "fees",
        F.try_divide(F.col("fees"), F.nullif(F.col("net_sales"), F.lit(0.0))).alias("fee_share"),
        "mean_fees", "sd_fees", F.col("history").cast("int").alias("history"), "z",
        ((F.col("history") >= min_history)
         & F.coalesce(F.abs(F.col("z")) > threshold, F.abs(F.col("fees") - F.col("mean_fees")) > 0.005, F.lit(False)))
        .alias("flagged"),
    )


def sku_demand_forecast(facts: DataFrame, last_day: dt.date, horizon: int = 14, recent: int = 28) -> DataFrame:
    """Units each product will sell in the ``horizon`` days after ``last_day``.

    Most products sell a few units at odd times, so their recent rate alone is
    mostly chance.  It is averaged with the product's rate since its seller's
    first day.  Products without any line in the ``recent`` days have no forecast.
    ``facts`` needs sku and net_units.
    """
    known = facts.where(F.col("load_day") <= F.lit(last_day))
    is_recent = F.col("load_day") > F.lit(last_day - dt.timedelta(days=recent))
    started = known.groupBy("tenant").agg(F.min("load_day").alias("started"))
    units = known.where("sku is not null").groupBy("tenant", "sku").agg(
        F.sum("net_units").alias("units"), F.sum(F.when(is_recent, F.col("net_units"))).alias("recent_units"))
    days = F.datediff(F.lit(last_day), "started") + 1
    return units.where("recent_units is not null").join(started, "tenant").select(
        "tenant", "sku", ((F.col("units") / days + F.col("recent_units") / recent) / 2 * horizon).alias("forecast"))
