"""The forecast does at least as well as the trailing 28-day mean."""

import datetime as dt

from pnlforge import jobs


def test_forecast_beats_trailing_mean(spark, sf01):
    sales = jobs.day_sales_total(spark, sf01).toPandas()
    sales["day_sales"] = sales["day_sales"].astype(float)
    fc = jobs.daily_sales_forecast(spark, sf01).toPandas()
    train_end = dt.date(2026, 11, 3)
    model_err = base_err = 0.0
    assert len(fc) > 0 and fc["forecast"].notna().all()
    for tenant, group in fc.groupby("tenant"):
        hist = sales[(sales.tenant == tenant) & (sales.load_day <= train_end)].sort_values("load_day")
        assert len(hist) >= 28
        base = hist["day_sales"].iloc[-28:].mean()
        actual = sales[sales.tenant == tenant].set_index("load_day")["day_sales"]
        for r in group.itertuples():
            if r.load_day in actual.index:
                model_err += abs(r.forecast - actual[r.load_day])
                base_err += abs(base - actual[r.load_day])
    assert model_err <= base_err + 1e-6
