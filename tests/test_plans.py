"""Physical plans stay distributed: no cross products, no single-partition windows,
no row-at-a-time Python, and the day window reaches the ledger scan."""

import contextlib
import io
import re

import pytest

from pnlforge import jobs

JOBS = ["daily_pnl", "daily_pnl_corrected", "daily_sales_summary", "ad_allocation",
        "top_profit_skus", "running_profit_by_tenant", "net_sales_7day_avg", "ledger_facts",
        "idle_cards", "storage_fee_attribution", "heavy_hitter_skus", "tenants_without_rates"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_distributed(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A window or sort over all rows would need an exchange into a single partition.
    assert "SinglePartition" not in plan


def test_day_window_reaches_the_ledger_scan(spark, sf01):
    plan = _plan(jobs.daily_sales_summary(spark, sf01))
    ledger_scans = [block for block in plan.split("\n\n") if "ledger_lines.parquet" in block]
    assert ledger_scans
    for block in ledger_scans:
        assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(load_day,", block)
        assert "brand_name" not in block and "office_name" not in block


def test_report_rows_are_not_sorted_or_gathered_by_seller_day(spark, sf01):
    plan = _plan(jobs.daily_pnl(spark, sf01))
    assert "SortMergeJoin" not in plan
    assert not re.search(r"hashpartitioning\(tenant#\d+, load_day#\d+, \d+\)", plan)


def test_landed_lines_are_dealt_out_before_copies_are_removed(spark, sf01):
    plan = _plan(jobs.daily_sales_summary(spark, sf01))
    assert re.search(r"hashpartitioning\(rrd_id#\d+L?, \d+\), REPARTITION_BY_NUM", plan)
