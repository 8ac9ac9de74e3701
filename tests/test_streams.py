"""Streams over landed files arriving in several batches, stopped and restarted."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pnlforge import jobs
from pnlforge.streaming import feeds
from tests.compare import diff_rows, spark_records


def _land_in_parts(src, folder, name, parts, repeat_last=True):
    """Split a landed table into ``parts`` files; the last part repeats the first rows."""
    table = pq.read_table(src)
    n = table.num_rows
    step = max(1, n // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step if i < parts - 1 else n - i * step)
        path = folder / f"{name}-{i:03d}.parquet"
        pq.write_table(chunk, path)
        files.append(path)
    if repeat_last:
        pq.write_table(table.slice(0, min(step, 50)), folder / f"{name}-{parts:03d}.parquet")
    return files


def _run(spark, build, table, landing, work, keys):
    source = feeds.landed_stream(spark, str(landing), table, max_files_per_trigger=1)
    feeds.run_once(build(source), f"{work}/result", f"{work}/checkpoint")
    return feeds.current_result(spark, f"{work}/result", keys)


def test_ledger_stream_survives_restart(spark, sf01, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    _land_in_parts(f"{sf01}/ledger_lines.parquet", staged, "ledger_lines", 4)
    files = sorted(staged.iterdir())
    for f in files[:2]:
        f.rename(landing / f.name)
    work = tmp_path / "work"
    _run(spark, feeds.ledger_daily_summary, "ledger_lines", landing, work, ["tenant", "load_day", "kind"])
    for f in files[2:]:
        f.rename(landing / f.name)
    result = _run(spark, feeds.ledger_daily_summary, "ledger_lines", landing, work, ["tenant", "load_day", "kind"])
    expected = jobs.ledger_facts(spark, sf01).groupBy("tenant", "load_day", "kind").agg(
        F.count("rrd_id").alias("lines"), F.sum("net_units").alias("net_units"),
        F.sum("net_sales").alias("net_sales"), F.sum("payable").alias("payable"))
    cols = ["tenant", "load_day", "kind", "lines", "net_units", "net_sales", "payable"]
    problems = diff_rows(spark_records(result.select(*cols)), spark_records(expected.select(*cols)), cols)
    assert not problems, problems


def test_storage_and_billing_streams_count_copies_once(spark, sf01, tmp_path):
    for table, build, batch, keys in [
            ("storage_charges", feeds.storage_by_sku, jobs.storage_by_sku, ["tenant", "load_day", "sku"]),
            ("ad_debits", feeds.ad_billed_by_business_day, jobs.ad_billed_total, ["tenant", "business_day"])]:
        landing = tmp_path / table
        landing.mkdir()
        _land_in_parts(f"{sf01}/{table}.parquet", landing, table, 3)
        result = _run(spark, build, table, landing, tmp_path / f"work-{table}", keys)
        expected = batch(spark, sf01)
        problems = diff_rows(spark_records(result), spark_records(expected.select(*result.columns)),
                             result.columns)
        assert not problems, (table, problems)


def test_fetch_failures_leave_once_retried(spark, sf01, tmp_path):
    landing = tmp_path / "fetch"
    landing.mkdir()
    _land_in_parts(f"{sf01}/fetch_log.parquet", landing, "fetch_log", 3, repeat_last=False)
    result = feeds.failed_fetches(_run(spark, feeds.fetch_outcomes, "fetch_log", landing, tmp_path / "work",
                                       ["tenant", "source", "load_day"]))
    expected = jobs.latest_fetch_outcome(spark, sf01).where("NOT ok").select(*result.columns)
    problems = diff_rows(spark_records(result), spark_records(expected), result.columns)
    assert not problems, problems


def test_stream_without_landed_files_is_empty_and_batches_hold_changed_rows_only(spark, sf01, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    keys = ["tenant", "load_day", "sku"]
    assert _run(spark, feeds.storage_by_sku, "storage_charges", landing, tmp_path / "work", keys).isEmpty()
    charges = pq.read_table(f"{sf01}/storage_charges.parquet").slice(0, 40)
    pq.write_table(charges, landing / "storage_charges-1.parquet")
    whole = _run(spark, feeds.storage_by_sku, "storage_charges", landing, tmp_path / "work", keys).count()
    pq.write_table(charges.slice(0, 1).set_column(3, "warehouse", [["made up"]]), landing / "storage_charges-2.parquet")
    assert _run(spark, feeds.storage_by_sku, "storage_charges", landing, tmp_path / "work", keys).count() == whole
    written = spark.read.parquet(str(tmp_path / "work/result")).groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in written] == [whole, 1]
