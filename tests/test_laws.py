"""Laws the report keeps on the landed tables."""

from pyspark.sql import functions as F

from pnlforge import jobs


def test_allocated_ad_cost_sums_to_day_total(spark, sf01):
    alloc = jobs.ad_allocation(spark, sf01).groupBy("tenant", "load_day").agg(
        F.sum("ad_cost").alias("allocated"))
    totals = jobs.ad_spend_total(spark, sf01)
    bad = alloc.join(totals, ["tenant", "load_day"]).where(
        F.abs(F.col("allocated") - F.col("ad_total").cast("double")) > 1e-6)
    assert bad.count() == 0
    assert alloc.count() > 0


def test_corrected_report_charges_storage_once(spark, sf01):
    report = jobs.daily_pnl_corrected(spark, sf01)
    booked = report.groupBy("tenant", "load_day").agg(F.sum("storage_fee").alias("booked"))
    stored = jobs.storage_by_sku(spark, sf01).groupBy("tenant", "load_day").agg(
        F.sum("storage_fee").alias("stored"))
    joined = booked.join(stored, ["tenant", "load_day"], "left")
    bad = joined.where(F.coalesce("stored", F.lit(0)) != F.col("booked"))
    assert bad.count() == 0


def test_spine_changes_no_sum(spark, sf01):
    summary = jobs.daily_sales_summary(spark, sf01).agg(F.sum("net_sales")).first()[0]
    facts = jobs.ledger_facts(spark, sf01).join(
        jobs.loadable_days(spark, sf01), ["tenant", "load_day"], "left_semi").agg(
        F.sum("net_sales")).first()[0]
    assert summary == facts


def test_every_card_on_every_processed_day(spark, sf01):
    spine = jobs.zero_spine(spark, sf01).count()
    cards = jobs.catalog_cards(spark, sf01).groupBy("tenant").count()
    days = jobs.loadable_days(spark, sf01).groupBy("tenant").count().withColumnRenamed("count", "d")
    expected = cards.join(days, "tenant").select((F.col("count") * F.col("d")).alias("n")).agg(
        F.sum("n")).first()[0]
    assert spine == expected
