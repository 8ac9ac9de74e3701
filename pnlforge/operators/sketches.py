"""Approximate and sampled views of the ledger that stay cheap at any size.

* Distinct products sold: a theta sketch per seller-month.  It is exact while a
  group holds fewer distinct values than its nominal size and has a relative
  standard error of about ``1 / sqrt(2 ** lg_nom_entries)`` beyond.
* Price quantiles: Spark's approximate percentile, whose rank error is at most
  ``1 / accuracy`` of the group size.
* Heavy hitters: exact counts, summed per task before they are shuffled.
* Audit sample: a hash of ``rrd_id`` and a seed decides each line, so copies of
  a line are kept or dropped together and the sample does not depend on how
  the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.functions import month_start
from pnlforge.session import checkpoint_root


def approx_distinct_skus_sold(facts: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    sales = facts.where((F.col("kind") == "sale") & F.col("sku").isNotNull())
    return sales.groupBy("tenant", month_start(F.col("load_day")).alias("month")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("sku", lg_nom_entries))
        .cast("double").alias("skus_est"))


def approx_price_quantiles_by_subject(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    sales = facts.where((F.col("kind") == "sale")
                        & F.col("retail_price_withdisc_rub").isNotNull())
    q = F.percentile_approx(F.col("retail_price_withdisc_rub").cast("double"),
                            [0.5, 0.9], accuracy)
    return sales.groupBy("tenant", "subject").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q"),
    ).select("tenant", "subject", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def heavy_hitter_skus(facts: DataFrame, support: float = 0.01) -> DataFrame:
    """SKUs holding at least ``support`` of all lines, with their counts.

    Lines are counted per task before they are shuffled, so exact counts cost no
    more than estimates.  They are kept in the checkpoint folder, from which the
    total is taken.
    """
    checkpoint_root(facts.sparkSession)
    counts = facts.groupBy("sku").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return (counts.where(F.col("sku").isNotNull() & (F.col("lines") >= F.lit(support * total)))
            .select("sku", F.col("lines").cast("double").alias("lines_est")))


def sampled_ledger_audit(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each distinct line kept independently with probability ``fraction``."""
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("rrd_id"), F.lit(seed)), F.lit(scale))
    return lines.where(draw < F.lit(int(round(fraction * scale))))
