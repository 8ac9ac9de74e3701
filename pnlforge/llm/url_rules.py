"""Block and allow rules for page URLs, looked up through a blocked Bloom filter.

A rule names a host and the start of a path.  It fits the host itself and all
subdomains.  The longest fitting rule decides; pages without one are allowed.

A page could match one rule for every suffix of its host and every length of a
rule's path.  These canonical forms are tested against a Bloom filter of the
listed rules, whose bits for one key share a single 64-bit block, so a test is
one lookup.  The filter has a fixed number of blocks and is always small enough
to broadcast.  Only possible hits reach the exact join, which removes the false
positives, so the list itself can be of any size.

Null URLs and those without ``://`` have an empty host and path and fit no
rule.  If a rule is listed with both verdicts, it blocks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.llm.tables import read

FILTER_BLOCKS = 1 << 14
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path without query and fragment."""
    form = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, form, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, form, 2))


def _filtered(keys: DataFrame) -> DataFrame:
    """Adds a key's block and its four bits there."""
    bits = " | ".join(f"shiftleft(1L, cast(shiftright(hash, {shift}) & 63 as int))" for shift in (20, 26, 32, 38))
    return (keys.withColumn("hash", F.xxhash64("rule")).withColumn("bits", F.expr(bits))
            .withColumn("block", F.pmod("hash", F.lit(FILTER_BLOCKS))).drop("hash"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict for every page; ``rules`` has host, path, verdict."""
    listed = (rules.groupBy(F.concat("host", "path").alias("rule"), F.length("path").alias("path_length"))
              .agg(F.max("verdict").alias("verdict")))
    bloom = _filtered(listed).groupBy("block").agg(F.bit_or("bits").alias("held"))
    lengths = [r[0] for r in listed.select("path_length").distinct().collect()]  # at most the longest path
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))

    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    candidates = (
        pages.where("host != ''").select("host", "path").distinct()
        .withColumn("path_length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
        .where(F.length("path") >= F.col("path_length"))
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("rule", F.concat("suffix", F.expr("left(path, path_length)"))).drop("suffix"))
    hits = (_filtered(candidates).join(F.broadcast(bloom), "block").where("bits & held = bits")
            .join(listed, ["rule", "path_length"]))
    chosen = (hits.groupBy("host", "path")
              .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")))
    return (pages.join(chosen, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the standing rules on every landed page."""
    return judge_urls(read(spark, root, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
