"""Exact duplicates of documents, with very frequent texts settled before any shuffle.

Texts are equal when they agree after deleting ASCII white space.  Of equal
texts, the one with the most code points stays, then the one with the smallest
id.  A Misra-Gries pass over the digests names every digest that can make up
``support`` of the rows, at most ``1 / support`` of them.  Their winners are
counted exactly and broadcast, so copies of a text in a third of all rows are
marked where they are read.  The remaining digests are shuffled as usual.

Null texts count as empty, so they equal each other.  A null id ranks after all
others.  Rows that repeat the id and text of the document that stays are kept
with it.  With ``keyed_rows``, null ids with different texts are told apart too.
Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.llm.tables import read, row_key, stored

WHITE_SPACE = " \t\n\x0b\f\r"


def exact_duplicates(docs: DataFrame, support: float = 0.002, keyed_rows: bool = False) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 and, if ``keyed_rows``, row_key: one row per input row."""
    key = ["row_key"] if keyed_rows else []
    text = F.coalesce(F.col("text"), F.lit(""))
    packed = reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITE_SPACE, text)
    rows = stored(docs.select(
        "doc_id", F.sha2(packed.cast("binary"), 256).alias("digest"),
        F.struct((-F.char_length(text)).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                 F.col("doc_id").alias("id"), *[row_key().alias(k) for k in key]).alias("rank"), *[row_key().alias(k) for k in key]), "digests")

    def winners(some: DataFrame) -> DataFrame:
        return some.groupBy("digest").agg(F.count("*").alias("group_size"), F.min("rank").alias("best"))

    frequent = rows.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    frequent = stored(winners(rows.join(F.broadcast(frequent), "digest")), "frequent")
    rest = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    return (rows.join(F.broadcast(frequent), "digest").unionByName(rest.join(winners(rest), "digest"))
            .select("doc_id", F.col("best.id").alias("keep_id"), "group_size",
                    (F.col("rank") == F.col("best")).alias("kept"), F.col("digest").alias("text_sha256"), *key))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_duplicates(read(spark, root, "documents"))
