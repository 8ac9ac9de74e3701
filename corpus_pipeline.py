"""Training corpus from raw documents: identify languages, remove copies and benchmark text, pack.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns packed pieces of token ids.  Of copies
one row stays, also when whole rows are repeated or have no id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.llm.decontamination import remove_items
from pnlforge.llm.exact_dedup import exact_duplicates
from pnlforge.llm.language_id import UNDETERMINED, fit, predict
from pnlforge.llm.near_dedup import near_duplicate_classes
from pnlforge.llm.packing import pack_documents
from pnlforge.llm.tables import read, row_key, set_aside, stored
from pnlforge.session import new_work_dir, scratch


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have letters; a missing label is filled with the predicted one.

    When no document is labelled there is nothing to predict from, and labels stay null.
    """
    model = fit(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own, back = set_aside(docs, "lang_pred", "score")
    told = predict(own, model).where(F.col("lang_pred") != UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*own.columns).withColumnsRenamed(back)


def one_of_each(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The kept documents; of rows that repeat a kept id and text, one.

    ``judged`` has doc_id, row_key and kept for every row.  An id may stand on
    several texts, and ids may be null, so rows are found by id and text.
    """
    rows = judged.groupBy(F.col("doc_id").alias("id"), F.col("row_key").alias("key")).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    marked = stored(rows.where("not kept or n > 1"), "marked-rows")
    found = docs["doc_id"].eqNullSafe(marked["id"]) & (row_key() == marked["key"])
    repeated = docs.join(marked.where("kept"), found, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked, found, "left_anti").unionByName(repeated)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the longest as written."""
    return one_of_each(docs, exact_duplicates(docs, keyed_rows=True))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id."""
    return one_of_each(docs, near_duplicate_classes(docs, keyed_rows=True))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with benchmark passages cut out; those that are mostly benchmark text go."""
    clean = remove_items(docs, read(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of at most 1024."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language_id", with_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents; each stage's result is stored before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        kept = new_work_dir(spark, name)
        with scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return STAGES[-1][1](spark, docs, sf_dir)
