"""Reading the text tables, and joins that the operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.session import stored

__all__ = ["join_lookup", "keyed_bytes", "read", "row_key", "set_aside", "slices", "stored"]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller pieces, so that fewer texts are held as Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns of these names renamed, and the names that give them back."""
    back = {f"own {name}": name for name in names if name in docs.columns}
    return docs.withColumnsRenamed({name: own for own, name in back.items()}), back


def row_key() -> Column:
    """Stands for a row in joins: it is never null, and rows share it only if
    they agree in id and text, so null or repeated ids do no harm."""
    return F.xxhash64("doc_id", F.coalesce(F.col("text"), F.lit("")))


def keyed_bytes(docs: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id`` and the text as UTF-8 bytes (null: empty)."""
    return docs.select(row_key().alias("row_key"), "doc_id",
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("body"))


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner", support: float = 0.002) -> DataFrame:
    """Join stored ``rows`` with a table of one row per key, however often a key occurs in ``rows``.

    Keys that can make up ``support`` of the rows are at most ``1 / support``;
    their lookup rows are broadcast, so such rows are never gathered by key.
    The others are shuffled as usual.
    """
    code = F.xxhash64(*keys)
    found = rows.select(code.alias("code")).stat.freqItems(["code"], support)
    frequent = F.broadcast(found.select(F.explode("code_freqItems").alias("frequent")))
    is_frequent = code == F.col("frequent")
    hot = rows.join(frequent, is_frequent, "left_semi").join(F.broadcast(lookup.join(frequent, is_frequent, "left_semi")), keys, how)
    return hot.unionByName(rows.join(frequent, is_frequent, "left_anti").join(lookup, keys, how))
