"""CSV export of the report, one file per seller, and reading such files back.

Export: each ``tenant=<name>/`` folder holds exactly one ``;``-separated UTF-8 file
with a byte-order mark and one header line carrying the report's Russian headers,
so one task writes all rows of a seller, in order of days.  Rows are sorted before
that, each seller-day in a task of its own, and travel on in compressed packs.  The
writing task only puts the packs in order and unpacks one after another.  The export
is regenerated into a new folder on every run, never appended to.  Null currency,
subject and SKU are written as 0.

Reading back goes by header names, file by file: rows are read by position, line
breaks within quotes included, and mapped through the column order that each
file's header line gives.  Files whose columns are in a
different order, or that lack the byte-order mark, read the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.operators.pnl import REPORT_HEADERS
from pnlforge.plans.report_table import _type

BOM = "\ufeff"
SEP = ";"
#: How many files a task can write at once; up to that number, Spark does not sort a task's rows by file.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows as compressed packs, each of one seller-day, numbered in order."""
    number = 0
    for batch in batches:
        tenant, day = batch["tenant"], batch["load_day"]
        changes = pc.or_(pc.not_equal(tenant[1:], tenant[:-1]), pc.not_equal(day[1:], day[:-1]))
        starts = [0, *(np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1).tolist()]
        packs = []
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            pack = pa.BufferOutputStream()
            with pa.ipc.new_stream(pack, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch.slice(start, end - start))
            packs.append(pack.getvalue().to_pybytes())
        numbers = pa.array(range(number, number + len(packs)), pa.int64())
        number += len(packs)
        yield pa.RecordBatch.from_arrays([tenant.take(pa.array(starts)), day.take(pa.array(starts)), numbers, pa.array(packs, pa.binary())],
                                         ["tenant", "load_day", "number", "pack"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch["pack"]:
            yield from pa.ipc.open_stream(pack.as_buffer())


def packed_days(report: DataFrame) -> DataFrame:
    """The report's rows in file order, as small packs of one seller-day each."""
    return (
        report.repartition("tenant", "load_day")
        .sortWithinPartitions("tenant", "load_day", "report_date", "currency", "subject", "sku")
        .mapInArrow(_pack, "tenant string, load_day date, number bigint, pack binary")
    )


def export_report_csv(report: DataFrame, out_dir: str) -> None:
    """Write one CSV file per seller below ``out_dir`` (``tenant=<name>/part-*.csv``)."""
    cols = []
    for i, (name, header) in enumerate(REPORT_HEADERS):
        value = F.col(name)
        if name in ("currency", "subject"):
            value = F.coalesce(value, F.lit("0"))
        elif name == "sku":
            value = F.coalesce(value, F.lit(0).cast("bigint"))
        cols.append(value.alias(BOM + header if i == 0 else header))
    spark = report.sparkSession
    # Packs are small, so tasks are not merged by size: each would write many sellers.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = packed_days(report).repartition(tasks, "tenant").sortWithinPartitions("tenant", "load_day", "number")
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "1000")
    try:
        (
            ordered.select("pack").mapInArrow(_unpack, report.schema)
            .select("tenant", *cols)
            .write.mode("overwrite")
            .partitionBy("tenant")
            .option("header", True)
            .option("sep", SEP)
            .option("encoding", "UTF-8")
            .option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(out_dir)
        )
    finally:
        spark.conf.set(OPEN_FILES, before)


def read_report_csv(spark: SparkSession, in_dir: str) -> DataFrame:
    """Rows of every exported seller file, typed, with English column names."""
    width = len(REPORT_HEADERS)
    positional = ", ".join(f"c{i} string" for i in range(width))
    parsed = (
        spark.read.schema(f"{positional}, tenant string")
        .csv(in_dir, sep=SEP, multiLine=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .select(F.col("_metadata.file_path").alias("file"), "*")
    )
    fields = F.array(*[F.col(f"c{i}") for i in range(width)])
    names = F.transform(fields, lambda h: F.regexp_replace(h, "^" + BOM, ""))
    known = [header for _, header in REPORT_HEADERS]
    is_header = F.forall(names, lambda h: h.isin(*known))
    headers = parsed.where(is_header).select("file", names.alias("names")).distinct()
    data = parsed.where(~is_header).select("file", "tenant", fields.alias("values"))
    by_name = data.join(headers, "file").select(
        "tenant", F.map_from_arrays("names", "values").alias("m"))
    english = {header: name for name, header in REPORT_HEADERS}
    out = [F.col("tenant")]
    for header, name in english.items():
        text = F.col("m")[header]
        dtype = _type(name)
        out.append(text.try_cast(dtype).alias(name) if dtype.simpleString() != "string"
                   else text.alias(name))
    return by_name.select(*out)


__all__ = ["export_report_csv", "read_report_csv"]
