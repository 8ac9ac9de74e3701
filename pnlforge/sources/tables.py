"""Scans of the landed tables.

Each relation is read with its declared schema.  Tables are expected either as
``<root>/<name>.parquet`` (a file or a folder of part files, optionally
partitioned by ``tenant=`` / ``load_day=``) or, with ``fmt="json"``, as landed
API responses ``<root>/<name>/tenant=…/load_day=…/*.json``.  Filters and
projections written downstream reach the scan: Spark pushes them into the
Parquet reader and prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pnlforge import schemas


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if fmt == "json":
        # Landed responses: a JSON array of records per tenant and day.
        return (
            reader.option("multiLine", True)
            .option("mode", "PERMISSIVE")
            .option("basePath", f"{root.rstrip('/')}/{name}")
            .json(f"{root.rstrip('/')}/{name}")
        )
    raise ValueError(f"unknown format {fmt!r}")


class Landed:
    """Lazy accessor for the landed tables of one root folder.

    ``Landed(spark, root).ledger_lines`` returns a DataFrame; nothing is read
    until an action runs.  ``overrides`` replaces a table by a DataFrame, which
    lets a job run on a derived or restricted input.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", overrides=None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.root, name, self.fmt)

    def replace(self, **tables: DataFrame) -> "Landed":
        """A copy of this accessor with some tables replaced."""
        merged = dict(self.overrides)
        merged.update(tables)
        return Landed(self.spark, self.root, self.fmt, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)
