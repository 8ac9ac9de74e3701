"""Import of the sellers' cost workbooks, with unusable rows set apart for correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pnlforge.operators.costs import sheet_row_status
from pnlforge.session import new_work_dir
from pnlforge.sources.cost_workbooks import read_cost_workbooks


def import_cost_workbooks(spark: SparkSession, workbooks: str, rejected: str) -> DataFrame:
    """All rows of the workbooks with their status; those that can't be used are also written to ``rejected``."""
    table = new_work_dir(spark, "cost-import")
    sheet_row_status(read_cost_workbooks(spark, workbooks)).write.parquet(table)
    rows = spark.read.parquet(table)
    rows.where("status <> 'usable'").write.parquet(rejected)
    return rows
