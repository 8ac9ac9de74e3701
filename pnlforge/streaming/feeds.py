"""Structured Streaming versions of the daily roll-ups.

Landed files are picked up from a folder as they arrive (``pattern`` selects
the files of one table), in any order.  Copies of a record can arrive in
different micro-batches, so each stream first removes copies with Spark's
streaming de-duplication, whose keys live in the state store (RocksDB-backed by
the session defaults, so state larger than memory spills to local disk and is
snapshotted to the checkpoint).  The roll-up that follows is a stateful
aggregation in update mode: a micro-batch writes only the rows that it changed,
in a folder of its own, and the newest row of each group is the current one.

Progress and state are checkpointed under ``checkpoint``: a restarted stream
resumes after the last committed batch, so no record is lost or counted twice.
A batch that is repeated after a crash replaces its own folder.
``run_once`` processes everything available and stops; a long-running
deployment starts the same query with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge import schemas
from pnlforge.functions import BILLED_PAYMENT_TYPES, business_day, lsum0, sum0
from pnlforge.operators.fetches import attempt_ok
from pnlforge.operators.ledger import fact_expressions


def landed_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the landed Parquet files of ``table`` appearing in ``folder``."""
    reader = spark.readStream.schema(schemas.TABLES[table]).option(
        "pathGlobFilter", pattern or f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landed_table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stream of ``<root>/<table>.parquet``, a folder of part files or one file."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    files = spark.read.schema(schemas.TABLES[table]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}.parquet"):
        return landed_stream(spark, root, table, pattern=f"{table}.parquet")
    return landed_stream(spark, path, table, pattern="*.parquet")


def ledger_daily_summary(stream: DataFrame) -> DataFrame:
    """Lines, net units, net sales and payable per seller, day and operation kind."""
    exprs = fact_expressions()
    facts = stream.select(
        "rrd_id", "tenant", "load_day", exprs["kind"].alias("kind"),
        exprs["net_units"].alias("net_units"), exprs["net_sales"].alias("net_sales"),
        exprs["payable"].alias("payable"),
    ).dropDuplicates(["rrd_id"])
    return facts.groupBy("tenant", "load_day", "kind").agg(
        F.count(F.lit(1)).alias("lines"), lsum0("net_units").alias("net_units"),
        sum0("net_sales").alias("net_sales"), sum0("payable").alias("payable"),
    )


def ad_billed_by_business_day(stream: DataFrame) -> DataFrame:
    """Debits paid from balance or account per seller and business day (+03:00)."""
    docs = (
        stream.where(F.col("paymentType").isin(*BILLED_PAYMENT_TYPES))
        .select("updNum", "tenant", business_day(F.col("updTime")).alias("business_day"),
                "updSum")
        .dropDuplicates(["updNum"])
    )
    return docs.groupBy("tenant", "business_day").agg(
        sum0("updSum").alias("billed"), F.count(F.lit(1)).alias("documents"))


def storage_by_sku(stream: DataFrame) -> DataFrame:
    """Paid storage per seller, day and SKU; identical rows count once."""
    rows = stream.select("tenant", "load_day", "nmId", "warehouse", "warehousePrice").dropDuplicates()
    return rows.groupBy("tenant", "load_day", F.col("nmId").alias("sku")).agg(
        sum0("warehousePrice").alias("storage_fee"), F.count(F.lit(1)).alias("charges"))


def fetch_outcomes(stream: DataFrame) -> DataFrame:
    """Attempts and latest attempt per seller, source and day."""
    return stream.groupBy("tenant", "source", "load_day").agg(
        F.size(F.collect_set("fetched_at")).cast("bigint").alias("attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "http_status", "error")).alias("latest"),
    )


def failed_fetches(outcomes: DataFrame) -> DataFrame:
    """Groups whose latest attempt is not usable."""
    ok = attempt_ok(F.col("source"), F.col("latest.http_status"), F.col("latest.error"))
    return outcomes.where(~ok).select(
        "tenant", "source", "load_day", "attempts",
        F.col("latest.http_status").alias("http_status"), F.col("latest.error").alias("error"))


def run_once(result: DataFrame, sink: str, checkpoint: str) -> None:
    """Process all available input and add the changed rows of ``result`` to ``sink``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    # Gives the table its columns even if nothing has landed yet.
    write(result.sparkSession.createDataFrame([], result.schema), -1)
    query = (
        result.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_result(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest row of each group in a stream's ``sink``; ``keys`` are the columns it groups by."""
    rows = spark.read.parquet(sink)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest")).select(*keys, "newest.*")
