"""Stored tables live as long as the block that owns them."""

from pyspark.sql import functions as F

from pnlforge.session import SHUFFLE_CLEANUP, scratch, stored


def exists(table) -> bool:
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(table.inputFiles()[0])
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def test_a_table_handed_on_belongs_to_the_block_around(spark):
    with scratch(spark):
        with scratch(spark):
            inner, handed_on = stored(spark.range(3), "inner"), stored(spark.range(4), "outer", hand_on=True)
            assert exists(inner) and exists(handed_on)
        assert not exists(inner) and handed_on.count() == 4
    assert not exists(handed_on)


def test_a_plan_can_run_again_after_its_shuffle_files_are_gone(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert stored(counts, "counts").count() == counts.count() == stored(counts, "counts").count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
