"""Small helpers for tables that streams keep current from ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def overwrite(rows: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` (for small results such as a running top ten)."""
    rows.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with the columns of ``schema``; an empty one if nothing was written yet."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def replace_changed(rows: DataFrame, path: str, group: str) -> None:
    """Make the table at ``path`` equal ``rows`` by replacing the partitions of changed ``group`` values only.

    A group has changed if it has a row that is not stored; groups may change but not shrink or vanish. ``rows`` hold
    the whole truth, so a partition that an interrupted write left missing is written again by the next call.
    """
    spark = rows.sparkSession
    changed = rows
    if path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).withColumn("_stored", F.lit(True))
        is_new = F.max(F.col("_stored").isNull()).over(Window.partitionBy(group))
        changed = rows.join(stored, rows.columns, "left").withColumn("_new", is_new).where("_new").select(*rows.columns)
    writer = changed.repartition(group).sortWithinPartitions(*rows.columns).write.mode("overwrite").partitionBy(group)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
