"""Streaming sources: landed files, saved tables replayed as a stream, and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.csv_text import ranged_lines
from tarmac.sources.feed import kafka_messages


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The saved table ``data_dir/name.parquet`` read as a file stream.

    The table may be one file or a folder of part files. A replay runs through exactly the same streaming
    plan as live data.
    """
    schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark takes a plain stream path for a folder; a pattern may also match a single file.
    return reader.parquet(f"{data_dir}/{name}.parque[t]")


def landed_files(spark: SparkSession, landing: str, schema, pattern: str = "*.parquet", max_files: int = 1) -> DataFrame:
    """Parquet files as they land in ``landing``, ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing)
    )


def landed_csv_files(spark: SparkSession, landing: str, pattern: str = "*.csv", max_files: int = 1) -> DataFrame:
    """Raw CSV files as they land, as a stream of lines for ``csv_text.numbered``.

    All lines of a file arrive in one micro-batch, so its header and data lines are processed together. Large
    files are read by several tasks.
    """
    files = (
        spark.readStream.options(pathGlobFilter=pattern, recursiveFileLookup="true", lineSep="\n")
        .option("maxFilesPerTrigger", max_files)
        .text(landing)
    )
    return ranged_lines(files)


def topic_stream(spark: SparkSession, brokers: str, topics: list[str]) -> DataFrame:
    """Every partition of ``topics`` from the earliest offsets, as message columns."""
    return kafka_messages(spark, brokers, topics, "earliest")
