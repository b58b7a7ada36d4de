"""Ingest jobs: CSV text, zip archives and message topics into typed flight tables.

Malformed input is never dropped silently: CSV lines shorter than their header and messages that are not
flight records go to quarantine tables with enough keys to find them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import fresh_location
from tarmac.sinks.files import write_partitioned
from tarmac.sources import archives as arc
from tarmac.sources import csv_text, feed

INGEST_SCHEMA = (
    "source_file STRING, line_no BIGINT, year INT, month INT, flight_date DATE, day_of_week INT, "
    "carrier STRING, flight_num STRING, origin STRING, dest STRING, crs_dep_time INT, dep_delay DOUBLE, "
    "arr_delay DOUBLE, cancelled BOOLEAN"
)
ARCHIVE_INGEST_SCHEMA = INGEST_SCHEMA.replace("source_file STRING, ", "source_file STRING, member STRING, ")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/csv_lines.parquet")


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/archives.parquet")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_messages(spark, f"{data_dir}/feed_messages.parquet")


def load_flight_lines(
    lines: DataFrame, file_keys: list[str], table: str, quarantine: str, schema: str, keep_months: bool = False
) -> DataFrame:
    """Binds, types and saves flight lines: short lines to ``quarantine``, the rest to ``table``
    partitioned by year and month. A rerun replaces the table, or with ``keep_months`` only the partitions it
    writes. Returns the saved flights."""
    # Two passes over the input (quarantine, then flights) rather than caching it: a scan is cheap next
    # to holding the whole input in executor memory.
    bound = csv_text.bind_fields(lines, file_keys)
    short = bound.where(csv_text.is_short(bound)).select(*file_keys, "line_no", "line", "_n", "_header_n")
    short.write.mode("overwrite").parquet(quarantine)
    flights = csv_text.typed_from_bound(bound.where(~csv_text.is_short(bound)), file_keys)
    write_partitioned(flights, table, ["year", "month"], dynamic=keep_months)
    spark = lines.sparkSession
    names = [f.split(" ")[0] for f in schema.split(", ")]
    return spark.read.schema(schema).parquet(table).select(*names)


def scan_csv_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV data line as text fields bound by header name."""
    return csv_text.scan_raw(_lines(spark, data_dir), "file_name")


def ingest_ontime_files(spark: SparkSession, data_dir: str, into: str | None = None) -> DataFrame:
    """Raw CSV text to a typed flight table partitioned by year and month; short lines quarantined.

    Each run saves to a folder of its own. With ``into`` the flights go to ``into/flights``, where a rerun replaces
    the months it has flights of and keeps the others; short lines still go to the run's own folder.
    """
    lines = _lines(spark, data_dir).withColumnRenamed("file_name", "source_file")
    run = fresh_location(spark, "ingest_ontime_files")
    return load_flight_lines(lines, ["source_file"], f"{into or run}/flights", f"{run}/quarantine", INGEST_SCHEMA, bool(into))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every zip archive, with size, CSV mark and line count."""
    return arc.archive_members(_archives(spark, data_dir))


def ingest_archives(archives: DataFrame, root: str) -> DataFrame:
    """CSV members of zip archives to a typed flight table under ``root``; other members skipped."""
    lines = arc.archive_lines(archives)
    return load_flight_lines(
        lines, ["source_file", "member"], f"{root}/flights", f"{root}/quarantine", ARCHIVE_INGEST_SCHEMA
    )


def ingest_ontime_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipped monthly files to a typed flight table partitioned by year and month."""
    return ingest_archives(_archives(spark, data_dir), fresh_location(spark, "ingest_ontime_archives"))


def decode_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe records of both topics as typed flights with their topic, partition and offset."""
    return feed.decode_records(_messages(spark, data_dir))


def quarantined_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not flight records."""
    return feed.quarantined(_messages(spark, data_dir))


def feed_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: messages, records, not-cancelled records and redeliveries."""
    return feed.topic_counts(_messages(spark, data_dir))
