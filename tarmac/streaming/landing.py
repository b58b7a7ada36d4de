"""Loads monthly CSV files into a stored flight table as they land, each once, and keeps a ledger of them.

The lines of a file may arrive in any order and over several micro-batches. Spark's keyed state holds the lines of
a file until its header is there; then they move on, and later lines pass straight through. Every micro-batch
writes to folders named by its number, which a replay overwrites, so a restart loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.parse import not_cancelled
from tarmac.sources import csv_text
from tarmac.sources.ontime import FLIGHT_SCHEMA
from tarmac.streaming.jobs import _start, batch_folder, read_batches

LINES = "source_file STRING, line_no BIGINT, line STRING"
FLIGHTS = "source_file STRING, line_no BIGINT, year INT, month INT, " + FLIGHT_SCHEMA
LEDGER = (
    "source_file STRING, n_lines BIGINT, n_loaded BIGINT, n_quarantined BIGINT, n_not_cancelled BIGINT, "
    "first_date DATE, last_date DATE"
)


def hold_until_header(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Passes the lines of one file on once its header has arrived; state keeps the lines that wait for it."""
    arrived, numbers, texts = state.get if state.exists else (False, [], [])
    waiting = [pd.DataFrame({"source_file": key[0], "line_no": list(numbers), "line": list(texts)})] if numbers else []
    for lines in batches:
        if not arrived and (lines["line_no"] == 1).any():
            arrived = True
            yield from waiting
            waiting = []
        if arrived:
            yield lines
        else:
            waiting.append(lines)
    held = pd.concat(waiting) if waiting else pd.DataFrame({"line_no": [], "line": []})
    state.update((arrived, held["line_no"].tolist(), held["line"].tolist()))


def with_headers(lines: DataFrame) -> DataFrame:
    """A stream of lines in which no data line comes before the header of its file."""
    held = lines.select("source_file", "line_no", "line").groupBy("source_file")
    return held.applyInPandasWithState(hold_until_header, LINES, "arrived BOOLEAN, numbers ARRAY<BIGINT>, texts ARRAY<STRING>", "append", "NoTimeout")


def file_counts(bound: DataFrame, headers: DataFrame) -> DataFrame:
    """What some bound lines add to the ledger; a file with a header only adds zeros."""
    short = csv_text.is_short(bound)
    date = F.when(~short, csv_text.typed_columns(csv_text.CSV_FIELDS)["flight_date"])
    counted = bound.select(
        "source_file", F.lit(1).alias("line"), short.cast("int").alias("short"),
        (~short & F.coalesce(not_cancelled("Cancelled"), F.lit(False))).cast("int").alias("flown"), date.alias("date"),
    )
    none = headers.select("source_file", *[F.lit(0).alias(c) for c in ("line", "short", "flown")], F.lit(None).cast("date").alias("date"))
    return counted.union(none).groupBy("source_file").agg(
        F.sum("line").alias("n_lines"), F.sum(F.col("line") - F.col("short")).alias("n_loaded"), F.sum("short").alias("n_quarantined"),
        F.sum("flown").alias("n_not_cancelled"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )


def start_load_files(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append typed flights to ``out/flights`` and lines shorter than their header to ``out/quarantine``.

    ``lines`` is a stream of ``(source_file, line_no, line)``, or of ``landed_csv_files``, whose files arrive whole
    and need no waiting.
    """
    spark = lines.sparkSession
    key = ["source_file"]
    if "range_start" not in lines.columns:
        lines = with_headers(lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = csv_text.numbered(batch).persist()
        try:
            new = batch.where("line_no = 1")
            new.write.mode("overwrite").parquet(batch_folder(f"{out}/headers", batch_id))
            headers = read_batches(spark, f"{out}/headers", LINES, "parquet").join(batch.select(*key).distinct(), key, "left_semi")
            bound = csv_text.bind_fields(batch.where("line_no > 1").union(headers.dropDuplicates(key)), key)
            short = csv_text.is_short(bound)
            flights = csv_text.typed_from_bound(bound.where(~short), key)
            flights.write.mode("overwrite").parquet(batch_folder(f"{out}/flights", batch_id))
            bound.where(short).select(*key, "line_no", "line").write.mode("overwrite").parquet(batch_folder(f"{out}/quarantine", batch_id))
            file_counts(bound, new).write.mode("overwrite").parquet(batch_folder(f"{out}/ledger", batch_id))
        finally:
            batch.unpersist()

    return _start(lines, handle, checkpoint, trigger)


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """One row per landed file: what all its lines so far have brought."""
    parts = read_batches(spark, f"{out}/ledger", LEDGER, "parquet")
    counts = [F.sum(c).alias(c) for c in ("n_lines", "n_loaded", "n_quarantined", "n_not_cancelled")]
    return parts.groupBy("source_file").agg(*counts, F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
