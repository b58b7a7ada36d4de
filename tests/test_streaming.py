"""Streams give the batch answer under any split of the input and across restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F
from tarmac.sources.feed import decode_records
from tarmac.streaming import batches, jobs
from tarmac.streaming.sources import landed_files

REPLAY = {"availableNow": True}
MESSAGE_SCHEMA = "topic STRING, topic_partition INT, topic_offset BIGINT, produced_at TIMESTAMP, msg_key STRING, value STRING"


def land(spark, landing: str, name: str, rows) -> None:
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{landing}/.staging-{name}")
    src = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{landing}/.staging-{name}")
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = [s.getPath() for s in fs.listStatus(src) if s.getPath().getName().startswith("part-")][0]
    fs.rename(part, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{landing}/{name}.parquet"))


def message(offset: int, value: str, topic: str = "ontime-filtered"):
    return (topic, 0, offset, dt.datetime(2017, 1, 9, 6, 0, 0) + dt.timedelta(seconds=offset), None, value)


def test_leaderboard_evicts_and_readmits_members(spark):
    """k = 1 at one origin: a member that falls out is removed though it got no new record, and
    comes back from its full history."""
    root = tempfile.mkdtemp(prefix="board-")
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    schema = spark.createDataFrame([], MESSAGE_SCHEMA).schema
    steps = [
        [message(0, "2008|1|2|3|C01|1|AAA|BBB|0900|0.00|1.00"), message(1, "2008|1|2|3|C02|2|AAA|BBB|0900|4.00|1.00")],
        [message(2, "2008|1|3|4|C01|3|AAA|BBB|0900|20.00|1.00")],
        [message(3, "2008|1|4|5|C01|4|AAA|BBB|0900|-17.00|1.00")],
    ]
    expected = [("C01", 0.0), ("C02", 4.0), ("C01", 1.0)]
    for i, (rows, want) in enumerate(zip(steps, expected)):
        land(spark, landing, f"batch{i}", rows)
        stream = landed_files(spark, landing, schema)
        jobs.run_to_end(jobs.start_leaderboard(stream, "carrier", out, ck, k=1, trigger=REPLAY))
        board = jobs.read_board(spark, out, "carrier").collect()
        assert [(r.carrier, r.mean_delay, r.rank) for r in board] == [(*want, 1)]


def _split_feed(spark, data_dir: str, landing: str, parts: int = 3) -> None:
    messages = spark.read.parquet(f"{data_dir}/feed_messages.parquet")
    bounds = messages.agg(F.min("produced_at"), F.max("produced_at")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) / parts
    for i in range(parts):
        start, end = lo + step * i, (lo + step * (i + 1) if i < parts - 1 else hi + dt.timedelta(seconds=1))
        chunk = messages.where((F.col("produced_at") >= start) & (F.col("produced_at") < end))
        land(spark, landing, f"part{i}", [tuple(r) for r in chunk.collect()])


def test_word_count_stream_equals_interval_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="words-")
    landing = f"{root}/landing"
    _split_feed(spark, data_dir, landing, parts=2)
    schema = spark.read.parquet(f"{landing}/part0.parquet").schema
    jobs.run_to_end(jobs.start_word_count(landed_files(spark, landing, schema), f"{root}/out", f"{root}/ck", trigger=REPLAY))
    got = jobs.read_word_counts(spark, f"{root}/out")
    want = batches.word_counts(spark.read.parquet(f"{data_dir}/feed_messages.parquet"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_clean_feed_restart_repeats_no_file(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/csv_lines.parquet").withColumnRenamed("file_name", "source_file")
    root = tempfile.mkdtemp(prefix="feed-")
    names = [r.source_file for r in lines.select("source_file").distinct().collect()]
    for i, name in enumerate(sorted(names)):
        lines.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{root}/staging/{i}")
    schema = lines.schema
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for i in range(len(names)):
        part = [s.getPath() for s in fs.listStatus(fs_path(f"{root}/staging/{i}")) if s.getPath().getName().startswith("part-")][0]
        fs.mkdirs(fs_path(f"{root}/landing"))
        fs.rename(part, fs_path(f"{root}/landing/file{i}.parquet"))
        stream = landed_files(spark, f"{root}/landing", schema)
        jobs.run_to_end(jobs.start_clean_feed(stream, f"{root}/out", f"{root}/ck", trigger=REPLAY))
    got = jobs.read_batches(spark, f"{root}/out", jobs.FEED_SCHEMA)
    want = jobs.feed_records(lines)
    assert sorted(got.collect()) == sorted(want.collect())


def test_sorted_micro_batches(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="sorted-")
    _split_feed(spark, data_dir, f"{root}/landing", parts=2)
    schema = spark.read.parquet(f"{root}/landing/part0.parquet").schema
    jobs.run_to_end(jobs.start_sorted_batches(landed_files(spark, f"{root}/landing", schema), f"{root}/out", f"{root}/ck", trigger=REPLAY))
    got = jobs.read_batches(spark, f"{root}/out", "batch_id BIGINT, pos BIGINT, value STRING", "parquet").collect()
    by_batch: dict = {}
    for r in got:
        by_batch.setdefault(r.batch_id, []).append((r.pos, r.value))
    assert len(by_batch) == 2
    for rows in by_batch.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        values = [v.encode("utf-8") for _, v in rows]
        assert values == sorted(values)
    messages = spark.read.parquet(f"{data_dir}/feed_messages.parquet").where(F.col("value").isNotNull())
    assert sum(len(v) for v in by_batch.values()) == messages.count()


def test_trips_of_a_busy_hub_are_made_in_pieces():
    # Made-up legs: 300 airports on either side of one hub.
    side = lambda role, ends: pd.DataFrame([(role, "HUB", *end, 1.0, 900, "C1", "7") for end in ends], columns=[*jobs.LEG_PLACE, *jobs.LEG_ORDER])
    codes = [f"A{i:03d}" for i in range(300)]
    batches = [side("first", [(c, "HUB") for c in codes]), side("second", [("HUB", c) for c in codes])]
    state = SimpleNamespace(exists=False, update=lambda legs: None)
    pieces = list(jobs.improved_trips((dt.date(2008, 1, 5), 0), iter(batches), state))
    assert max(map(len, pieces)) <= jobs.TRIPS_AT_ONCE + len(codes)
    assert len(pd.concat(pieces).drop_duplicates(["origin", "dest"])) == sum(map(len, pieces)) == len(codes) ** 2
