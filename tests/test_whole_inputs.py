"""No input row is lost: tables in part files, late messages, odd file names, long fields, unfinished writes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.functions.parse import finite_double
from tarmac.operators.ordering import running_totals
from tarmac.plans import streams
from tarmac.plans.ingest import INGEST_SCHEMA, load_flight_lines
from tarmac.sources import csv_text
from tarmac.sources.ontime import in_year_files
from tarmac.streaming import batches, jobs, store
from tarmac.streaming.sources import landed_csv_files, landed_files

REPLAY = {"availableNow": True}
HEADER = ",".join(f'"{n}"' for n in csv_text.RAW_FIELDS)


def _folder_copy(spark, data_dir: str, *names: str) -> str:
    root = tempfile.mkdtemp(prefix="folders-")
    for name in names:
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [streams.stream_route_mean_delay, streams.stream_clean_feed, streams.stream_word_count])
def test_streams_read_folders_of_part_files_like_single_files(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    folders = _folder_copy(spark, data_dir, "feed_messages", "csv_lines")
    want = sorted(map(str, job(spark, data_dir).collect()))
    assert want and sorted(map(str, job(spark, folders).collect())) == want


def test_word_count_keeps_messages_that_arrive_by_topic_partition(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/feed_messages.parquet")
    root = tempfile.mkdtemp(prefix="late-")
    for part in range(6):
        feed.where(F.col("topic_partition") == 5 - part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    source = landed_files(spark, f"{root}/landing", feed.schema)
    jobs.run_to_end(jobs.start_word_count(source, f"{root}/out", f"{root}/ck", trigger=REPLAY))
    assert sorted(jobs.read_word_counts(spark, f"{root}/out").collect()) == sorted(batches.word_counts(feed).collect())


def test_microbatch_connections_stream_decodes_its_messages(spark):
    record = "2008|2|{day}|1|AA|7|{a}|{b}|{time}|0.0|1.0"
    rows = [("ontime-filtered", 0, 1, record.format(day=3, a="X", b="Y", time="0900")),
            ("ontime-filtered", 0, 2, record.format(day=5, a="Y", b="Z", time="1500"))]
    root = tempfile.mkdtemp(prefix="legs-")
    messages = spark.createDataFrame(rows, "topic string, topic_partition int, topic_offset long, value string")
    for _ in range(2):
        messages.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    source = landed_files(spark, f"{root}/landing", messages.schema)
    jobs.run_to_end(jobs.start_microbatch_connections(source, f"{root}/out", f"{root}/ck", trigger=REPLAY))
    found = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/out").collect()
    assert [(r.origin, r.via, r.dest, r.total_delay) for r in found] == [("X", "Y", "Z", 2.0)] * 2


def test_landed_csv_files_stream_as_numbered_lines(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    for year in (2007, 2008):
        os.makedirs(f"{root}/in/{year}")
        with open(f"{root}/in/{year}/ontime_{year}_01_000.csv", "w") as file:
            file.write(f"{HEADER}\n{year},1\n")
    query = landed_csv_files(spark, f"{root}/in").writeStream.option("checkpointLocation", f"{root}/ck").trigger(availableNow=True)
    jobs.run_to_end(query.format("parquet").start(f"{root}/out"))
    lines = csv_text.numbered(spark.read.parquet(f"{root}/out"))
    assert {(r.source_file, r.line_no) for r in lines.collect()} == {
        (f"{y}/ontime_{y}_01_000.csv", n) for y in (2007, 2008) for n in (1, 2)}


def test_year_files_are_found_under_any_path(spark):
    names = ["2008/ontime_2008_01_000.csv", "ontime_2008_01_000.csv", "s3://b/in/2008/ontime_2008_02_001.csv", "2007/ontime_2007_12_000.csv", "2008/ontime_2007_12_000.csv"]
    files = spark.createDataFrame([(n,) for n in names], "source_file string")
    assert in_year_files(files, 2008).count() == 3


def test_every_finite_number_parses(spark):
    texts = {"1e100": 1e100, "9" * 250: float("9" * 250), "1e-400": 0.0, "1e999": None, "-1e999": None, "nan": None, " 7.00": 7.0}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", finite_double("t").alias("x")).collect()
    assert {r.t: r.x for r in rows} == texts


def test_long_fields_and_open_quotes_split(spark):
    lines = spark.createDataFrame([(f'a,"{"x" * 100_000}",b',), ('a,"open,b',)], "line string")
    assert [len(r[0]) for r in lines.select(csv_text.csv_split("line")).collect()] == [3, 3]


def test_short_lines_are_quarantined_as_received_and_headless_lines_raise(spark):
    lines = spark.createDataFrame([("f", 1, HEADER), ("f", 2, "2008,1")], "source_file string, line_no long, line string")
    root = tempfile.mkdtemp(prefix="short-")
    load_flight_lines(lines, ["source_file"], f"{root}/flights", f"{root}/short", INGEST_SCHEMA)
    assert [r.line for r in spark.read.parquet(f"{root}/short").collect()] == ["2008,1"]
    with pytest.raises(Exception, match="no header line for file f"):
        csv_text.scan_raw(lines.where("line_no > 1"), "source_file").collect()


def test_positions_are_exact_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(50_000).select(F.xxhash64("id").alias("x"), F.lit(1).cast("long").alias("c"))
        found = running_totals(rows, [F.col("x")], sums=["c"]).agg(F.count_distinct("pos"), F.max("pos"), F.max("cum_c")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (50_000, 50_000, 50_000)


def test_only_changed_partitions_are_replaced_and_lost_ones_return(spark):
    root = tempfile.mkdtemp(prefix="groups-")
    schema = "k string, m string, v double"
    files = lambda k: sorted(os.listdir(f"{root}/t/k={k}"))
    store.replace_changed(spark.createDataFrame([("a", "x", 1.0), ("b", "x", 2.0), ("007", "x", 3.0)], schema), f"{root}/t", "k")
    before = files("a")
    os.rename(f"{root}/t/k=007", f"{root}/lost")
    rows = [("a", "x", 1.0), ("b", "y", 2.0), ("b", "x", 5.0), ("007", "x", 3.0)]
    store.replace_changed(spark.createDataFrame(rows, schema), f"{root}/t", "k")
    assert files("a") == before
    assert sorted(map(tuple, store.read_table(spark, f"{root}/t", schema).collect())) == sorted(rows)


def test_large_files_are_read_in_ranges_with_exact_line_numbers(spark):
    root = tempfile.mkdtemp(prefix="ranges-")
    os.makedirs(f"{root}/2008")
    texts = {f"2008/ontime_2008_0{n}_000.csv": [HEADER, *(f"2008,{i},{'é' * (i % 50)}" for i in range(size))] for n, size in ((1, 4000), (2, 1), (3, 900))}
    for name, lines in texts.items():
        with open(f"{root}/{name}", "w") as file:
            file.write("\r\n".join(lines) + "\r\n")
    whole = csv_text.read_csv_files(spark, root).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        found = csv_text.read_csv_files(spark, root)
        assert spark.read.option("recursiveFileLookup", "true").text(root).rdd.getNumPartitions() > 10
        assert sorted(found.collect()) == sorted(whole) == sorted((name, i, f"{line}\r") for name, lines in texts.items() for i, line in enumerate(lines, 1))
        assert csv_text.scan_raw(found, "source_file").count() == 4901
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
