"""Jobs replace what an earlier run saved, and lookups read it without building it again."""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from decimal import Decimal

import pytest
from tarmac.plans import ingest
from tarmac.session import latest_location
from tarmac.sinks.files import lookup_keyed, merge_keyed, read_keyed, write_keyed
from tarmac.sources.ontime import FLIGHT_SCHEMA


@pytest.fixture
def own_output(spark, tmp_path):
    spark.conf.set("tarmac.output.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("tarmac.output.dir")


def test_a_second_ingest_into_the_same_place_repeats_no_flight(spark, data_root, tmp_path):
    archives = spark.read.parquet(f"{data_root}/sf0.001/archives.parquet")
    first = sorted(map(repr, ingest.ingest_archives(archives, str(tmp_path)).collect()))
    assert sorted(map(repr, ingest.ingest_archives(archives, str(tmp_path)).collect())) == first != []


@pytest.fixture
def priced(spark):
    """Made-up items with exact decimals and a null."""
    rows = [(f"k{i}", Decimal(i) / 100 if i else None) for i in range(103)]
    return spark.createDataFrame(rows, "name string, price decimal(12,2)")


def test_keyed_tables_without_rows(spark, tmp_path):
    none, one = spark.createDataFrame([], "k string, v int"), spark.createDataFrame([("a", 1)], "k string, v int")
    path = str(tmp_path / "t")
    assert write_keyed(none, path, ["k"]).isEmpty()
    assert lookup_keyed(none, path, one, ["k"], ["k"]).isEmpty()
    merge_keyed(one, path, ["k"], ["k"])
    assert read_keyed(none, path).collect() == one.collect()


def test_ingest_of_some_files_keeps_other_months_and_is_found(spark, data_root, own_output, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/csv_lines.parquet")
    march = str(tmp_path / "march")
    lines.where("file_name like '%_2008_03_%'").write.parquet(f"{march}/csv_lines.parquet")
    every = ingest.ingest_ontime_files(spark, f"{data_root}/sf0.001", str(tmp_path / "table"))
    before = every.where("month <> 3").collect()
    again = ingest.ingest_ontime_files(spark, march, str(tmp_path / "table"))
    replaced = {(r.year, r.month) for r in ingest.ingest_ontime_files(spark, march).select("year", "month").distinct().collect()}
    kept = sorted(repr(r) for r in before if (r.year, r.month) not in replaced)
    assert sorted(repr(r) for r in again.collect() if (r.year, r.month) not in replaced) == kept != []
    found = spark.read.parquet(latest_location(spark, "ingest_ontime_files", "flights"))
    assert found.count() == ingest.ingest_ontime_files(spark, march).count() > 0


def days_flights(spark, firsts: list[tuple[str, str]], seconds: list[tuple[str, str]]):
    """Made-up flights that pair: first legs on one day, second legs two days later."""
    leg = lambda day, hour, route: (dt.date(2008, 1, day), 1, "C1", "7", *route, hour, 0.0, 1.0, False)
    return spark.createDataFrame([*[leg(5, 800, r) for r in firsts], *[leg(7, 1500, r) for r in seconds]], FLIGHT_SCHEMA)


@pytest.fixture
def no_automatic_broadcast(spark):
    """Small test tables are joined as large ones would be."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)
