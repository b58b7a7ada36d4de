"""CSV text bound by header name, zipped members, and film change requests."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal

from tarmac.operators import items as it
from tarmac.plans.ingest import ingest_archives, load_flight_lines
from tarmac.sources import archives, csv_text

HEADER = '"Year","Month","DayofMonth","DayOfWeek","UniqueCarrier","FlightNum","Origin","OriginCityName","Dest","DestCityName","CRSDepTime","DepDelay","ArrDelay","Cancelled",'
# Made-up file lines: a comma inside quotes, a city with no comma, a short line, a carriage return,
# an empty line, and a second file whose header lists the same fields in another order.
FILE_A = [
    HEADER + "\r",
    '2008,2,28,4,"C1",12,"AAA","North, NT","BBB","South",0805,-3.00,7.00,0.00,\r',
    '2008,2,28,4,"C2",13,"AAA","","BBB","South, ST",1310,nan,,1.00,',
    '2008,2,28,4,"C3",14,"AAA"',
    "",
]
FILE_B = [
    '"Origin","Dest","Year","Month","DayofMonth","DayOfWeek","UniqueCarrier","FlightNum","OriginCityName","DestCityName","CRSDepTime","DepDelay","ArrDelay","Cancelled"',
    '"CCC","DDD",2008,3,1,6,"C4",15,"X, Y","Z",1500,1.00,2.00,0.00',
]


def lines_df(spark):
    rows = [("a.csv", i + 1, line) for i, line in enumerate(FILE_A)] + [("b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_fields_bind_by_header_name(spark):
    raw = {(r.source_file, r.line_no): r for r in csv_text.scan_raw(lines_df(spark), "source_file").collect()}
    assert set(raw) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 2)}
    assert raw[("a.csv", 2)].OriginCityName == "North, NT" and raw[("a.csv", 2)].Cancelled == "0.00"
    assert raw[("a.csv", 3)].OriginCityName is None and raw[("a.csv", 3)].ArrDelay is None
    assert raw[("a.csv", 4)].Origin == "AAA" and raw[("a.csv", 4)].Dest is None
    assert raw[("b.csv", 2)].Origin == "CCC" and raw[("b.csv", 2)].Year == "2008" and raw[("b.csv", 2)].OriginCityName == "X, Y"


def test_short_lines_are_quarantined(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    schema = (
        "source_file STRING, line_no BIGINT, year INT, month INT, flight_date DATE, day_of_week INT, carrier STRING, "
        "flight_num STRING, origin STRING, dest STRING, crs_dep_time INT, dep_delay DOUBLE, arr_delay DOUBLE, cancelled BOOLEAN"
    )
    flights = load_flight_lines(lines_df(spark), ["source_file"], f"{root}/flights", f"{root}/quarantine", schema)
    got = {(r.source_file, r.line_no): r for r in flights.collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2)}
    assert got[("a.csv", 2)].flight_date == dt.date(2008, 2, 28) and got[("a.csv", 2)].crs_dep_time == 805
    assert got[("a.csv", 3)].dep_delay is None and got[("a.csv", 3)].cancelled is True
    assert got[("b.csv", 2)].origin == "CCC" and got[("b.csv", 2)].month == 3
    short = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(r.source_file, r.line_no) for r in short] == [("a.csv", 4)]


def test_zipped_members_from_a_landing_folder(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{landing}/2008")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("ontime_2008_02.CSV", "\n".join(line.rstrip("\r") for line in FILE_A) + "\n")
        zf.writestr("readme.html", "<html>made up</html>")
    with open(f"{landing}/2008/ontime_2008_02_000_00.zip", "wb") as fh:
        fh.write(buf.getvalue())
    with open(f"{landing}/top_level.zip", "wb") as fh:
        fh.write(buf.getvalue())
    found = archives.read_archives(spark, landing)
    members = {r.member: r for r in archives.archive_members(found).collect()}
    assert set(members) == {"ontime_2008_02.CSV", "readme.html"}
    assert members["ontime_2008_02.CSV"].is_csv and members["ontime_2008_02.CSV"].n_lines == len(FILE_A)
    assert members["readme.html"].n_lines is None and not members["readme.html"].is_csv
    flights = ingest_archives(found, tempfile.mkdtemp(prefix="zipped-")).collect()
    assert sorted(r.line_no for r in flights) == [2, 3]
    assert {r.member for r in flights} == {"ontime_2008_02.CSV"}


ITEM_SCHEMA = "item_no BIGINT, year INT, title STRING, info STRUCT<rating: DECIMAL(10,2), plot: STRING, actors: ARRAY<STRING>>"
REQUEST_SCHEMA = (
    "update_id BIGINT, year INT, title STRING, action STRING, rating DECIMAL(10,2), plot STRING, actors ARRAY<STRING>, "
    "rating_delta DECIMAL(10,2), issued_at TIMESTAMP"
)


def t(minute: int) -> dt.datetime:
    return dt.datetime(2017, 1, 1, 0, minute)


def test_change_requests_apply_in_issue_order(spark):
    # Made-up film items and change requests.
    loads = spark.createDataFrame(
        [
            (1, 2001, "A", (Decimal("5.00"), "p", ["x"])),
            (2, 2001, "A", (Decimal("6.00"), "q", ["y"])),
            (3, 2002, "B", None),
            (4, 2003, "C", (Decimal("1.00"), "c", [])),
            (5, 2004, "D", (None, "d", ["z"])),
        ],
        ITEM_SCHEMA,
    )
    requests = spark.createDataFrame(
        [
            (10, 2001, "A", "add", None, None, None, Decimal("0.50"), t(1)),
            (10, 2001, "A", "add", None, None, None, Decimal("0.50"), t(1)),
            (11, 2001, "A", "set", Decimal("2.00"), None, None, None, t(2)),
            (12, 2001, "A", "add", None, None, None, Decimal("-0.25"), t(3)),
            (13, 2002, "B", "set", Decimal("7.00"), "new", None, None, t(1)),
            (14, 2002, "B", "add", None, None, None, Decimal("1.00"), t(2)),
            (15, 2003, "C", "delete", None, None, None, None, t(1)),
            (16, 2003, "C", "set", Decimal("9.00"), None, None, None, t(2)),
            (17, 2004, "D", "add", None, None, None, Decimal("1.00"), t(1)),
            (18, 1999, "Missing", "set", Decimal("1.00"), None, None, None, t(1)),
        ],
        REQUEST_SCHEMA,
    )
    items = it.latest_items(loads)
    after = {(r.year, r.title): r for r in it.apply_requests(items, requests).collect()}
    assert set(after) == {(2001, "A"), (2002, "B"), (2004, "D")}
    assert after[(2001, "A")].rating == Decimal("1.75") and after[(2001, "A")].plot == "q"
    assert after[(2002, "B")].rating == Decimal("8.00") and after[(2002, "B")].plot == "new"
    assert after[(2004, "D")].rating is None and after[(2004, "D")].actors == ["z"]
    inc = {(r.year, r.title): r for r in it.increments(items, requests).collect()}
    assert inc[(2001, "A")].new_rating == Decimal("6.25") and inc[(2001, "A")].n_requests == 2
    assert inc[(2002, "B")].new_rating is None and (1999, "Missing") not in inc
    docs = {(r.year, r.title): r.json for r in it.items_json(items).collect()}
    assert '"rating":6' in docs[(2001, "A")] and "info" not in docs[(2002, "B")] and '"actors":[]' in docs[(2003, "C")]


def test_csv_files_on_disk_by_year(spark):
    root = tempfile.mkdtemp(prefix="csvfiles-")
    os.makedirs(f"{root}/2008")
    os.makedirs(f"{root}/2007")
    with open(f"{root}/2008/ontime_2008_02_000.csv", "w") as fh:
        fh.write("\n".join(line.rstrip("\r") for line in FILE_A))
    with open(f"{root}/2007/ontime_2007_12_000.csv", "w") as fh:
        fh.write("\n".join(FILE_B))
    lines = csv_text.read_csv_files(spark, root, 2008)
    raw = csv_text.scan_raw(lines, "source_file").collect()
    assert {r.line_no for r in raw} == {2, 3, 4} and all(r.source_file.endswith("ontime_2008_02_000.csv") for r in raw)
    assert len(csv_text.scan_raw(csv_text.read_csv_files(spark, root), "source_file").collect()) == 4


def test_nested_set_keeps_other_fields(spark):
    loads = spark.createDataFrame(
        [(1, 2001, "A", (Decimal("5.00"), "p", ["x"])), (2, 2002, "B", None), (3, 2003, "C", (Decimal("1.00"), "c", []))],
        ITEM_SCHEMA,
    )
    requests = spark.createDataFrame(
        [
            (1, 2001, "A", "set", None, "new plot", None, None, t(1)),
            (2, 2002, "B", "set", Decimal("3.00"), None, None, None, t(1)),
        ],
        REQUEST_SCHEMA,
    )
    got = {(r.year, r.title): r.info for r in it.set_nested(it.latest_items(loads), requests).collect()}
    assert got[(2001, "A")].plot == "new plot" and got[(2001, "A")].rating == Decimal("5.00") and got[(2001, "A")].actors == ["x"]
    assert got[(2002, "B")].rating == Decimal("3.00") and got[(2002, "B")].plot is None
    assert got[(2003, "C")].actors == [] and got[(2003, "C")].plot == "c"


def test_json_items_load_with_exact_decimals(spark):
    folder = tempfile.mkdtemp(prefix="items-")
    # Made-up items in one JSON document holding an array.
    with open(f"{folder}/items.json", "w") as fh:
        fh.write('[{"year": 2013, "title": "Made Up", "info": {"rating": 6.35, "plot": "x", "actors": []}},'
                 ' {"year": 2014, "title": "Other", "info": null}]')
    got = {r.title: r for r in it.load_json_items(spark, f"{folder}/items.json").collect()}
    assert got["Made Up"].info.rating == Decimal("6.35") and got["Made Up"].info.actors == []
    assert got["Other"].info is None
