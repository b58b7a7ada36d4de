"""Rules of the flight questions on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Row
from pyspark.sql import functions as F

from tarmac.functions.records import encode_record
from tarmac.operators import delays, layovers, ranking, tables
from tarmac.operators.ordering import running_totals
from tarmac.sources.feed import decode_records, quarantined, topic_counts
from tarmac.sources.ontime import FLIGHT_SCHEMA, clean_flights

D = dt.date


def flights_df(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def leg(date, num, origin, dest, crs, arr, cancelled=False, carrier="C1"):
    return (date, 4, carrier, str(num), origin, dest, crs, 0.0, arr, cancelled)


# Itinerary edge cases: noon legs, a cancelled leg, a missing delay, a leap day, a round trip.
ITINERARY_ROWS = [
    leg(D(2008, 2, 28), 1, "AAA", "BBB", 800, -5.0),
    leg(D(2008, 2, 28), 2, "AAA", "BBB", 1159, -5.0),
    leg(D(2008, 2, 28), 3, "AAA", "BBB", 1200, -50.0),
    leg(D(2008, 2, 28), 4, "AAA", "BBB", 700, -60.0, cancelled=True),
    leg(D(2008, 3, 1), 5, "BBB", "CCC", 1201, 3.0),
    leg(D(2008, 3, 1), 6, "BBB", "CCC", 1200, -40.0),
    leg(D(2008, 3, 1), 7, "BBB", "CCC", 1500, None),
    leg(D(2008, 3, 2), 8, "BBB", "CCC", 1500, -30.0),
    leg(D(2008, 3, 1), 9, "BBB", "AAA", 1800, -1.0),
]


def test_ranked_groups_never_exceed_k_and_break_ties_by_member(spark):
    rows = [leg(D(2008, 1, 1), i, "AAA", f"D{i:02d}", 900, 0.0) for i in range(15)]
    rows = [(r[0], r[1], f"C{i:02d}", r[3], r[4], r[5], r[6], 5.0, r[8], r[9]) for i, r in enumerate(rows)]
    board = delays.top_carriers_by_origin(flights_df(spark, rows), 10).orderBy("rank").collect()
    assert [r.carrier for r in board] == [f"C{i:02d}" for i in range(10)]
    assert [r.rank for r in board] == list(range(1, 11))


def test_unknown_cancelled_flag_drops_row(spark):
    raw = spark.createDataFrame(
        [
            ("2008", "1", "2", "3", "C1", "1", "AAA", "BBB", "0900", "5.00", "7.00", "0.00", "2008/ontime_2008_01_000.csv"),
            ("2008", "1", "2", "3", "C1", "2", "AAA", "BBB", "0900", "5.00", "9.00", "N/A", "2008/ontime_2008_01_000.csv"),
            ("2008", "1", "2", "3", "C1", "3", "AAA", "BBB", "0900", "5.00", "11.00", "1.00", "2008/ontime_2008_01_000.csv"),
            ("2008", "1", "2", "3", "C1", "4", "AAA", "BBB", "0900", "5.00", "13.00", "0", "2008/ontime_2008_01_000.csv"),
        ],
        "year string, month string, day_of_month string, day_of_week string, unique_carrier string, flight_num string, "
        "origin string, dest string, crs_dep_time string, dep_delay string, arr_delay string, cancelled string, "
        "source_file string",
    )
    top = delays.top_carriers(clean_flights(raw)).collect()
    assert [(r.carrier, r.n_flights, r.mean_delay) for r in top] == [("C1", 2, 10.0)]
    counts = delays.row_counts(clean_flights(raw)).collect()[0]
    assert (counts.n_all, counts.n_not_cancelled, counts.n_unknown_flag) == (4, 2, 1)


def test_dirty_text_parses_to_null(spark):
    # Made-up raw rows with the kinds of dirt monthly files carry.
    raw = spark.createDataFrame(
        [
            ("2008", "2", "30", "x", " C2 ", "12", " AAA", "", "1200", "nan", "inf", "", "f"),
            ("2008", "2", "29", "5", "FM (1)", "13", "AAA", "BBB", "0805", " 7.00", "12..0", "1.00", "f"),
            ("2007", "12", "31", "1", "C3", "14", "AAA", "BBB", "x", "-", "NA", "0", "f"),
        ],
        "year string, month string, day_of_month string, day_of_week string, unique_carrier string, flight_num string, "
        "origin string, dest string, crs_dep_time string, dep_delay string, arr_delay string, cancelled string, "
        "source_file string",
    )
    rows = clean_flights(raw).collect()
    assert rows[0].flight_date is None and rows[0].day_of_week is None and rows[0].carrier == "C2"
    assert rows[0].origin == "AAA" and rows[0].dest is None and rows[0].dep_delay is None and rows[0].arr_delay is None
    assert rows[0].cancelled is None
    assert rows[1].flight_date == D(2008, 2, 29) and rows[1].crs_dep_time == 805 and rows[1].dep_delay == 7.0
    assert rows[1].arr_delay is None and rows[1].cancelled is True and rows[1].carrier == "FM (1)"
    assert rows[2].flight_date == D(2007, 12, 31) and rows[2].crs_dep_time is None and rows[2].cancelled is False


def test_encoded_records_decode_to_the_same_flights(spark):
    rows = ITINERARY_ROWS + [(None, None, None, "7", "AAA", "BBB", None, None, None, None), (D(2008, 1, 5), 6, "ZZ (1)", "8", "A", "B", 12345, -0.5, 3.25, True)]
    flights = flights_df(spark, rows)
    messages = flights.select(
        F.lit("t").alias("topic"), F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("topic_offset"),
        encode_record(with_cancelled=True).alias("value"),
    )
    decoded = decode_records(messages).drop("topic", "topic_partition", "topic_offset")
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(map(tuple, flights.collect()), key=repr)
    assert all(v.value.count("|") == 11 for v in messages.collect())


def test_feed_decoding_and_quarantine(spark):
    # Made-up messages: a trailing line feed, quoted carrier, an 11-field record, junk, a month 13.
    values = [
        "2008|2|28|4|C01|12|AAA|BBB|0805|-3.00|7.00\n",
        '2008|2|28|4|"ZZ (1)"|13|AAA|BBB|1310|4.00||0.00',
        "2008|2|28|4|C02|14|AAA|CCC|0930|||1.00",
        "\n",
        "",
        None,
        "2008|13|1|4|C02|14|AAA|CCC|0930|1||N/A",
        "|" * 11,
        "1|2|3",
    ]
    messages = spark.createDataFrame(
        [("t", 0, i, v) for i, v in enumerate(values)], "topic string, topic_partition int, topic_offset bigint, value string"
    )
    decoded = {r.topic_offset: r for r in decode_records(messages).collect()}
    assert set(decoded) == {0, 1, 2, 6, 7}
    assert decoded[0].cancelled is False and decoded[0].arr_delay == 7.0 and decoded[0].crs_dep_time == 805
    assert decoded[1].carrier == "ZZ (1)" and decoded[1].arr_delay is None and decoded[1].cancelled is False
    assert decoded[2].cancelled is True
    assert decoded[6].flight_date is None and decoded[6].cancelled is None
    assert decoded[7].flight_date is None and decoded[7].carrier is None and decoded[7].cancelled is None
    assert {r.topic_offset for r in quarantined(messages).collect()} == {3, 4, 5, 8}
    counts = topic_counts(messages).collect()[0]
    assert (counts.n_messages, counts.n_records, counts.n_not_cancelled) == (9, 5, 2)


def test_running_totals_match_a_single_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("g"), (F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    got = running_totals(df, [F.col("v").asc(), F.col("id").asc()], sums=["v"], group_by=["g"], position="pos")
    from pyspark.sql import Window

    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.select("g", "v", "id", F.row_number().over(w).alias("pos"), F.sum("v").over(w).alias("cum_v"))
    assert sorted(got.select("g", "v", "id", "pos", "cum_v").collect()) == sorted(want.collect())


def test_table_maintenance(spark):
    old = spark.createDataFrame([("A", "x", 1.0, 1), ("A", "y", 2.0, 2), ("B", "z", 1.0, 1)], "origin string, carrier string, mean_delay double, rank bigint")
    new = spark.createDataFrame([("A", "y", 0.5, 1), ("A", "w", 1.5, 2)], "origin string, carrier string, mean_delay double, rank bigint")
    assert tables.stale_members(old, new, ["origin"], ["carrier"]).collect() == [Row(origin="A", carrier="x")]
    refreshed = tables.refresh_groups(old, new, ["origin"])
    assert sorted(refreshed.collect()) == sorted(new.collect() + [Row(origin="B", carrier="z", mean_delay=1.0, rank=1)])
    assert sorted(tables.refresh_groups(refreshed, new, ["origin"]).collect()) == sorted(refreshed.collect())
    upserted = tables.upsert(old, new, ["origin", "carrier"])
    assert sorted(tables.upsert(upserted, new, ["origin", "carrier"]).collect()) == sorted(upserted.collect())


def test_nested_ranked_lists_round_trip(spark):
    rows = [leg(D(2008, 1, 1), i, f"O{i % 3}", "BBB", 900, 0.0, carrier=f"C{i}") for i in range(12)]
    rows = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], float(i), r[8], r[9]) for i, r in enumerate(rows)]
    board = delays.top_carriers_by_origin(flights_df(spark, rows), 10)
    nested = ranking.nest_ranked(board, ["origin"], ["carrier", "mean_delay"])
    flat = ranking.unnest_ranked(nested, ["origin"]).select("origin", "carrier", "mean_delay", "rank")
    assert sorted(flat.collect()) == sorted(board.collect())


def test_missed_connections_equal_all_pairs_without_making_them(spark):
    # Made-up flights through one hub, some around midnight and some with fractions of minutes.
    rows = [(D(2008, 1, 1 + i % 3), "AAA" if i % 2 else "HUB", "HUB" if i % 2 else "AAA", (i * 37 % 24) * 100 + i % 60, (i * 37 + 1) % 24 * 100 + i % 50,
             float(i % 90) + 0.1 * (i % 7), float(i * 7 % 200) - 10, False) for i in range(400)]
    some = spark.createDataFrame(rows, "flight_date date, origin string, dest string, crs_dep_time int, crs_arr_time int, dep_delay double, arr_delay double, cancelled boolean")
    found = layovers.missed_connections(some)
    minute = lambda day, hhmm: day.toordinal() * 1440 + hhmm // 100 * 60 + hhmm % 100
    lands = [(r[2], minute(r[0], r[4]) + 1440 * (r[4] < r[3]), r[6]) for r in rows]
    leaves = [(r[1], minute(r[0], r[3]), r[5]) for r in rows]
    pairs = [(a[0], (d[1] - a[1]) // 30 * 30, d[1] + d[2] < a[1] + a[2]) for a in lands for d in leaves if a[0] == d[0] and 30 <= d[1] - a[1] < 180]
    counts = Counter(p[:2] for p in pairs)
    missed = Counter(p[:2] for p in pairs if p[2])
    assert {(r.via, r.layover): (r.n_connections, r.n_missed) for r in found.collect()} == {k: (n, missed[k]) for k, n in counts.items()}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
