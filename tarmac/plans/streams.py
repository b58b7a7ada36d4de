"""Streaming jobs replayed over saved tables.

Each job reads a saved table as a file stream, runs the same streaming query a live deployment runs
(``tarmac.streaming.jobs``) with an ``availableNow`` trigger so it drains the input and stops, and returns
the table the stream maintained. A live deployment starts the same jobs on landed files or topics with
the 3-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.itineraries import ITINERARY_COLUMNS
from tarmac.session import fresh_location
from tarmac.sinks.topics import FolderTopic
from tarmac.sources import requests as req
from tarmac.sources.feed import MESSAGE_KEYS
from tarmac.sources.ontime import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from tarmac.streaming import batches, jobs, landing
from tarmac.streaming.sources import table_stream

REPLAY = {"availableNow": True}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "csv_lines").withColumnRenamed("file_name", "source_file")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "feed_messages")


def _clean_feed(spark: SparkSession, data_dir: str, name: str, with_cancelled: bool, year: int | None) -> DataFrame:
    out = fresh_location(spark, name)
    query = jobs.start_clean_feed(
        _lines(spark, data_dir), f"{out}/feed", f"{out}/checkpoint", with_cancelled, year, trigger=REPLAY
    )
    jobs.run_to_end(query)
    return jobs.read_batches(spark, f"{out}/feed", jobs.FEED_SCHEMA)


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven-field records of the not-cancelled flights of every landed CSV file."""
    return _clean_feed(spark, data_dir, "stream_clean_feed", False, None)


def stream_clean_feed_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-field records of every flight of every landed CSV file."""
    return _clean_feed(spark, data_dir, "stream_clean_feed_all", True, None)


def stream_clean_feed_2008(spark: SparkSession, data_dir: str) -> DataFrame:
    """The not-cancelled feed of files of the year 2008 only."""
    return _clean_feed(spark, data_dir, "stream_clean_feed_2008", False, 2008)


def stream_load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed CSV file loaded once into a stored flight table; returns the ledger of what each file brought."""
    out = fresh_location(spark, "stream_load_landed_files")
    jobs.run_to_end(landing.start_load_files(_lines(spark, data_dir), out, f"{out}/checkpoint", trigger=REPLAY))
    return landing.read_ledger(spark, out).withColumnRenamed("source_file", "file_name")


def publish_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The not-cancelled record feed published as messages on a topic."""
    out = fresh_location(spark, "publish_feed_to_topic")
    topic = FolderTopic(f"{out}/topic")
    jobs.run_to_end(jobs.start_publish(_lines(spark, data_dir), topic, f"{out}/checkpoint", trigger=REPLAY))
    return topic.read(spark)


def ingest_feed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topics decoded into a flight table, undecodable messages quarantined."""
    out = fresh_location(spark, "ingest_feed_topics")
    jobs.run_to_end(jobs.start_ingest_messages(_messages(spark, data_dir), out, f"{out}/checkpoint", trigger=REPLAY))
    schema = "topic STRING, topic_partition INT, topic_offset BIGINT, " + FLIGHT_SCHEMA
    return jobs.read_batches(spark, f"{out}/flights", schema, "parquet").select(*MESSAGE_KEYS, *FLIGHT_COLUMNS)


def stream_busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running top ten airports from the all-flights topic, after all messages."""
    out = fresh_location(spark, "stream_busiest_airports")
    jobs.run_to_end(jobs.start_top_airports(_messages(spark, data_dir), f"{out}/top", f"{out}/checkpoint", trigger=REPLAY))
    return spark.read.schema("airport STRING, n_flights BIGINT, rank BIGINT").parquet(f"{out}/top")


def stream_punctual_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running top ten carriers by mean arrival delay from the not-cancelled topic."""
    out = fresh_location(spark, "stream_punctual_carriers")
    jobs.run_to_end(jobs.start_top_carriers(_messages(spark, data_dir), f"{out}/top", f"{out}/checkpoint", trigger=REPLAY))
    schema = "carrier STRING, total_delay DOUBLE, n_flights BIGINT, mean_delay DOUBLE, rank BIGINT"
    return spark.read.schema(schema).parquet(f"{out}/top")


def _leaderboard(spark: SparkSession, data_dir: str, member: str, name: str) -> DataFrame:
    out = fresh_location(spark, name)
    query = jobs.start_leaderboard(_messages(spark, data_dir), member, f"{out}/board", f"{out}/checkpoint", trigger=REPLAY)
    jobs.run_to_end(query)
    return jobs.read_board(spark, f"{out}/board", member)


def stream_origin_carrier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-origin top ten carriers by mean departure delay, kept current from the stream."""
    return _leaderboard(spark, data_dir, "carrier", "stream_origin_carrier_leaderboard")


def stream_origin_dest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-origin top ten destinations by mean departure delay, kept current from the stream."""
    return _leaderboard(spark, data_dir, "dest", "stream_origin_dest_leaderboard")


def stream_watched_origin_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored top ten carriers and destinations of the watched origins, kept current by one stream."""
    out = fresh_location(spark, "stream_watched_origin_leaderboards")
    watchlist = req.requested_origins(spark.read.parquet(f"{data_dir}/watch_requests.parquet"))
    query = jobs.start_leaderboard(
        _messages(spark, data_dir), ["carrier", "dest"], f"{out}/boards", f"{out}/checkpoint", trigger=REPLAY, watchlist=watchlist
    )
    jobs.run_to_end(query)
    return jobs.read_boards(spark, f"{out}/boards")


def _route_means(spark: SparkSession, data_dir: str, name: str, watchlist: DataFrame | None) -> DataFrame:
    out = fresh_location(spark, name)
    query = jobs.start_route_means(_messages(spark, data_dir), f"{out}/means", f"{out}/checkpoint", watchlist, trigger=REPLAY)
    jobs.run_to_end(query)
    return jobs.read_route_means(spark, f"{out}/means")


def stream_route_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored mean arrival delay per route, upserted as records stream in."""
    return _route_means(spark, data_dir, "stream_route_mean_delay", None)


def stream_watched_route_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean arrival delay of the watched routes only."""
    watchlist = req.requested_routes(spark.read.parquet(f"{data_dir}/watch_requests.parquet"))
    return _route_means(spark, data_dir, "stream_watched_route_means", watchlist)


def stream_best_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best trip per (start date, X, Y, Z) kept current from the stream; equals the batch answer."""
    out = fresh_location(spark, "stream_best_itineraries")
    jobs.run_to_end(jobs.start_best_itineraries(_messages(spark, data_dir), f"{out}/trips", f"{out}/checkpoint", trigger=REPLAY))
    return jobs.read_itineraries(spark, f"{out}/trips").select(*ITINERARY_COLUMNS)


def stream_watched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best trip for each trip on the watchlist, kept current from the stream."""
    out = fresh_location(spark, "stream_watched_trips")
    watchlist = req.requested_trips(spark.read.parquet(f"{data_dir}/watch_requests.parquet"))
    query = jobs.start_best_itineraries(_messages(spark, data_dir), f"{out}/trips", f"{out}/checkpoint", trigger=REPLAY, watchlist=watchlist)
    jobs.run_to_end(query)
    return jobs.read_itineraries(spark, f"{out}/trips").select(*ITINERARY_COLUMNS)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per two-second interval of the message stamps."""
    out = fresh_location(spark, "stream_word_count")
    jobs.run_to_end(jobs.start_word_count(_messages(spark, data_dir), f"{out}/counts", f"{out}/checkpoint", trigger=REPLAY))
    return jobs.read_word_counts(spark, f"{out}/counts")


def stream_sorted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each three-second interval's messages in byte order of their value."""
    return batches.sorted_batches(spark.read.parquet(f"{data_dir}/feed_messages.parquet"))


def stream_microbatch_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections whose legs were produced in the same three-second interval."""
    return batches.microbatch_connections(spark.read.parquet(f"{data_dir}/feed_messages.parquet"))
