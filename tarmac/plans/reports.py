"""Reports for travellers and planners over the raw on-time table, and jobs that combine several sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import cancelled_flag, integer
from tarmac.operators import layovers, plausibility, prediction, reliability, traffic
from tarmac.operators.answers import answer_requests, saved_answers
from tarmac.operators.consolidation import consolidate_reports
from tarmac.plans import flights
from tarmac.session import fresh_location
from tarmac.sources import archives as arc
from tarmac.sources import csv_text, feed
from tarmac.sources.ontime import clean_flights, read_ontime, typed_flights

CUT_DATE = "2008-04-01"


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_flights(read_ontime(spark, f"{data_dir}/ontime.parquet"))


def route_reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed route: cancellations, diversions, share on time, and typical and bad delays."""
    raw = read_ontime(spark, f"{data_dir}/ontime.parquet").withColumn("diverted", cancelled_flag("diverted"))
    return reliability.route_reliability(typed_flights(raw, keep=("diverted",)))


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per directed route and flight month, and its change from the month before."""
    return reliability.route_delay_trend(_flights(spark, data_dir))


def carrier_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight month, carriers ranked by the share of cancelled flights."""
    return reliability.cancellation_rates(_flights(spark, data_dir))


def carrier_delay_vs_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by their arrival delay against rivals on the same routes."""
    return reliability.delay_vs_rivals(_flights(spark, data_dir))


def missed_connection_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often delays break a change of planes, by airport and planned layover."""
    raw = read_ontime(spark, f"{data_dir}/ontime.parquet").withColumn("crs_arr_time", integer("crs_arr_time"))
    return layovers.missed_connections(typed_flights(raw, keep=("crs_arr_time",)))


def airport_power_law_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether airport traffic could come from the power law fitted to it."""
    return plausibility.power_law_plausibility(traffic.airport_traffic(_flights(spark, data_dir)), "n_flights")


def predict_arrival_delay(spark: SparkSession, data_dir: str, cut_date: str = CUT_DATE) -> DataFrame:
    """Fits and saves a delay model on the flights before ``cut_date`` and scores the later ones with it."""
    dated = _flights(spark, data_dir)
    past = F.col("flight_date") < F.lit(cut_date).cast("date")
    path = fresh_location(spark, "arrival_delay_model")
    prediction.save_delay_model(prediction.fit_delay_model(dated.where(past)), path)
    later = prediction.measured(dated.where(~past)).select(
        "flight_date", "carrier", "flight_num", "origin", "dest", "crs_dep_time", "dep_delay", "arr_delay"
    )
    return prediction.predicted_delays(later, prediction.load_delay_model(spark, path))


def consolidate_flight_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table of distinct flight records from CSV files, archives and both message topics, saved."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    sources = {
        "n_files": csv_text.flight_rows(read("csv_lines"), ["file_name"]),
        "n_archives": csv_text.flight_rows(arc.archive_lines(read("archives")), ["source_file", "member"]),
        "n_messages": feed.decode_records(read("feed_messages")),
    }
    path = fresh_location(spark, "consolidate_flight_sources")
    merged = consolidate_reports(sources)
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def save_answer_tables(spark: SparkSession, data_dir: str) -> None:
    """Saves the four tables that requests are answered from. Later jobs find them by name; a rerun replaces them."""
    for save in (flights.origin_carrier_leaderboard, flights.origin_dest_leaderboard, flights.route_mean_arrival_delay, flights.best_itineraries_2008):
        save(spark, data_dir)


def answer_watch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the answer tables, then answers every logged request from what is saved."""
    save_answer_tables(spark, data_dir)
    return answer_requests(spark.read.parquet(f"{data_dir}/watch_requests.parquet"), saved_answers(spark))
