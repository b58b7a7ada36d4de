"""Film item jobs: the nested-item examples of the key-value store, as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import items as it
from tarmac.session import fresh_location
from tarmac.sinks.files import write_keyed


def _loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/films.parquet")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/film_updates.parquet")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.latest_items(_loads(spark, data_dir))


def load_film_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items keyed by (year, title), the latest load winning, saved keyed by year."""
    items = _items(spark, data_dir).select("year", "title", "item_no", "info")
    return write_keyed(items, fresh_location(spark, "load_film_items"), ["year"], ["title"])


def scan_films_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the 1950s: year, title and rating."""
    return it.scan_years(_items(spark, data_dir), 1950, 1959)


def export_films_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item as one JSON document, written one document per line."""
    docs = it.items_json(_items(spark, data_dir))
    path = fresh_location(spark, "export_films_json")
    docs.select("json").write.mode("overwrite").text(path)
    return docs


def lookup_film_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items named by any update request; missing keys give no row."""
    items = _items(spark, data_dir)
    found = items.join(it.distinct_keys(_requests(spark, data_dir)), it.KEY, "left_semi")
    return found.select("year", "title", "item_no", "info")


def set_film_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items after all set requests."""
    return it.set_fields(_items(spark, data_dir), _requests(spark, data_dir))


def increment_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings after adding each item's requested deltas."""
    return it.increments(_items(spark, data_dir), _requests(spark, data_dir))


def delete_film_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items left after the delete requests."""
    return it.delete_items(_items(spark, data_dir), _requests(spark, data_dir)).select("year", "title", "item_no")


def apply_film_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items after every request in issue order, saved as a new item table."""
    updated = it.apply_requests(_items(spark, data_dir), _requests(spark, data_dir))
    return write_keyed(updated, fresh_location(spark, "apply_film_updates"), ["year"], ["title"])
