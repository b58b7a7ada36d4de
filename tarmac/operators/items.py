"""Nested items keyed by (year, title): load, scan, render as JSON, and apply change requests.

Items carry a nested ``info`` struct. Keys compare exactly (case, spaces and accents matter). Change
requests are rows ``(update_id, year, title, action, rating, plot, actors, rating_delta, issued_at)``;
a retried request repeats its ``update_id`` and counts once. Requests are applied in order of
``(issued_at, update_id)``, which is expressed with ``max_by`` over that pair, so each key's requests are
combined by partial aggregation instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["year", "title"]

INFO_TYPE = (
    "STRUCT<directors: ARRAY<STRING>, release_date: TIMESTAMP, rating: DECIMAL(10,2), genres: ARRAY<STRING>, "
    "image_url: STRING, plot: STRING, rank: INT, running_time_secs: INT, actors: ARRAY<STRING>>"
)
ITEM_SCHEMA = f"year INT, title STRING, info {INFO_TYPE}"

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def load_json_items(spark: SparkSession, path: str) -> DataFrame:
    """Items from a JSON document holding an array of items; decimals are parsed exactly."""
    return spark.read.schema(ITEM_SCHEMA).option("multiLine", True).json(path)


def latest_items(loads: DataFrame, order: str = "item_no") -> DataFrame:
    """One item per exact key: the load with the largest ``order``, whole."""
    rest = [c for c in loads.columns if c not in KEY]
    latest = F.max_by(F.struct(*rest), F.col(order)).alias("_item")
    return loads.groupBy(*KEY).agg(latest).select(*KEY, "_item.*")


def scan_years(items: DataFrame, first: int, last: int) -> DataFrame:
    """Items with ``first <= year <= last``: year, title and info.rating."""
    return items.where(F.col("year").between(first, last)).select(*KEY, F.col("info.rating").alias("rating"))


def _plain_decimal(c: Column) -> Column:
    """A decimal's text without trailing fractional zeros: 7.00 -> 7, 6.50 -> 6.5, -0.25 -> -0.25."""
    return F.regexp_replace(c.cast("string"), r"\.?0+$", "")


def items_json(items: DataFrame) -> DataFrame:
    """(year, title, json): each item as one JSON object; null fields are left out, empty lists kept,
    the rating written as a number with its exact value, timestamps as YYYY-MM-DDThh:mm:ssZ."""
    info = F.col("info")
    rating_text = F.when(info["rating"].isNotNull(), _plain_decimal(info["rating"]))
    # The rating travels as text through to_json and is turned back into a bare number afterwards, so
    # that 7.00 is written as 7 and no digit is lost to a floating-point type.
    staged = F.when(info.isNotNull(), info.withField("rating", rating_text))
    doc = F.to_json(
        F.struct("year", "title", staged.alias("info")),
        {"timestampFormat": JSON_TIMESTAMP, "timeZone": "UTC", "ignoreNullFields": "true"},
    )
    doc = F.regexp_replace(doc, r'"rating":"(-?[0-9]+(\.[0-9]+)?)"', "\"rating\":$1")
    return items.select(*KEY, doc.alias("json"))


def distinct_keys(requests: DataFrame) -> DataFrame:
    return requests.select(*KEY).distinct()


def requests_once(requests: DataFrame) -> DataFrame:
    """Requests with retries removed: one row per ``update_id``."""
    return requests.dropDuplicates(["update_id"])


def _order() -> Column:
    return F.struct("issued_at", "update_id")


def _last_set(field: str) -> Column:
    """The value of the last ``set`` request that gives ``field`` a non-null value."""
    sets = (F.col("action") == "set") & F.col(field).isNotNull()
    return F.max_by(F.col(field), F.when(sets, _order()))


def set_fields(items: DataFrame, requests: DataFrame) -> DataFrame:
    """(year, title, rating, plot, actors) after all ``set`` requests, last one winning per field."""
    sets = requests_once(requests).where(F.col("action") == "set")
    last = sets.groupBy(*KEY).agg(
        _last_set("rating").alias("_rating"), _last_set("plot").alias("_plot"), _last_set("actors").alias("_actors")
    )
    joined = items.join(last, KEY, "left")
    return joined.select(
        *KEY,
        F.coalesce("_rating", "info.rating").alias("rating"),
        F.coalesce("_plot", "info.plot").alias("plot"),
        F.coalesce("_actors", "info.actors").alias("actors"),
    )


def increments(items: DataFrame, requests: DataFrame) -> DataFrame:
    """(year, title, old_rating, new_rating, n_requests) for items with ``add`` requests: the rating plus
    the sum of the deltas, exactly; null when the rating is null."""
    adds = requests_once(requests).where((F.col("action") == "add") & F.col("rating_delta").isNotNull())
    sums = adds.groupBy(*KEY).agg(F.sum("rating_delta").alias("_delta"), F.count(F.lit(1)).alias("n_requests"))
    joined = items.join(sums, KEY, "inner")
    return joined.select(
        *KEY,
        F.col("info.rating").alias("old_rating"),
        (F.col("info.rating") + F.col("_delta")).cast("decimal(12,2)").alias("new_rating"),
        "n_requests",
    )


def delete_items(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Items without those named by a ``delete`` request."""
    doomed = distinct_keys(requests.where(F.col("action") == "delete"))
    return items.join(doomed, KEY, "left_anti")


def apply_requests(items: DataFrame, requests: DataFrame) -> DataFrame:
    """(year, title, rating, plot, actors) after every request in issue order.

    Nothing is ever created and a deleted item stays deleted, so an item with any delete request is
    gone. For the others, the rating is the last non-null ``set`` rating (or the loaded one) plus the
    deltas of the ``add`` requests issued after that set, and stays null when that base is null.
    """
    reqs = requests_once(requests).join(distinct_keys(items), KEY, "left_semi")
    rating_sets = (F.col("action") == "set") & F.col("rating").isNotNull()
    last = reqs.groupBy(*KEY).agg(
        F.max(F.when(F.col("action") == "delete", F.lit(True))).alias("_deleted"),
        F.max(F.when(rating_sets, _order())).alias("_set_at"),
        _last_set("rating").alias("_rating"),
        _last_set("plot").alias("_plot"),
        _last_set("actors").alias("_actors"),
    )
    adds = reqs.where((F.col("action") == "add") & F.col("rating_delta").isNotNull())
    later = (
        adds.join(last.select(*KEY, "_set_at"), KEY, "inner")
        .where(F.col("_set_at").isNull() | (_order() > F.col("_set_at")))
        .groupBy(*KEY)
        .agg(F.sum("rating_delta").alias("_delta"))
    )
    state = items.join(last, KEY, "left").join(later, KEY, "left").where(F.col("_deleted").isNull())
    base = F.coalesce(F.col("_rating").cast("decimal(12,2)"), F.col("info.rating").cast("decimal(12,2)"))
    return state.select(
        *KEY,
        (base + F.coalesce(F.col("_delta"), F.lit(0))).cast("decimal(12,2)").alias("rating"),
        F.coalesce("_plot", "info.plot").alias("plot"),
        F.coalesce("_actors", "info.actors").alias("actors"),
    )


def set_nested(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Items with their ``info`` patched in place by the ``set`` requests: named fields take the last
    non-null requested value, other fields are kept, and a null ``info`` becomes one holding only the
    requested fields."""
    sets = requests_once(requests).where(F.col("action") == "set")
    last = sets.groupBy(*KEY).agg(
        _last_set("rating").alias("_rating"), _last_set("plot").alias("_plot"), _last_set("actors").alias("_actors")
    )
    joined = items.join(last, KEY, "left")
    touched = F.col("_rating").isNotNull() | F.col("_plot").isNotNull() | F.col("_actors").isNotNull()
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in items.schema["info"].dataType.fields])
    base = F.when(F.col("info").isNull() & touched, empty).otherwise(F.col("info"))
    patched = (
        base.withField("rating", F.coalesce("_rating", base["rating"]))
        .withField("plot", F.coalesce("_plot", base["plot"]))
        .withField("actors", F.coalesce("_actors", base["actors"]))
    )
    return joined.select(*[c for c in items.columns if c != "info"], F.when(base.isNotNull(), patched).alias("info"))
