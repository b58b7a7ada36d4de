"""Messages grouped into fixed intervals of their ``produced_at`` stamp.

An interval of ``seconds`` counted from the Unix epoch is a reproducible stand-in for a micro-batch: it
does not depend on when a job happened to run. Each function works on a table of messages or on one
micro-batch inside ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.itineraries import LEG_FIELDS, NOON, STOPOVER_DAYS, usable_legs
from tarmac.operators.ordering import running_totals
from tarmac.sources.feed import FILTERED_TOPIC, decode_records

CONNECTION_COLUMNS = [
    "batch_start",
    "start_date",
    "origin",
    "via",
    "dest",
    "leg1_flight_num",
    "leg1_carrier",
    "leg1_arr_delay",
    "leg2_flight_num",
    "leg2_carrier",
    "leg2_arr_delay",
    "total_delay",
]


def interval_start(ts: Column, seconds: int) -> Column:
    """The start of the ``seconds``-long interval holding ``ts``, in exact integer microseconds."""
    us = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000).cast("bigint")
    return F.timestamp_micros(us - F.pmod(us, width))


def word_counts(messages: DataFrame, seconds: int = 2) -> DataFrame:
    """(batch_start, word, n): tokens split on every single space, counted per interval."""
    words = messages.where(F.col("value").isNotNull()).select(
        interval_start(F.col("produced_at"), seconds).alias("batch_start"),
        F.explode(F.split("value", " ", -1)).alias("word"),
    )
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def sorted_batches(messages: DataFrame, seconds: int = 3) -> DataFrame:
    """(batch_start, pos, value): each interval's values in byte order, numbered 1, 2, ...

    Positions come from a range-partitioned sort with per-partition offsets, so one busy interval is
    spread over many tasks instead of one.
    """
    values = messages.where(F.col("value").isNotNull()).select(
        interval_start(F.col("produced_at"), seconds).alias("batch_start"), "value"
    )
    ranked = running_totals(values, [F.col("value").asc()], group_by=["batch_start"], position="pos")
    return ranked.select("batch_start", "pos", "value")


def connections_within(records: DataFrame, batch: str = "batch_start") -> DataFrame:
    """Every first leg paired with every second leg at the same hub two days later, within each batch."""
    legs = usable_legs(records)
    first = legs.where(F.col("crs_dep_time") < NOON).select(
        batch, F.col("flight_date").alias("start_date"), "origin", F.col("dest").alias("via"),
        *[F.col(c).alias(f"leg1_{c}") for c in LEG_FIELDS],
    )
    second = legs.where(F.col("crs_dep_time") > NOON).select(
        batch, F.date_sub("flight_date", STOPOVER_DAYS).alias("start_date"), F.col("origin").alias("via"), "dest",
        *[F.col(c).alias(f"leg2_{c}") for c in LEG_FIELDS],
    )
    pairs = first.join(second, [batch, "start_date", "via"], "inner")
    return pairs.withColumn("total_delay", F.col("leg1_arr_delay") + F.col("leg2_arr_delay")).select(
        *[c if c != "batch_start" else batch for c in CONNECTION_COLUMNS]
    )


def microbatch_connections(messages: DataFrame, seconds: int = 3) -> DataFrame:
    """Connections whose legs were produced in the same interval of the not-cancelled topic."""
    stamped = messages.where(F.col("topic") == FILTERED_TOPIC).withColumn(
        "batch_start", interval_start(F.col("produced_at"), seconds)
    )
    records = decode_records(stamped, keep=("batch_start",))
    return connections_within(records)
