"""Flight records carried as messages on topics.

Messages have the columns ``topic, topic_partition, topic_offset, produced_at, value`` (a Kafka source
maps onto them with ``kafka_messages``). Decoding is a projection, so it runs unchanged on a table or a
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parse import finite_double
from tarmac.functions.records import RECORD_FIELDS, is_record, record_field, record_fields
from tarmac.sources.ontime import FLIGHT_COLUMNS, typed_columns

MESSAGE_KEYS = ["topic", "topic_partition", "topic_offset"]
FILTERED_TOPIC = "ontime-filtered"
ALL_TOPIC = "ontime-all"


def _with_fields(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_f", record_fields(F.col("value")))


def decode_records(messages: DataFrame, keep: tuple[str, ...] = tuple(MESSAGE_KEYS)) -> DataFrame:
    """Typed flights from 11- and 12-field pipe records; other values give no row.

    An 11-field record comes from the already filtered feed and is not cancelled; a 12-field record
    carries its flag.
    """
    f = F.col("_f")
    parsed = _with_fields(messages).where(F.col("value").isNotNull() & is_record(f))
    fields = F.struct(F.size(f).alias("_n"), *[record_field(f, i).alias(f"r{i}") for i in range(12)])
    # The fields come out of a generator: later filters on the typed columns cannot be pushed below
    # it, so each message is split and unquoted once instead of once per predicate.
    named = parsed.select(*keep, F.inline(F.array(fields)))
    cols = typed_columns(RECORD_FIELDS)
    cols["cancelled"] = F.when(F.col("_n") == 11, F.lit(False)).otherwise(cols["cancelled"])
    return named.select(*keep, *[cols[c].alias(c) for c in FLIGHT_COLUMNS])


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages that are not flight records: a null value, or other than 11 or 12 fields."""
    f = F.col("_f")
    return _with_fields(messages).where(F.col("value").isNull() | ~is_record(f)).select(*MESSAGE_KEYS, "value")


def topic_counts(messages: DataFrame) -> DataFrame:
    """Per topic: messages, decodable records, not-cancelled records and redeliveries.

    Redeliveries are messages minus distinct values (all null values counting as one); the distinct
    count is an exact two-level aggregate, first per (topic, value) then per topic.
    """
    f = F.col("_f")
    flag = finite_double(record_field(f, 11))
    per_value = (
        _with_fields(messages)
        .withColumn("_rec", F.col("value").isNotNull() & is_record(f))
        .withColumn("_ok", F.col("_rec") & ((F.size(f) == 11) | F.coalesce(flag == 0, F.lit(False))))
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("_m"),
            F.count_if("_rec").alias("_r"),
            F.count_if("_ok").alias("_c"),
        )
    )
    return per_value.groupBy("topic").agg(
        F.sum("_m").alias("n_messages"),
        F.sum("_r").alias("n_records"),
        F.sum("_c").alias("n_not_cancelled"),
        (F.sum("_m") - F.count(F.lit(1))).alias("n_redelivered"),
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A saved message table (topic, topic_partition, topic_offset, produced_at, msg_key, value)."""
    return spark.read.parquet(path)


def kafka_options(brokers: str, topics: list[str], starting: str = "earliest") -> dict[str, str]:
    """Reader options for every partition of ``topics`` from the earliest (or given) offsets.

    Offsets that the brokers no longer hold stop the stream instead of being skipped.
    """
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }


def kafka_messages(spark: SparkSession, brokers: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """A streaming Kafka source mapped onto the message columns; needs the Kafka connector on the
    classpath."""
    raw = spark.readStream.format("kafka").options(**kafka_options(brokers, topics, starting)).load()
    return as_messages(raw)


def as_messages(kafka: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the message columns used throughout."""
    return kafka.select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("produced_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
