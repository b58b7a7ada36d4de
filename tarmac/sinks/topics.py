"""Publishing records as messages on a topic, from the executors.

``KafkaPublisher`` writes through Spark's Kafka sink (the connector must be on the classpath) with every
replica acknowledging. ``FolderTopic`` is a file-backed topic for environments without a broker: each
micro-batch lands in its own folder, so a replayed batch rewrites its messages instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class KafkaPublisher:
    def __init__(self, brokers: str, topic: str):
        self.brokers = brokers
        self.topic = topic

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }

    def publish(self, values: DataFrame, batch_id: int) -> None:
        values.select("value").write.format("kafka").options(**self.options()).save()


class FolderTopic:
    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def publish(self, values: DataFrame, batch_id: int) -> None:
        values.select("value").write.mode("overwrite").text(f"{self.folder}/batch-{batch_id:09d}")

    def read(self, spark: SparkSession) -> DataFrame:
        from tarmac.streaming.store import path_exists

        if not path_exists(spark, self.folder):
            return spark.createDataFrame([], "value STRING")
        return spark.read.text(f"{self.folder}/batch-*")
