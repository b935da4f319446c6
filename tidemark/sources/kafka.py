"""Message topics through Spark's Kafka connector.

Records come back as ``key, value`` binary plus ``topic, partition, offset,
timestamp``; the same shape is accepted from a replay folder of Parquet files
(for example an archived topic), so every topic job also runs without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Producer settings for publishing: every replica acknowledges, failed sends are not retried.
PUBLISH_OPTIONS = {"kafka.acks": "all", "kafka.retries": "0"}


def read_topic_stream(spark: SparkSession, topic: str, kafka_options: dict) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset; consumed offsets live in the query checkpoint."""
    return (
        spark.readStream.format("kafka")
        .options(**kafka_options)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def publish(messages: DataFrame, topic: str, kafka_options: dict) -> None:
    """Write ``key, value`` string messages to ``topic`` (a NULL key leaves partitioning to the producer)."""
    (
        messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .options(**{**PUBLISH_OPTIONS, **kafka_options})
        .option("topic", topic)
        .save()
    )
