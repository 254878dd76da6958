"""The report topic: a Kafka subscription, or messages landed as Parquet.

Both give Spark's Kafka row shape: key, value (binary), topic, partition,
offset, timestamp, timestampType.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetide.schemas import DEFAULT_TOPIC, MESSAGE_SCHEMA


def topic_options(servers: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "latest") -> dict[str, str]:
    """Kafka source options: one subscribed topic, offsets tracked by the checkpoint.

    Offsets that expired before they were read end the job with an error; they
    are not skipped.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def read_topic(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "latest") -> DataFrame:
    """A streaming read of the topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka")
    for key, value in topic_options(servers, topic, starting_offsets).items():
        reader = reader.option(key, value)
    return reader.load()


def read_landed_messages(spark: SparkSession, pattern: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files matching ``pattern``, batch or streaming."""
    if streaming:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(pattern)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(pattern)
