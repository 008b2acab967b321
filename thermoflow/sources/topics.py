"""Message-topic sources.

A topic reaches the jobs in one of three shapes, all normalised to the
topic-table schema (``msg_key, msg_value, topic, partition_id, msg_offset,
msg_ts, ts_type``):

* a topic table: Parquet rows, one per record (batch replay and backfill);
* a landing folder of such Parquet files, read as a file stream;
* a live Kafka topic, read from the earliest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.text import decode_utf8
from thermoflow.schemas import TOPIC_TABLE

KAFKA_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2"


def read_topic_folder_stream(spark: SparkSession, folder: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing folder (or glob) of topic-table Parquet files, oldest file first.

    The file source remembers which files it has read in its checkpoint, so a
    restart never reads a file twice.
    """
    reader = spark.readStream.schema(TOPIC_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_as_topic_table(kafka_df: DataFrame) -> DataFrame:
    """Project Kafka's source schema onto the topic-table schema."""
    return kafka_df.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("topic"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("timestampType").cast("int").alias("ts_type"),
    )


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               streaming: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """Read a Kafka topic from the earliest offset (Spark's streaming default is latest).

    Needs the ``spark-sql-kafka-0-10`` package on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_as_topic_table(reader.load())


def decode_records(topic_df: DataFrame) -> DataFrame:
    """String key/value records with their coordinates.

    Keys and values are decoded as UTF-8 with each invalid byte sequence
    replaced by one U+FFFD; nothing else is changed (no trimming, case folding
    or normalisation).  Works on batch and streaming frames alike.
    """
    return topic_df.select(
        decode_utf8(F.col("msg_key")).alias("key"),
        decode_utf8(F.col("msg_value")).alias("value"),
        "topic", "partition_id", "msg_offset", "msg_ts",
    )
