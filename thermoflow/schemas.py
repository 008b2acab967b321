"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# A message-topic record as stored in a topic table (one row per record).
TOPIC_TABLE = T.StructType([
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType()),
])

# An archived collector file, one row per physical line.
ARCHIVE_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line_text", T.StringType()),
])

# Decoded record: string key and value plus topic coordinates.
RECORD = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
])

READING = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])

TOTALS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("temperatures", T.DoubleType()),
    T.StructField("humidities", T.DoubleType()),
])

KEYED = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
