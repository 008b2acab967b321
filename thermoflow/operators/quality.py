"""Data-quality audits of topics, readings and archive files."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.operators.ordered import OFFSET_BLOCK, offset_bucket, with_previous, with_running
from thermoflow.operators.readings import is_hot

# Ship this module's Python functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR_MICROS = 3_600_000_000
# Default plausible ranges: Celsius -90..60 and humidity 0..100 percent, inclusive.
TEMPERATURE_RANGE = (-90.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)
HEADER_LINE = "station,temperature,humidity"
BOM = "\ufeff"


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of ``ts`` (independent of the session time zone)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(24 * HOUR_MICROS)).cast("int"))


def duplicate_records(topic: DataFrame) -> DataFrame:
    """Records sent more than once: same partition, key bytes, value bytes and create time."""
    return (topic.groupBy("partition_id", "msg_key", "msg_value", "msg_ts")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("msg_offset").alias("first_offset"),
                 F.max("msg_offset").alias("last_offset"))
            .where(F.col("copies") >= 2)
            .select("partition_id", "first_offset", "msg_key", "msg_value", "msg_ts", "copies", "last_offset"))


def offset_gaps(topic: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Consecutive offsets of a partition that differ by more than one."""
    offsets = topic.select("topic", "partition_id", "msg_offset")  # a repeated offset makes no gap
    prev = with_previous(offsets, ["topic", "partition_id"], ["msg_offset"],
                         offset_bucket("msg_offset", block), ["msg_offset"])
    return (prev.where(F.col("msg_offset") - F.col("prev_msg_offset") > 1)
            .select("partition_id", F.col("prev_msg_offset").alias("after_offset"),
                    F.col("msg_offset").alias("before_offset"),
                    (F.col("msg_offset") - F.col("prev_msg_offset") - 1).alias("missing")))


def late_records(topic: DataFrame, tolerance_ms: int = 3_600_000, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records created more than ``tolerance_ms`` before the latest create time seen earlier in their partition."""
    slim = topic.select("topic", "partition_id", "msg_offset", "msg_ts")
    run = with_running(slim, ["topic", "partition_id"], ["msg_offset"], offset_bucket("msg_offset", block),
                       maxes={"seen_ts": F.col("msg_ts")}, inclusive=False)
    lateness = F.unix_millis(F.col("seen_ts")) - F.unix_millis(F.col("msg_ts"))
    return (run.where(lateness > tolerance_ms)
            .select("partition_id", "msg_offset", "msg_ts", lateness.alias("lateness_ms")))


def out_of_range(readings: DataFrame, temperature_range=TEMPERATURE_RANGE,
                 humidity_range=HUMIDITY_RANGE) -> DataFrame:
    """Readings with NaN, infinite or out-of-range values, with the first problem found."""
    t, h = F.col("temperature"), F.col("humidity")
    inf = F.lit(float("inf"))
    problem = (F.when(F.isnan(t), F.lit("temperature_nan"))
               .when(F.abs(t) == inf, F.lit("temperature_infinite"))
               .when((t < temperature_range[0]) | (t > temperature_range[1]), F.lit("temperature_range"))
               .when(F.isnan(h), F.lit("humidity_nan"))
               .when(F.abs(h) == inf, F.lit("humidity_infinite"))
               .when((h < humidity_range[0]) | (h > humidity_range[1]), F.lit("humidity_range")))
    return readings.withColumn("problem", problem).where(F.col("problem").isNotNull())


def fold_name(name: str | None) -> str | None:
    """NFKC, then strip surrounding Unicode white space, then full case folding."""
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name).strip().casefold()


@F.pandas_udf(T.StringType())
def fold_names(names: pd.Series) -> pd.Series:
    return names.map(fold_name)


def name_variants(readings: DataFrame) -> DataFrame:
    """Station names that fold to the same text as another distinct name.

    Readings are counted per name first, so the Python fold runs once per
    distinct name, not per reading.
    """
    per_name = readings.groupBy("station").agg(F.count(F.lit(1)).alias("readings"))
    folded = per_name.withColumn("folded", fold_names(F.col("station")))
    w = Window.partitionBy("folded")
    return (folded.withColumn("_names", F.count(F.lit(1)).over(w))
            .where(F.col("_names") > 1).select("station", "folded", "readings"))


def archive_audit(classified: DataFrame) -> DataFrame:
    """Per archive file: lines, headers, byte-order mark, carriage returns, malformed and hot lines.

    ``classified`` holds ``file_path, line_no, line_text`` plus the parsed
    ``temperature`` and ``reason`` of each line.
    """
    text = F.col("line_text")
    bare = F.regexp_replace(F.regexp_replace(text, f"^{BOM}", ""), "\r$", "")
    ok = F.col("reason").isNull()
    return classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bare == F.lit(HEADER_LINE)).alias("header_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, text.startswith(BOM))), F.lit(False)).alias("has_bom"),
        F.count_if(text.endswith("\r")).alias("cr_lines"),
        F.count_if(~ok).alias("malformed_lines"),
        F.count_if(ok).alias("readings"),
        F.count_if(ok & is_hot(F.col("temperature"))).alias("hot_readings"),
    )


# DuckDB statements over the line topic table (view ``weather_data``) that
# state what the topic audits return; the tests compare the Spark jobs with them.
OFFSET_GAPS_SQL = """
SELECT partition_id, after_offset, before_offset, before_offset - after_offset - 1 AS missing
FROM (
  SELECT partition_id,
         lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS after_offset,
         msg_offset AS before_offset
  FROM (SELECT DISTINCT topic, partition_id, msg_offset FROM weather_data)
)
WHERE before_offset - after_offset > 1
"""

DUPLICATE_RECORDS_SQL = """
SELECT partition_id, min(msg_offset) AS first_offset, msg_key, msg_value, msg_ts,
       count(*) AS copies, max(msg_offset) AS last_offset
FROM weather_data
GROUP BY partition_id, msg_key, msg_value, msg_ts
HAVING count(*) >= 2
"""

LATE_RECORDS_SQL = """
SELECT partition_id, msg_offset, msg_ts, lateness_ms
FROM (
  SELECT partition_id, msg_offset, msg_ts,
         epoch_ms(max(msg_ts) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - epoch_ms(msg_ts) AS lateness_ms
  FROM weather_data
)
WHERE lateness_ms > 3600000
"""
