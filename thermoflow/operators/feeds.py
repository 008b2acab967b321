"""The two reading topics side by side: agreement per station, and one merged line topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.ordered import minute_bucket, with_running
from thermoflow.operators.statistics import finite

PLACE = ["partition_id", "msg_offset"]


def agreement(json_readings: DataFrame, line_readings: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Per station, how far JSON readings are from the latest line reading up to ``within_seconds`` before.

    Both sides hold ``station, temperature, msg_ts, partition_id, msg_offset``.
    The latest line reading is a running maximum over both sides in time
    order, so neither side is joined with the other.
    """
    reading = F.struct("msg_ts", *PLACE, "temperature")
    both = (line_readings.where(finite(F.col("temperature"))).withColumn("_json", F.lit(False))
            .unionByName(json_readings.where(finite(F.col("temperature"))).withColumn("_json", F.lit(True)))
            .select("station", "temperature", "msg_ts", "_json", F.when(~F.col("_json"), reading).alias("_line")))
    # At equal times line readings come first.
    latest = with_running(both, ["station"], ["msg_ts", "_json"], minute_bucket(), maxes={"_partner": F.col("_line")})
    age = F.unix_micros("msg_ts") - F.unix_micros("_partner.msg_ts")
    t, partner = F.col("temperature"), F.when(age <= within_seconds * 1_000_000, F.col("_partner.temperature"))
    return (latest.where("_json").select("station", t, partner.alias("_other")).groupBy("station")
            .agg(F.count(F.lit(1)).alias("json_readings"), F.count("_other").alias("matched"),
                 F.avg(F.when(F.col("_other").isNotNull(), t)).alias("mean_json"), F.avg("_other").alias("mean_line"),
                 F.avg(F.abs(t - F.col("_other"))).alias("mean_gap")))


def plain_line(station: Column, temperature: Column, humidity: Column) -> Column:
    """A reading as a line that parses back to exactly the same reading, if the station holds no comma."""
    return F.concat_ws(",", station, temperature.cast("string"), humidity.cast("string"))


def in_time_order(records: DataFrame) -> DataFrame:
    """Number all records from 0 as ``new_offset``, by create time, topic, partition and offset.

    Records are ordered within each second; counts per second, summed up day by
    day, give where it starts.
    """
    order = ["msg_ts", "topic", *PLACE]
    second = F.floor(F.unix_micros("msg_ts") / 1_000_000)
    numbered = with_running(records, [], order, second, sums={"_number": F.lit(1).cast("long")}, block=86_400)
    return numbered.select((F.col("_number") - 1).alias("new_offset"), *records.columns)
