"""Jobs on how warm stations are over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import climate
from thermoflow.operators.quality import utc_day
from thermoflow.operators.readings import parse_readings
from thermoflow.plans.feeds import archive_day
from thermoflow.plans.readings import parsed_readings
from thermoflow.sources import tables

IN_ORDER = ["partition_id", "msg_offset", "msg_ts"]


def station_heat_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours and degree-hours above 30 °C per station and day, whatever the times of its readings."""
    return climate.heat_load(parsed_readings(spark, tables_dir, keep=IN_ORDER))


def hot_stations_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by hour, how many stations reported, were known and were hot by their latest reading."""
    return climate.hot_stations(parsed_readings(spark, tables_dir, keep=IN_ORDER))


def hour_adjusted_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per station with and without the usual effect of the hour of day."""
    return climate.hour_adjusted_means(parsed_readings(spark, tables_dir, keep=["msg_ts"]))


def station_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each station's level changed most, over archive and line topic together."""
    archive = parse_readings(tables.archive_lines(spark, tables_dir), "line_text", keep=["file_path"])
    topic = parsed_readings(spark, tables_dir, keep=["msg_ts"])
    return climate.level_shifts(archive.select("station", archive_day().alias("day"), "temperature").unionByName(
        topic.select("station", utc_day(F.col("msg_ts")).alias("day"), "temperature")))
