"""Audits, time series and statistics over the line topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.operators import quality as Q
from thermoflow.operators import statistics as S
from thermoflow.operators import timeseries as TS
from thermoflow.operators import totals as TT
from thermoflow.operators.models import climate_clusters, forecast_next_hour, hourly_series
from thermoflow.operators.readings import classify_lines
from thermoflow.plans.readings import hot_readings, parsed_readings, station_means
from thermoflow.sources import tables

WITH_TS = ["partition_id", "msg_offset", "msg_ts"]


def parse_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records per reason and their share of all records (one pass)."""
    topic = tables.readings_topic(spark, tables_dir)
    lines = topic.select(F.make_valid_utf8(F.col("msg_value").cast("string")).alias("value"))
    per = (classify_lines(lines, "value").groupBy("reason").agg(F.count(F.lit(1)).alias("records")))
    total = F.sum("records").over(Window.partitionBy())
    return (per.withColumn("share", F.col("records") / total)
            .where(F.col("reason").isNotNull()).select("reason", "records", "share"))


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of records repeated with the same partition, key, value and create time."""
    return Q.duplicate_records(tables.readings_topic(spark, tables_dir))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive offsets of each partition."""
    return Q.offset_gaps(tables.readings_topic(spark, tables_dir))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records created over an hour before the latest earlier create time of their partition."""
    return Q.late_records(tables.readings_topic(spark, tables_dir))


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed readings with NaN, infinite or implausible values."""
    return Q.out_of_range(parsed_readings(spark, tables_dir))


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names that differ only in case, surrounding space or Unicode form."""
    return Q.name_variants(parsed_readings(spark, tables_dir, keep=[]))


def topic_throughput_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, value bytes and malformed records per partition and hour."""
    topic = tables.readings_topic(spark, tables_dir)
    lines = topic.select("partition_id", "msg_ts", "msg_value",
                         F.make_valid_utf8(F.col("msg_value").cast("string")).alias("value"))
    return (classify_lines(lines, "value")
            .groupBy("partition_id", Q.hour_start(F.col("msg_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).cast("long").alias("value_bytes"),
                 F.count_if(F.col("reason").isNotNull()).alias("malformed")))


def poisoned_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose hot means are NaN or infinite, with the readings that caused it."""
    hot = hot_readings(spark, tables_dir, keep=[])
    t, h = F.col("temperature"), F.col("humidity")
    bad = (F.abs(t) == F.lit(S.INF)) | F.isnan(h) | (F.abs(h) == F.lit(S.INF))
    per = hot.groupBy("station").agg(F.count(F.lit(1)).alias("count"), F.sum(t).alias("temperatures"),
                                     F.sum(h).alias("humidities"), F.count_if(bad).alias("bad_readings"))
    means = TT.station_means(per, keys=("station", "bad_readings")).select(
        "station", "count", "mean_temperature", "mean_humidity", "bad_readings")
    return means.where(~S.finite(F.col("mean_temperature")) | ~S.finite(F.col("mean_humidity")))


def hot_share_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hot_share(parsed_readings(spark, tables_dir, keep=[]))


def hottest_stations_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.top_hottest(station_means(spark, tables_dir), 10)


def station_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.extremes(parsed_readings(spark, tables_dir, keep=[]))


def station_record_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.record_share(parsed_readings(spark, tables_dir, keep=[]))


def hourly_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.hourly_means(hot_readings(spark, tables_dir, keep=["msg_ts"]))


def sliding_daily_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.sliding_means(hot_readings(spark, tables_dir, keep=["msg_ts"]), 24)


def daily_hot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.daily_counts(parsed_readings(spark, tables_dir, keep=["msg_ts"]))


def station_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = tables.readings_topic(spark, tables_dir).select(F.max("msg_ts")).scalar()
    return TS.last_seen(parsed_readings(spark, tables_dir, keep=["msg_ts"]), latest)


def station_outage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.outage_sessions(parsed_readings(spark, tables_dir, keep=["msg_ts"]))


def station_hot_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of hot readings per station, with start, end, length and peak."""
    return TS.hot_spells(parsed_readings(spark, tables_dir, keep=WITH_TS))


def hourly_temperature_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature of every hour between a station's first and last, silent hours interpolated."""
    return TS.gapless_hours(hourly_series(parsed_readings(spark, tables_dir, keep=["msg_ts"])))


def approx_distinct_stations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.distinct_stations_daily(parsed_readings(spark, tables_dir, keep=["msg_ts"]))


def approx_hot_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hot_quantiles(hot_readings(spark, tables_dir, keep=[]))


def heavy_hitter_stations_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.heavy_hitters(parsed_readings(spark, tables_dir, keep=[]))


def exact_hot_temperature_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.exact_median(hot_readings(spark, tables_dir, keep=[]))


def reading_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.anomalies(parsed_readings(spark, tables_dir), keep=["partition_id", "msg_offset"])


def station_humidity_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.humidity_regression(parsed_readings(spark, tables_dir, keep=[]))


def station_climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped by k-means on mean temperature and humidity of all readings."""
    return climate_clusters(parsed_readings(spark, tables_dir, keep=[]))


def temperature_forecast_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour temperature forecast per station, scored on the latest fifth of the hours."""
    return forecast_next_hour(parsed_readings(spark, tables_dir, keep=["msg_ts"]))
