"""Jobs over the line topic: parsing, quarantine and the station report.

Each job takes the session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.text import decode_utf8
from thermoflow.operators import readings as R
from thermoflow.operators import totals as TT
from thermoflow.sources import tables
from thermoflow.sources.store import stored, write_outputs
from thermoflow.sources.topics import decode_records

COORDS = ["partition_id", "msg_offset"]
RAW_RECORD = ["topic", *COORDS, "msg_value"]


def weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line topic as decoded string records with coordinates."""
    return decode_records(tables.readings_topic(spark, tables_dir))


def parsed_readings(spark: SparkSession, tables_dir: str, keep: list[str] | None = None,
                    on_error: str = "drop") -> DataFrame:
    """Typed readings (Celsius) of the line topic; malformed records dropped or fatal."""
    keep = keep if keep is not None else COORDS
    return R.parse_readings(weather_records(spark, tables_dir), "value", keep=keep, on_error=on_error)


def hot_readings(spark: SparkSession, tables_dir: str, keep: list[str] | None = None,
                 on_error: str = "drop") -> DataFrame:
    """Hot readings in Fahrenheit, the input of the per-station totals."""
    return R.hot_fahrenheit(parsed_readings(spark, tables_dir, keep=keep, on_error=on_error))


def read_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as UTF-8 key and value plus topic coordinates."""
    return weather_records(spark, tables_dir)


def parse_weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed readings with their coordinates; malformed records dropped."""
    return parsed_readings(spark, tables_dir)


def parse_weather_lines_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`parse_weather_lines`, but any malformed record fails the job."""
    return parsed_readings(spark, tables_dir, on_error="fail")


def topic_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line topic with its raw bytes and, as ``value``, their text."""
    topic = tables.readings_topic(spark, tables_dir)
    return topic.withColumn("value", F.make_valid_utf8(F.col("msg_value").cast("string")))


def quarantined_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records of the line topic with raw bytes and the first failing check."""
    return R.quarantine(topic_lines(spark, tables_dir), "value", keep=RAW_RECORD)


def hot_and_quarantined(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Hot readings and malformed records of the line topic, which is read and parsed once and stored in between."""
    rows = R.hot_or_malformed(topic_lines(spark, tables_dir), "value", keep=RAW_RECORD)
    return R.split_report_rows(stored(rows, "hot-or-malformed"))


def malformed_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of the line topic and return it."""
    return write_outputs(spark, "quarantine", {"quarantine": quarantined_records(spark, tables_dir)}, "quarantine")


def filter_hot_readings(spark: SparkSession, tables_dir: str, threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Readings strictly above the Celsius threshold, unconverted."""
    return R.filter_hot(parsed_readings(spark, tables_dir), threshold)


def fahrenheit_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed reading converted to Fahrenheit."""
    return R.to_fahrenheit(parsed_readings(spark, tables_dir))


def hot_readings_fahrenheit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot readings (Celsius test) converted to Fahrenheit."""
    return hot_readings(spark, tables_dir)


def station_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station hot totals with double sums."""
    return TT.station_totals(hot_readings(spark, tables_dir, keep=[]))


def station_totals_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station hot totals with order-independent exact sums."""
    return TT.station_totals(hot_readings(spark, tables_dir, keep=[]), exact=True)


def station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean Fahrenheit temperature and mean humidity of each station's hot readings."""
    return TT.station_means(station_totals(spark, tables_dir))


def station_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed summary sentences of the station means."""
    return TT.station_summaries(station_means(spark, tables_dir))


def hot_station_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station job in batch: fails if any record is malformed, hot or cold."""
    # The coordinates name the record in the error.
    hot = hot_readings(spark, tables_dir, keep=["partition_id", "msg_offset"], on_error="fail")
    return TT.summaries_from_totals(TT.station_totals(hot))


def report_with_quarantine(spark: SparkSession, tables_dir: str, name: str, exact: bool = False) -> DataFrame:
    hot, malformed = hot_and_quarantined(spark, tables_dir)
    return write_outputs(spark, name, {
        "summaries": TT.summaries_from_totals(TT.station_totals(hot, exact=exact)),
        "quarantine": malformed}, "summaries")


def hot_station_report_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station report with malformed records quarantined instead of fatal.

    Writes the summaries keyed by station and the quarantine (with reasons)
    to a fresh folder and returns the stored summaries.
    """
    return report_with_quarantine(spark, tables_dir, "report-lenient")


def hot_station_report_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient report over exact, order-independent totals, with its quarantine written."""
    return report_with_quarantine(spark, tables_dir, "report-exact", exact=True)


def station_means_all_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean Celsius temperature and humidity over every well-formed reading."""
    return (parsed_readings(spark, tables_dir, keep=[]).groupBy("station")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_celsius"),
                 F.avg("humidity").alias("mean_humidity")))


def station_update_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each hot reading, its station's cumulative totals.

    Readings are ordered by create time, partition and offset.  Running sums
    are computed per station and minute of create time and carried across
    minutes by a per-minute summary, so a busy station is spread over many
    tasks (see :mod:`thermoflow.operators.ordered`).
    """
    from thermoflow.operators.ordered import minute_bucket, with_running

    hot = hot_readings(spark, tables_dir, keep=["partition_id", "msg_offset", "msg_ts"])
    order = [F.col("msg_ts"), F.col("partition_id"), F.col("msg_offset")]
    run = with_running(hot, ["station"], order, minute_bucket("msg_ts"),
                       sums={"count": F.lit(1).cast("long"), "temperatures": F.col("temperature"),
                             "humidities": F.col("humidity")})
    return run.select("station", "partition_id", "msg_offset", "count", "temperatures", "humidities")


def station_totals_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot totals after dropping records repeated with the same partition, key, value and create time."""
    identity = ["partition_id", "msg_key", "msg_value", "msg_ts"]
    lines = tables.readings_topic(spark, tables_dir).select(*identity, decode_utf8(F.col("msg_value")).alias("value"))
    hot = R.filter_hot(R.parse_readings(lines, "value", keep=identity))  # only hot readings are shuffled and compared
    return TT.station_totals(R.to_fahrenheit(hot.distinct()))


def stage_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit table of the rows each stage of the job sees, with its log line."""
    from thermoflow.operators.trace import stage_trace as trace

    return trace(weather_records(spark, tables_dir))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per stage over the whole line topic."""
    from thermoflow.operators.trace import stage_counts as counts

    return counts(weather_records(spark, tables_dir))


def export_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings as keyed ``station,C,H`` text lines."""
    from thermoflow.operators.codecs import export_reading_lines as export

    return export(parsed_readings(spark, tables_dir), keep=COORDS)


def export_readings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot Fahrenheit readings as a station-keyed JSON feed."""
    from thermoflow.operators.codecs import export_readings_json as export

    return export(hot_readings(spark, tables_dir), keep=COORDS)


def export_totals_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of exact per-station totals in the stored JSON form."""
    from thermoflow.operators.codecs import export_totals_json as export

    return export(station_totals_exact(spark, tables_dir))
