"""Jobs that bring both reading topics, the archive and the stored state together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.rows import select_where
from thermoflow.functions.text import decode_utf8
from thermoflow.operators import changelog, feeds, identity
from thermoflow.operators.batches import batched_readings
from thermoflow.operators import codecs as C
from thermoflow.operators import readings as R
from thermoflow.operators.quality import utc_day
from thermoflow.plans.sources import archive_readings
from thermoflow.session import new_work_dir
from thermoflow.sources import tables
from thermoflow.sources.days import DayStore
from thermoflow.sources.store import write_outputs

PLACE = ["topic", "partition_id", "msg_offset", "msg_ts"]


def _classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = tables.readings_topic(spark, tables_dir)
    return R.classify_lines(topic.withColumn("value", decode_utf8(F.col("msg_value"))), "value")


def _classified_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.classify_reading_json(tables.json_topic(spark, tables_dir))


def archive_day() -> Column:
    """The day that names a collector file's folder, null when it is no date."""
    return F.regexp_extract("file_path", r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")


def feed_agreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, JSON readings compared with its latest line reading of the hour before."""
    columns = ["station", "temperature", "msg_ts", "partition_id", "msg_offset"]
    sent = select_where(_classified_json(spark, tables_dir), F.col("reason").isNull() & F.col("measured"), columns)
    lines = select_where(_classified_lines(spark, tables_dir), F.col("reason").isNull(), columns)
    return feeds.agreement(sent, lines)


def merged_reading_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics as one clean line topic in time order, stored in that order.

    Records that make no valid line, among them JSON readings of stations with
    a comma, are written to a quarantine with the reason.
    """
    sent = _classified_json(spark, tables_dir)
    reason = F.coalesce("reason", F.when(F.contains(F.col("station"), F.lit(",")), "comma_in_station"))
    line = feeds.plain_line(F.col("station"), F.col("temperature"), F.col("humidity"))
    rows = _classified_lines(spark, tables_dir).select(*PLACE, "msg_value", "value", "reason").unionByName(
        sent.select(*PLACE, "msg_value", line.alias("value"), reason.alias("reason")))
    merged = feeds.in_time_order(select_where(rows, F.col("reason").isNull(), [*PLACE, "value"]))
    return write_outputs(spark, "merged-topic", {
        "records": merged.repartitionByRange("new_offset").sortWithinPartitions("new_offset"),
        "quarantine": select_where(rows, F.col("reason").isNotNull(), [*PLACE, "msg_value", "reason"])}, "records")


def all_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of both topics and the archive as a typed reading or with the reason it is none."""
    archive = R.classify_lines(tables.archive_lines(spark, tables_dir), "line_text")
    at_time = (F.col("partition_id").cast("string"), F.col("msg_offset"), utc_day(F.col("msg_ts")))
    sources = [(tables.READINGS_TOPIC, _classified_lines(spark, tables_dir), at_time),
               (tables.JSON_TOPIC, _classified_json(spark, tables_dir), at_time),
               (tables.ARCHIVE, archive, (F.col("file_path"), F.col("line_no"), archive_day()))]
    first, *others = [rows.select(
        F.lit(name).alias("source"), origin.alias("origin"), position.alias("position"), day.alias("day"),
        "station", "temperature", "humidity", "reason") for name, rows, (origin, position, day) in sources]
    for rows in others:
        first = first.unionByName(rows)
    return first


def readings_store_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all readings into the day store under ``root``, then its latest day once more.

    Fails if readings and quarantine together do not hold every input row.
    """
    rows = all_source_rows(spark, tables_dir)
    store = DayStore(spark, root or new_work_dir(spark, "readings-store"))
    store.load(rows)
    latest = store.rows().agg(F.max("day")).first()[0]
    store.load(rows, [latest])
    given, kept = rows.count(), store.rows().count()
    if given != kept:
        raise RuntimeError(f"the store holds {kept} rows of {given}")
    return store.readings()


def state_archive_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day, what the stored totals gained against the hot readings of the archive."""
    valid = C.import_totals_json(tables.changelog_topic(spark, tables_dir), keep=["partition_id", "msg_offset", "msg_ts"])
    hot = R.hot_fahrenheit(archive_readings(tables.archive_lines(spark, tables_dir)))
    archived = (hot.select("station", archive_day().alias("day"), "temperature").where("day IS NOT NULL")
                .groupBy("station", "day").agg(F.count(F.lit(1)).alias("count"), F.sum("temperature").alias("temperatures")))
    return changelog.reconcile_days(changelog.daily_growth(valid), archived)


def station_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station name of both topics with the most used name of the same physical station."""
    ok, columns = F.col("reason").isNull(), ["station", "msg_key"]
    return identity.station_identities(select_where(_classified_lines(spark, tables_dir), ok, columns).unionByName(
        select_where(_classified_json(spark, tables_dir), ok, columns)))


def batched_reading_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that devices sent behind others in one line, which the reports do not count, as records of their own."""
    topic = tables.readings_topic(spark, tables_dir).select(
        F.lit(tables.READINGS_TOPIC).alias("source"), F.col("partition_id").cast("string").alias("origin"),
        F.col("msg_offset").alias("position"), decode_utf8(F.col("msg_value")).alias("line"))
    archive = tables.archive_lines(spark, tables_dir).select(
        F.lit(tables.ARCHIVE).alias("source"), F.col("file_path").alias("origin"), F.col("line_no").alias("position"),
        F.col("line_text").alias("line"))
    return batched_readings(topic.unionByName(archive), "line", ["source", "origin", "position"])
