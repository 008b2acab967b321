"""Jobs over the JSON topic, the state changelog and the collector archive,
and the reports that combine every source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.text import decode_utf8
from thermoflow.operators import changelog as CL
from thermoflow.operators import codecs as C
from thermoflow.operators import quality as Q
from thermoflow.operators import readings as R
from thermoflow.operators import totals as TT
from thermoflow.plans.readings import hot_and_quarantined, hot_readings, topic_lines
from thermoflow.sources import tables
from thermoflow.sources.archive import archive_records, archived_days
from thermoflow.session import new_work_dir
from thermoflow.sources.store import stored, write_outputs

COORDS = ["partition_id", "msg_offset"]
ARCHIVED_LINE = ["file_path", "line_no", "line_text"]


# --- JSON reading topic -------------------------------------------------------

def import_readings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings (Celsius) from the JSON topic; malformed payloads left out."""
    return C.import_readings_json(tables.json_topic(spark, tables_dir), keep=COORDS)


def json_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.json_quarantine(tables.json_topic(spark, tables_dir), keep=COORDS + ["msg_value"])


def json_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine of malformed JSON payloads (raw bytes, first failing check) and return it."""
    return write_outputs(spark, "json-quarantine", {"quarantine": json_quarantined(spark, tables_dir)}, "quarantine")


def json_hot_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hot_fahrenheit(C.import_readings_json(tables.json_topic(spark, tables_dir), keep=[]))


def json_feed_station_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station report over the JSON topic; malformed payloads are written to a quarantine."""
    return write_outputs(spark, "json-report", {
        "summaries": TT.summaries_from_totals(TT.station_totals(json_hot_readings(spark, tables_dir))),
        "quarantine": json_quarantined(spark, tables_dir)}, "summaries")


# --- state changelog ------------------------------------------------------------

def import_totals_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid changelog record as typed totals."""
    return C.import_totals_json(tables.changelog_topic(spark, tables_dir),
                                keep=["partition_id", "msg_offset", "msg_ts"])


def latest_station_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog compacted to each station's latest valid state."""
    valid = C.import_totals_json(tables.changelog_topic(spark, tables_dir),
                                 keep=["partition_id", "msg_offset", "msg_ts"])
    return CL.latest_state(valid)


def changelog_consistency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: updates, repeats, count regressions, NaN humidity and time range."""
    valid = C.import_totals_json(tables.changelog_topic(spark, tables_dir),
                                 keep=["partition_id", "msg_offset", "msg_ts", "msg_value"])
    return CL.consistency(valid)


def station_totals_resume_from_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored state plus the hot totals of the line topic, per station.

    The merged totals are stored as a state table and as keyed totals JSON
    (the changelog's own record form); the stored state table is returned.
    """
    base = latest_station_state(spark, tables_dir)
    new = TT.station_totals(hot_readings(spark, tables_dir, keep=[]))
    root = new_work_dir(spark, "resumed-state")
    state = write_outputs(spark, "resumed-state", {"state": TT.add_totals(base, new)}, "state", root=root)
    C.export_totals_json(state).write.mode("errorifexists").parquet(f"{root}/state_json")
    return state


# --- collector archive -------------------------------------------------------------

def archive_classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.classify_lines(tables.archive_lines(spark, tables_dir), "line_text")


def archive_readings(archive: DataFrame) -> DataFrame:
    return R.parse_readings(archive, "line_text", keep=["file_path", "line_no"])


def parse_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed archive lines as readings, with file and line number; the others are written to a quarantine."""
    return write_outputs(spark, "archive-readings", {
        "readings": archive_readings(tables.archive_lines(spark, tables_dir)),
        "quarantine": archive_quarantine(spark, tables_dir)}, "readings")


def archive_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed archive lines (headers, empty lines, bad numbers) with reason."""
    return R.quarantine(tables.archive_lines(spark, tables_dir), "line_text",
                        keep=ARCHIVED_LINE)


def archive_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: lines, header, byte-order mark, CR endings, malformed and hot lines."""
    return Q.archive_audit(archive_classified(spark, tables_dir))


def replay_archive_as_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive readings republished as keyed ``station,C,H`` records; malformed lines go to a quarantine.

    Over the written files the records are in file and line order, also where
    a collector file is split over two of them.
    """
    place = ["file_path", "line_no"]
    ordered = tables.archive_lines(spark, tables_dir).repartitionByRange(*place).sortWithinPartitions(*place)
    return write_outputs(spark, "archive-records", {
        "records": C.export_reading_lines(archive_readings(ordered), keep=place),
        "quarantine": archive_quarantine(spark, tables_dir)}, "records")


def topic_archive_export(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Archive the line topic under ``root`` as text files by day and partition, and return their lines."""
    root = root or new_work_dir(spark, "topic-archive")
    archive_records(topic_lines(spark, tables_dir), root)
    return archived_days(spark, root)


def archive_hot_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hot_fahrenheit(R.parse_readings(tables.archive_lines(spark, tables_dir), "line_text", keep=[]))


def archive_backfill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per station over the hot readings of the archive and the line topic.

    Malformed archive lines and topic records are written to two quarantine tables.
    """
    archive = R.hot_or_malformed(tables.archive_lines(spark, tables_dir), "line_text", keep=ARCHIVED_LINE)
    archive_hot, archive_malformed = R.split_report_rows(stored(archive, "archive-hot-or-malformed"))
    topic_hot, topic_malformed = hot_and_quarantined(spark, tables_dir)
    return write_outputs(spark, "backfill-report", {
        "summaries": TT.summaries_from_totals(TT.station_totals(archive_hot.unionByName(topic_hot))),
        "archive_quarantine": archive_malformed, "topic_quarantine": topic_malformed}, "summaries")


def all_sources_station_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current summaries: stored state plus hot readings of the archive and both topics."""
    hot = (archive_hot_readings(spark, tables_dir)
           .unionByName(hot_readings(spark, tables_dir, keep=[]))
           .unionByName(json_hot_readings(spark, tables_dir)))
    merged = TT.add_totals(latest_station_state(spark, tables_dir), TT.station_totals(hot))
    return TT.summaries_from_totals(merged.where(F.col("count") >= 1))
