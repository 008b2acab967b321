"""The input tables of a deployment, read from one folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.schemas import ARCHIVE_LINES, TOPIC_TABLE
from thermoflow.session import apply_required_conf

# Topic tables of the deployment.
READINGS_TOPIC = "weather_data"
JSON_TOPIC = "weather_json"
CHANGELOG_TOPIC = "state_changelog"
ARCHIVE = "weather_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def readings_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``station,celsius,humidity`` line topic."""
    return spark.read.schema(TOPIC_TABLE).parquet(table_path(tables_dir, READINGS_TOPIC))


def json_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON reading topic (payloads parse with last-wins duplicate keys)."""
    apply_required_conf(spark)
    return spark.read.schema(TOPIC_TABLE).parquet(table_path(tables_dir, JSON_TOPIC))


def changelog_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog of per-station totals written by an earlier deployment."""
    apply_required_conf(spark)
    return spark.read.schema(TOPIC_TABLE).parquet(table_path(tables_dir, CHANGELOG_TOPIC))


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived collector files, one row per physical line."""
    return spark.read.schema(ARCHIVE_LINES).parquet(table_path(tables_dir, ARCHIVE))
