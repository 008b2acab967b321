"""Incremental batch runs over the line topic with stored read positions.

A run reads, per topic partition, only the records after the stored position,
folds their hot totals into the stored totals and stores the new positions.
Both tables are written to new folders, and then one commit row names them: a
run that dies before that leaves the last good version in force and can simply
be repeated.  A store opened again, by any process, goes on from there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import readings as R
from thermoflow.operators import totals as TT
from thermoflow.session import new_work_dir
from thermoflow.sources import tables
from thermoflow.sources.topics import decode_records

POSITIONS_SCHEMA = "topic string, partition_id int, position long"
TOTALS_SCHEMA = "station string, count long, temperatures double, humidities double"

COMMITS_SCHEMA = "version long, folder string"


class TotalsStore:
    """Versioned ``totals`` and ``positions`` tables under one lasting folder; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        try:
            last = spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.root}/commits").orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        self.version, self.folder = (last.version, last.folder) if last else (0, None)

    def _read(self, table: str, schema: str) -> DataFrame:
        if self.folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{self.folder}/{table}")

    def positions(self) -> DataFrame:
        return self._read("positions", POSITIONS_SCHEMA)

    def totals(self) -> DataFrame:
        return self._read("totals", TOTALS_SCHEMA)

    def commit(self, totals: DataFrame, positions: DataFrame) -> None:
        """Write both tables, then make them the store's version together."""
        version = self.version + 1
        folder = f"version-{version:06d}-{uuid.uuid4().hex[:12]}"
        totals.write.parquet(f"{self.root}/{folder}/totals")
        positions.write.parquet(f"{self.root}/{folder}/positions")
        self.spark.createDataFrame([(version, folder)], COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/commits")
        self.version, self.folder = version, folder


def unread(topic: DataFrame, positions: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """The records after ``positions`` and up to ``limits``, if given.

    Both have one row per topic partition and are joined by broadcast, so the
    work for one record does not grow with the number of partitions.
    """
    keys = ["topic", "partition_id"]
    fresh = (topic.join(F.broadcast(positions), keys, "left")
             .where(F.col("position").isNull() | (F.col("msg_offset") > F.col("position"))))
    if limits is not None:
        fresh = fresh.join(F.broadcast(limits), keys).where(F.col("msg_offset") <= F.col("upto"))
    return fresh.select(*topic.columns)


def run_increment(store: TotalsStore, topic: DataFrame, limits: DataFrame | None = None) -> None:
    """Fold the records after the stored positions (and up to ``limits``, if given) into the store.

    ``limits`` holds ``topic, partition_id, upto``: the highest offset this run
    may read per partition.
    """
    if limits is not None:  # computed once for both tables
        limits = store.spark.createDataFrame(limits.collect(), limits.schema)
    fresh = unread(topic, store.positions(), limits)
    hot = R.hot_fahrenheit(R.parse_readings(decode_records(fresh), "value", keep=[]))
    merged = TT.add_totals(store.totals(), TT.station_totals(hot))
    reached = fresh.groupBy("topic", "partition_id").agg(F.max("msg_offset").alias("position"))
    positions = (store.positions().unionByName(reached).groupBy("topic", "partition_id")
                 .agg(F.max("position").alias("position")))
    store.commit(merged, positions)


def incremental_station_totals_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two incremental runs split at each partition's offset midpoint, then a no-op rerun."""
    topic = tables.readings_topic(spark, tables_dir)
    store = TotalsStore(spark, new_work_dir(spark, "incremental-totals"))
    midpoints = (topic.groupBy("topic", "partition_id")
                 .agg(F.floor((F.min("msg_offset") + F.max("msg_offset")) / 2).cast("long").alias("upto")))
    run_increment(store, topic, midpoints)
    run_increment(store, topic)
    run_increment(store, topic)
    return store.totals()
