"""Typed readings stored by day, where any day can be loaded again."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS = ("source string, origin string, position long, station string, temperature double, humidity double, "
        "reason string")
STORED = f"{ROWS}, load string, outcome string, day date"
LOADS = "day date, load string"


class DayStore:
    """Readings and quarantined rows under one lasting folder; one writer at a time.

    Each load writes a folder of its own and then names it as the current one
    of its days.  A load that dies before that changes nothing, and one day's
    load leaves the files of all others alone.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _current(self) -> dict[str, list[dt.date | None]]:
        """The days that each load still stands for."""
        try:
            loads = self.spark.read.schema(LOADS).parquet(f"{self.root}/loads")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        days = defaultdict(list)
        for row in loads.groupBy("day").agg(F.max("load").alias("load")).collect():  # one row per calendar day
            days[row.load].append(row.day)
        return days

    def load(self, rows: DataFrame, days: list[dt.date | None] | None = None) -> None:
        """Store ``rows`` (columns of ``ROWS`` and ``day``) in place of what their days hold.

        With ``days``, only those are loaded, and one that has no rows becomes empty.
        """
        if days is not None:
            rows = rows.where(_among(F.col("day"), days))
        load = f"{max((int(name[:9]) for name in self._current()), default=0) + 1:09d}-{uuid.uuid4().hex[:12]}"
        outcome = F.when(F.col("reason").isNull(), "readings").otherwise("quarantine")
        (rows.withColumn("outcome", outcome).hint("rebalance", "day")
         .write.partitionBy("outcome", "day").parquet(f"{self.root}/rows/load={load}"))
        if days is None:
            loaded = self._stored().where(F.col("load") == load).select("day").distinct()
        else:
            loaded = self.spark.createDataFrame([(day,) for day in days], "day date")
        loaded.select("day", F.lit(load).alias("load")).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(f"{self.root}/rows")

    def rows(self) -> DataFrame:
        """The current rows of all days, with ``outcome`` (``readings`` or ``quarantine``)."""
        current = [(F.col("load") == load) & _among(F.col("day"), days) for load, days in self._current().items()]
        if not current:
            return self.spark.createDataFrame([], STORED).drop("load")
        return self._stored().where(reduce(Column.__or__, current)).drop("load")

    def readings(self) -> DataFrame:
        return self.rows().where("outcome = 'readings'").select(
            "source", "origin", "position", "day", "station", "temperature", "humidity")

    def quarantine(self) -> DataFrame:
        return self.rows().where("outcome = 'quarantine'").select("source", "origin", "position", "day", "reason")


def _among(day: Column, days: list[dt.date | None]) -> Column:
    return F.when(day.isNull(), None in days).otherwise(day.isin([d for d in days if d is not None]))
