"""Stored per-station state: compaction, validation and resume.

The changelog of a running-totals table holds every update of every
station.  Its latest valid record per key is the station's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.ordered import OFFSET_BLOCK, offset_bucket, with_previous
from thermoflow.operators.quality import utc_day

STATE = ["station", "count", "temperatures", "humidities"]


def latest_state(valid: DataFrame) -> DataFrame:
    """The current totals per station from valid changelog rows.

    Within a partition the highest offset wins; across partitions the latest
    create time, then the higher partition.  Both steps are ``max_by``
    aggregations, merged partially before each shuffle.
    """
    state = F.struct(*[F.col(c) for c in ("count", "temperatures", "humidities", "msg_ts")])
    per_partition = (valid.groupBy("station", "partition_id")
                     .agg(F.max_by(state, F.col("msg_offset")).alias("s")))
    best = (per_partition.groupBy("station")
            .agg(F.max_by(F.col("s"), F.struct(F.col("s.msg_ts"), F.col("partition_id"))).alias("s")))
    return best.select("station", "s.count", "s.temperatures", "s.humidities")


def consistency(valid: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per key: updates, repeated states, count regressions, NaN humidity and time range.

    ``valid`` holds the valid changelog rows with their raw ``msg_value``.
    Each record is compared with the previous valid record of its key in
    offset order, using offset blocks so no key is windowed in one task.
    """
    prev = with_previous(valid, ["station", "partition_id"], ["msg_offset"], offset_bucket("msg_offset", block),
                         ["msg_value", "count"])
    by_partition = prev.groupBy("station", "partition_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("msg_value") == F.col("prev_msg_value")).alias("repeats"),
        F.count_if(F.col("count") < F.col("prev_count")).alias("regressions"),
        F.max_by(F.struct("msg_ts", "partition_id", "humidities"), F.col("msg_offset")).alias("latest"),
        F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts"),
    )
    latest = F.max_by(F.col("latest.humidities"), F.struct("latest.msg_ts", "latest.partition_id"))
    return by_partition.groupBy("station").agg(
        F.sum("updates").alias("updates"), F.sum("repeats").alias("repeats"), F.sum("regressions").alias("regressions"),
        F.isnan(latest).alias("nan_humidity"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def daily_growth(valid: DataFrame) -> DataFrame:
    """What each station's stored totals gained per UTC day: ``station, day, count, temperatures``.

    A day's gain is its last state less the last state of the station's
    previous day with one; totals that fall give a negative gain.
    """
    last = valid.groupBy("station", utc_day(F.col("msg_ts")).alias("day")).agg(F.max_by(
        F.struct("count", "temperatures"), F.struct("msg_ts", "partition_id", "msg_offset")).alias("s"))
    before = F.lag("s").over(Window.partitionBy("station").orderBy("day"))
    return last.select("station", "day", "s", before.alias("b")).select(
        "station", "day", *[(F.col(f"s.{c}") - F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c)
                            for c in ("count", "temperatures")])


def reconcile_days(state: DataFrame, archive: DataFrame) -> DataFrame:
    """Both sides' ``count`` and ``temperatures`` per station and day; a side without a row has zeros."""
    measures = {"count": F.lit(0).cast("long"), "temperatures": F.lit(0.0)}
    sides = [("state", "archive", state), ("archive", "state", archive)]
    rows = [df.select("station", "day", *[F.col(c).alias(f"{side}_{c}") for c in measures],
                      *[zero.alias(f"{other}_{c}") for c, zero in measures.items()]) for side, other, df in sides]
    columns = [f"{side}_{c}" for side in ("state", "archive") for c in measures]
    return (rows[0].unionByName(rows[1]).groupBy("station", "day").agg(*[F.sum(c).alias(c) for c in columns])
            .withColumn("difference", F.col("state_count") - F.col("archive_count")))
