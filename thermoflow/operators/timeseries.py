"""Time-based views of readings by create time (all in UTC).

Jobs aggregate first (per station and hour or day) and only then apply
windows, so a window never sees more rows per station than there are hours in
the data; hot spells, which need every reading, use blocks of time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.ordered import minute_bucket, with_running
from thermoflow.operators.quality import HOUR_MICROS, hour_start, utc_day
from thermoflow.operators.readings import celsius_to_fahrenheit, is_hot


def hourly_means(hot: DataFrame, ts: str = "msg_ts") -> DataFrame:
    """Per station and UTC hour of ``ts``: hot readings and their means."""
    return (hot.groupBy("station", hour_start(F.col(ts)).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("hot_readings"), F.avg("temperature").alias("mean_temperature"),
                 F.avg("humidity").alias("mean_humidity")))


def sliding_means(hot: DataFrame, hours: int = 24, ts: str = "msg_ts") -> DataFrame:
    """Means over ``hours``-long windows starting on every whole hour.

    Hourly count and sum are computed first; each hourly row then feeds the
    ``hours`` windows that contain it.  The expansion is over the hourly
    table, not over the readings.
    """
    hourly = (hot.groupBy("station", hour_start(F.col(ts)).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("s")))
    starts = F.sequence(F.lit(0), F.lit(hours - 1))
    spread = hourly.select(
        "station", "n", "s",
        F.explode(F.transform(starts, lambda k: F.timestamp_micros(
            F.unix_micros(F.col("hour")) - k.cast("long") * F.lit(HOUR_MICROS)))).alias("window_start"))
    return (spread.groupBy("station", "window_start")
            .agg(F.sum("n").alias("hot_readings"), (F.sum("s") / F.sum("n")).alias("mean_temperature")))


def daily_counts(readings: DataFrame, ts: str = "msg_ts") -> DataFrame:
    """Per UTC day and station: readings and hot readings."""
    return (readings.groupBy(utc_day(F.col(ts)).alias("day"), "station")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(is_hot(F.col("temperature"))).alias("hot_readings")))


def last_seen(readings: DataFrame, latest_ts, ts: str = "msg_ts") -> DataFrame:
    """First and last create time per station, and hours since ``latest_ts``."""
    per = readings.groupBy("station").agg(F.count(F.lit(1)).alias("readings"),
                                          F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    silent = (F.unix_micros(latest_ts) - F.unix_micros(F.col("last_ts"))) / F.lit(float(HOUR_MICROS))
    return per.withColumn("silent_hours", silent)


def outage_sessions(readings: DataFrame, gap_hours: float = 6.0, ts: str = "msg_ts") -> DataFrame:
    """Sessions of reporting separated by silences longer than ``gap_hours``.

    A gap longer than one hour cannot lie inside one hour, so sessions are
    found on the hourly summary (first, last and count per station-hour):
    a session starts at an hour whose first reading follows the previous
    non-empty hour's last reading by more than the gap.
    """
    hourly = (readings.groupBy("station", hour_start(F.col(ts)).alias("hour"))
              .agg(F.min(ts).alias("first"), F.max(ts).alias("last"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("station").orderBy("hour")
    gap = F.unix_micros(F.col("first")) - F.unix_micros(F.lag("last").over(w))
    starts = hourly.withColumn("_start", F.when(gap.isNull() | (gap > F.lit(int(gap_hours * HOUR_MICROS))), 1)
                               .otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("station", "_session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("n").alias("readings"))
            .select("station", "session_start", "session_end", "readings"))


def hot_spells(readings: DataFrame) -> DataFrame:
    """Unbroken runs of hot readings per station, in order of create time, partition and offset.

    The number of other readings before a hot one names its spell.  It is
    counted in blocks of one minute, so a busy station is spread over many tasks.
    """
    order = ["msg_ts", "partition_id", "msg_offset"]
    t = F.col("temperature")
    marked = readings.select("station", "temperature", *order, (~is_hot(t)).cast("long").alias("_other"))
    spells = with_running(marked, ["station"], order, minute_bucket(), sums={"_spell": F.col("_other")})
    return (spells.where(is_hot(t)).groupBy("station", "_spell")
            .agg(F.min(F.struct(*order)).alias("_first"), F.max("msg_ts").alias("spell_end"),
                 F.count(F.lit(1)).alias("readings"), F.max(celsius_to_fahrenheit(t)).alias("peak_temperature"))
            .select("_first.partition_id", "_first.msg_offset", "station", F.col("_first.msg_ts").alias("spell_start"),
                    "spell_end", "readings", "peak_temperature"))


def gapless_hours(hourly: DataFrame) -> DataFrame:
    """Add the silent hours between a station's first and last hour, on the line between their neighbours.

    ``hourly`` holds ``station, hour, readings, mean_celsius``, one row per
    station and hour with readings; added rows have no readings and ``filled``.
    """
    w = Window.partitionBy("station").orderBy("hour")
    hours = F.floor((F.unix_micros(F.lead("hour").over(w)) - F.unix_micros("hour")) / HOUR_MICROS)
    spans = hourly.select("*", F.coalesce(hours, F.lit(1)).alias("_hours"), F.lead("mean_celsius").over(w).alias("_next"))
    steps = spans.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_hours") - 1)).alias("_step"))
    this, after, filled = F.col("mean_celsius"), F.col("_next"), F.col("_step") > 0
    share = F.col("_step") / F.col("_hours")
    # Rounding may not carry a value past either of its neighbours.
    line = F.least(F.greatest(this * (1 - share) + after * share, F.least(this, after)), F.greatest(this, after))
    return steps.select(
        "station", F.timestamp_micros(F.unix_micros("hour") + F.col("_step") * HOUR_MICROS).alias("hour"),
        F.when(filled, 0).otherwise(F.col("readings")).alias("readings"),
        F.when(filled, line).otherwise(this).alias("mean_celsius"), filled.alias("filled"))
