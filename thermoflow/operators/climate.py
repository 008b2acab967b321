"""How warm stations are over time: heat load, hot stations per hour, level shifts, fair comparisons.

Readings are summed up per station and minute, hour or day before anything is
ordered, so that no task holds all readings of a busy station.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.ordered import minute_bucket
from thermoflow.operators.quality import HOUR_MICROS, hour_start, utc_day
from thermoflow.operators.readings import DEFAULT_THRESHOLD, is_hot
from thermoflow.operators.statistics import finite
from thermoflow.sources.store import stored

DAY_MICROS = 24 * HOUR_MICROS
ORDER = ["msg_ts", "partition_id", "msg_offset"]


def _stretch(start: Column, end: Column, low: Column, high: Column) -> Column:
    """Day, length and heat of a straight line between two heights over the threshold, within one day.

    Times are in microseconds.  The line is above zero for the positive heights'
    share of both heights, and half their sum high there on average.
    """
    above = F.greatest(low, F.lit(0.0)) / 2 + F.greatest(high, F.lit(0.0)) / 2
    apart = F.abs(low) / 2 + F.abs(high) / 2
    hot = F.when(above > 0, (end - start) * (above / apart)).otherwise(0.0)
    return F.struct(F.floor(start / DAY_MICROS).cast("int").alias("day"), (end - start).alias("known"),
                    hot.alias("hot"), (hot * above).alias("heat"))


def heat_load(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD, gap_hours: float = 6.0) -> DataFrame:
    """Hours and degree-hours above ``threshold`` per station and UTC day.

    Between two readings the temperature follows a straight line; silences of
    more than ``gap_hours`` (at most 24) are unknown time.  Lines within a
    minute are summed up where its readings are ordered; one row per minute then
    links it with the minute before.
    """
    if gap_hours > 24:
        raise ValueError("gap_hours must not exceed 24, as a line may cross one midnight only")
    rows = readings.where(finite(F.col("temperature"))).select(
        "station", minute_bucket().alias("_minute"), F.struct(*ORDER).alias("_place"),
        F.struct(F.unix_micros("msg_ts").alias("at"), (F.col("temperature") - threshold).alias("height")).alias("_now"))
    order = Window.partitionBy("station", "_minute").orderBy("_place")
    lines = rows.withColumn("_before", F.lag("_now").over(order))
    inner = _stretch(F.col("_before.at"), F.col("_now.at"), F.col("_before.height"), F.col("_now.height"))
    minutes = (lines.select("*", inner.alias("_in")).groupBy("station", "_minute").agg(
        F.min_by("_now", "_place").alias("_first"), F.max_by("_now", "_place").alias("_last"),
        *[F.coalesce(F.sum(f"_in.{part}"), F.lit(0)).alias(part) for part in ("known", "hot", "heat")]))
    linked = minutes.withColumn("_before", F.lag("_last").over(Window.partitionBy("station").orderBy("_minute")))

    start, end, low, high = (F.col(c) for c in ("_before.at", "_first.at", "_before.height", "_first.height"))
    midnight = F.floor(end / DAY_MICROS) * DAY_MICROS
    cut = F.greatest(start, midnight)  # the start itself if the line stays within a day
    share = (cut - start) / (end - start)
    at_cut = low * (1 - share) + high * share
    across = F.when(end - start <= int(gap_hours * HOUR_MICROS),
                    F.array(_stretch(start, cut, low, at_cut), _stretch(cut, end, at_cut, high)))
    own = F.struct(F.floor(F.col("_first.at") / DAY_MICROS).cast("int").alias("day"), "known", "hot", "heat")
    parts = linked.select("station", F.inline(F.concat(F.array(own), F.coalesce(across, F.array()))))
    return (parts.where("known > 0").groupBy("station", F.date_from_unix_date("day").alias("day"))
            .agg(*[(F.sum(part) / float(HOUR_MICROS)).alias(name) for part, name in
                   (("known", "known_hours"), ("hot", "hot_hours"), ("heat", "degree_hours"))]))


def hot_stations(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per UTC hour: stations that reported, stations known so far, and those whose latest reading is hot.

    A station changes the counts only in hours with readings; running sums of
    these changes give the state of every hour, silent ones included.
    """
    hourly = (readings.groupBy("station", hour_start(F.col("msg_ts")).alias("hour"))
              .agg(is_hot(F.max_by("temperature", F.struct(*ORDER)), threshold).cast("long").alias("_hot")))
    before = F.lag("_hot").over(Window.partitionBy("station").orderBy("hour"))
    changes = (hourly.select("hour", before.isNull().cast("long").alias("_new"),
                             (F.col("_hot") - F.coalesce(before, F.lit(0))).alias("_change"))
               .groupBy("hour").agg(F.count(F.lit(1)).alias("reporting"), F.sum("_new").alias("_new"),
                                    F.sum("_change").alias("_change")))
    # One row per hour of data from here on.
    hours = Window.partitionBy().orderBy("hour")
    until = F.coalesce(F.lead("hour").over(hours), F.timestamp_micros(F.unix_micros("hour") + HOUR_MICROS))
    spans = changes.select("hour", "reporting", F.sum("_new").over(hours).alias("known"),
                           F.sum("_change").over(hours).alias("hot"), until.alias("_until"))
    silent = F.floor((F.unix_micros("_until") - F.unix_micros("hour")) / HOUR_MICROS) - 1
    steps = spans.select("*", F.explode(F.sequence(F.lit(0).cast("long"), silent)).alias("_step"))
    return steps.select(F.timestamp_micros(F.unix_micros("hour") + F.col("_step") * HOUR_MICROS).alias("hour"),
                        F.when(F.col("_step") == 0, F.col("reporting")).otherwise(0).alias("reporting"), "known", "hot")


def level_shifts(readings: DataFrame) -> DataFrame:
    """Per station, the day from which on its temperatures differ most from those before.

    ``readings`` holds ``station, day, temperature``.  The split with the least
    squared differences within its sides is the one with the most between their
    means, which counts, means and squared differences per day suffice for.
    """
    t = F.col("temperature")
    daily = (readings.where(finite(t) & F.col("day").isNotNull()).groupBy("station", "day")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(t).alias("_mean"), F.var_pop(t).alias("_var"),
                  F.min(t).alias("_min"), F.max(t).alias("_max")))
    w = Window.partitionBy("station").orderBy("day")
    sides = {"before": w.rowsBetween(Window.unboundedPreceding, -1), "after": w.rowsBetween(0, Window.unboundedFollowing),
             "all": Window.partitionBy("station")}
    n, total = F.col("_n"), F.col("_n") * F.col("_mean")
    split = daily.select("*", *[F.sum(n).over(side).alias(f"readings_{name}") for name, side in sides.items()],
                         *[(F.sum(total).over(side) / F.sum(n).over(side)).alias(f"mean_{name}")
                           for name, side in sides.items()])
    apart = F.col("mean_before") - F.col("mean_after")
    between = F.col("readings_before") * (F.col("readings_after") / F.col("readings_all")) * apart * apart
    spread = n * (F.col("_var") + F.pow(F.col("_mean") - F.col("mean_all"), 2))
    best = F.struct(between.alias("between"), (-F.unix_date("day")).alias("earlier"))
    kept = ["day", "readings_before", "readings_after", "mean_before", "mean_after"]
    per = (split.groupBy("station").agg(
        F.max_by(F.struct(*kept), F.when(F.col("readings_before") > 0, best)).alias("_best"),
        F.max(between).alias("_between"), F.sum(spread).alias("_spread"), F.count(F.lit(1)).alias("_days"),
        (F.min("_min") == F.max("_max")).alias("_equal")).where("_days > 1"))
    explained = F.when(F.col("_equal"), 0.0).otherwise(F.least(F.col("_between") / F.col("_spread"), F.lit(1.0)))
    return per.select("station", F.col("_best.day").alias("shift_day"), *[f"_best.{c}" for c in kept[1:]],
                      explained.alias("explained"))


def hour_effects(links: Iterable[tuple[int, int, float, float]]) -> dict[int, float]:
    """Least-squares effects of hours from their weighted mean differences.

    ``links`` holds two hours, their weight and the weighted sum of differences
    (first minus second).  Hours that no chain of stations compares are solved
    apart; the effects of each such group add up to zero, which makes them the
    smallest possible.
    """
    weights, pulls = np.zeros((24, 24)), np.zeros(24)
    for a, b, weight, difference in links:
        weights[a, b] = weights[b, a] = weight
        pulls[a] += difference
        pulls[b] -= difference
    effects, left = {}, set(range(24))
    while left:
        group, reached = set(), {min(left)}
        while reached:
            group |= reached
            reached = {int(h) for h in np.flatnonzero(weights[list(reached)].sum(axis=0))} - group
        left -= group
        hours = sorted(group)
        system = np.diag(weights[hours].sum(axis=1)) - weights[np.ix_(hours, hours)]
        # The first hour's effect is set to zero to solve the system, then all are centred.
        solved = np.concatenate([[0.0], np.linalg.solve(system[1:, 1:], pulls[hours[1:]])])
        effects |= dict(zip(hours, (solved - solved.mean()).tolist(), strict=True))
    return effects


def hour_adjusted_means(readings: DataFrame) -> DataFrame:
    """Per station, the mean temperature and the mean without the usual effect of the hour of day.

    Each temperature is taken as its station's level plus an effect of the UTC
    hour that all stations share, fitted by least squares.  The effects follow
    from how far two hours differ at the stations that report in both: at most
    276 rows reach the driver, whatever the input.
    """
    hour = F.pmod(F.floor(F.unix_micros("msg_ts") / HOUR_MICROS), F.lit(24)).cast("int")
    hourly = (readings.where(finite(F.col("temperature"))).groupBy("station", hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("mean")))
    per = stored(hourly.groupBy("station").agg(F.sum("n").alias("readings"),
                                               F.collect_list(F.struct("hour", "n", "mean")).alias("hours")), "station-hours")
    pairs = per.select("readings", "hours", F.explode("hours").alias("a")).select("readings", "a", F.explode("hours").alias("b"))
    weight = F.col("a.n") * (F.col("b.n") / F.col("readings"))
    links = (pairs.where("a.hour < b.hour").groupBy("a.hour", "b.hour")
             .agg(F.sum(weight), F.sum(weight * (F.col("a.mean") - F.col("b.mean")))).collect())
    effects = F.array(*[F.lit(effect) for _, effect in sorted(hour_effects(links).items())])

    def mean_of(value) -> Column:
        return F.aggregate("hours", F.lit(0.0), lambda total, h: total + h["n"] * value(h)) / F.col("readings")

    plain = mean_of(lambda h: h["mean"])
    return per.select("station", "readings", plain.alias("plain_mean"),
                      (plain - mean_of(lambda h: F.get(effects, h["hour"]))).alias("adjusted_mean"))
