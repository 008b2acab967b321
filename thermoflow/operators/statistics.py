"""Per-station statistics, sketches and models.

Aggregations use Spark's mergeable aggregates (partial aggregation before
the shuffle): exact ones (min, max, moments, regression), sketches
(HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles, frequent
items for heavy hitters).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.ordered import with_running
from thermoflow.operators.quality import utc_day
from thermoflow.operators.readings import is_hot

INF = float("inf")


def finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def extremes(readings: DataFrame) -> DataFrame:
    """Per station: count and the lowest and highest non-NaN temperature and humidity."""
    t, h = F.col("temperature"), F.col("humidity")
    return readings.groupBy("station").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(F.when(~F.isnan(t), t)).alias("min_celsius"),
        F.max(F.when(~F.isnan(t), t)).alias("max_celsius"),
        F.min(F.when(~F.isnan(h), h)).alias("min_humidity"),
        F.max(F.when(~F.isnan(h), h)).alias("max_humidity"),
    )


def hot_share(readings: DataFrame) -> DataFrame:
    """Per station: readings, hot readings and the hot share."""
    return (readings.groupBy("station")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(is_hot(F.col("temperature"))).alias("hot_readings"))
            .withColumn("hot_share", F.col("hot_readings") / F.col("readings")))


def record_share(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations sending at least ``min_share`` of all readings, with their share."""
    counts = readings.groupBy("station").agg(F.count(F.lit(1)).alias("readings"))
    return (counts.withColumn("share", F.col("readings") / counts.select(F.sum("readings")).scalar())
            .where(F.col("share") >= F.lit(min_share)))


def top_hottest(means: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stations with the highest finite mean temperature (a top-k report)."""
    top = (means.where(finite(F.col("mean_temperature")))
           .orderBy(F.col("mean_temperature").desc(), F.col("count").desc(), F.col("station").asc())
           .limit(n))
    order = [F.col("mean_temperature").desc(), F.col("count").desc(), F.col("station").asc()]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "station", "count", "mean_temperature")


def distinct_stations_daily(readings: DataFrame, rsd: float = 0.02, ts: str = "msg_ts") -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per UTC day."""
    return (readings.groupBy(utc_day(F.col(ts)).alias("day"))
            .agg(F.approx_count_distinct("station", rsd).alias("stations")))


def hot_quantiles(hot: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per station (rank error about 1/accuracy)."""
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (hot.groupBy("station").agg(F.count(F.lit(1)).alias("count"), q.alias("_q"))
            .select("station", "count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def exact_median(hot: DataFrame) -> DataFrame:
    """Exact median per station; the mean of the two middle values when the count is even.

    Equal temperatures are counted first.  Running counts over blocks of one
    degree then find the middle, so a station's temperatures never meet in one task.
    """
    counts = hot.groupBy("station", "temperature").agg(F.count(F.lit(1)).alias("_n"))
    upto = with_running(counts, ["station"], ["temperature"], F.floor("temperature"), sums={"_upto": F.col("_n")})
    totals = counts.groupBy("station").agg(F.sum("_n").alias("count"))
    lower, upper = F.floor((F.col("count") + 1) / 2), F.floor(F.col("count") / 2) + 1
    middle = upto.join(totals, "station").where((F.col("_upto") >= lower) & (F.col("_upto") - F.col("_n") < upper))
    return middle.groupBy("station", "count").agg(
        ((F.min("temperature") + F.max("temperature")) / 2).alias("median"))


def heavy_hitters(readings: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Stations sending about ``share`` or more of all readings, found in one pass.

    A frequent-items sketch follows ``tracked`` stations per task and merges.
    Its estimates are off by well below a tenth of the threshold, and stations
    are kept from three quarters of it on: that keeps every station above the
    threshold and none below half of it.
    """
    most = int(2 / share)
    found = readings.agg(F.count(F.lit(1)).alias("total"),
                         F.expr(f"approx_top_k(station, {most}, {tracked})").alias("top"))
    return (found.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.lit(0.75 * share) * F.col("total"))
            .select(F.col("t.item").alias("station"), F.col("t.count").alias("readings_estimate")))


def anomalies(readings: DataFrame, z_limit: float = 4.0, keep: list[str] | None = None) -> DataFrame:
    """Readings more than ``z_limit`` population standard deviations from their station's mean.

    The per-station statistics table has one row per station; Spark joins it
    back by broadcast when its measured size allows and otherwise by a
    skew-aware sort-merge join.
    """
    keep = keep or []
    fin = readings.where(finite(F.col("temperature")))
    stats = fin.groupBy("station").agg(F.avg("temperature").alias("_mean"), F.stddev_pop("temperature").alias("_sd"))
    z = (F.col("temperature") - F.col("_mean")) / F.col("_sd")
    return (fin.join(stats.where(F.col("_sd") > 0), "station")
            .select(*keep, "station", "temperature", z.alias("z"))
            .where(F.abs(F.col("z")) > F.lit(z_limit)))


def humidity_regression(readings: DataFrame, min_n: int = 3) -> DataFrame:
    """Least-squares line humidity = intercept + slope * temperature per station."""
    fin = readings.where(finite(F.col("temperature")) & finite(F.col("humidity")))
    y, x = F.col("humidity"), F.col("temperature")
    return (fin.groupBy("station").agg(
                F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("_vx"),
                F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                F.regr_r2(y, x).alias("r2"))
            .where((F.col("n") >= min_n) & (F.col("_vx") > 0))
            .select("station", "n", "slope", "intercept", "r2"))
