"""Models over per-station summaries, trained with Spark ML.

Both models learn from aggregates (one row per station, or per station and
hour), never from a collected sample: the training data shrinks by
aggregation on the executors first, is stored, and Spark ML then iterates
over it as a distributed DataFrame.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.quality import hour_start
from thermoflow.operators.statistics import finite
from thermoflow.sources.store import stored


def climate_clusters(readings: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 1000) -> DataFrame:
    """k-means clusters of stations by mean Celsius temperature and mean humidity.

    Features are standardised; k-means iterates until assignments are
    stable (centre movement below tolerance).  If ``max_iter`` rounds are not
    enough for that, the job fails instead of returning an unsettled assignment.
    """
    fin = readings.where(finite(F.col("temperature")) & finite(F.col("humidity")))
    per = fin.groupBy("station").agg(F.count(F.lit(1)).alias("readings"),
                                     F.avg("temperature").alias("mean_celsius"), F.avg("humidity").alias("mean_humidity"))
    vec = VectorAssembler(inputCols=["mean_celsius", "mean_humidity"], outputCol="_raw").transform(
        stored(per, "station-means"))
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster").fit(scaled)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means has not settled after {max_iter} rounds")
    return (model.transform(scaled)
            .select("station", F.col("cluster").cast("int").alias("cluster"), "readings", "mean_celsius", "mean_humidity"))


def hourly_series(readings: DataFrame, ts: str = "msg_ts") -> DataFrame:
    """Mean Celsius temperature per station and UTC hour, over finite readings."""
    fin = readings.where(finite(F.col("temperature")))
    return (fin.groupBy("station", hour_start(F.col(ts)).alias("hour"))
            .agg(F.avg("temperature").alias("mean_celsius"), F.count(F.lit(1)).alias("readings")))


def forecast_next_hour(readings: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Learn next-hour mean temperature from the last three hourly means and score it.

    The hourly series is windowed per station (one row per hour, so a
    window holds at most the hours of the data).  A linear model is trained
    on the earlier hours and scored on the last ``test_share`` of the time
    span; the persistence forecast (next hour = this hour) is scored alongside.
    """
    hourly = stored(hourly_series(readings), "hourly-means")
    w = Window.partitionBy("station").orderBy("hour")
    gap = F.unix_micros(F.col("hour")) - F.unix_micros(F.lag("hour", 3).over(w))
    feats = (hourly.select("station", "hour", "mean_celsius",
                           F.lag("mean_celsius", 1).over(w).alias("lag1"),
                           F.lag("mean_celsius", 2).over(w).alias("lag2"),
                           F.lag("mean_celsius", 3).over(w).alias("lag3"),
                           gap.alias("_gap"))
             .where(F.col("lag3").isNotNull() & (F.col("_gap") == F.lit(3 * 3_600_000_000))))
    bounds = hourly.select(F.min(F.unix_micros("hour")).alias("lo"), F.max(F.unix_micros("hour")).alias("hi"))
    cut = bounds.select((F.col("hi") - (F.col("hi") - F.col("lo")) * F.lit(test_share)).alias("cut")).scalar()
    assembled = VectorAssembler(inputCols=["lag1", "lag2", "lag3"], outputCol="features").transform(feats)
    train = assembled.where(F.unix_micros("hour") < cut)
    test = assembled.where(F.unix_micros("hour") >= cut)
    model = LinearRegression(featuresCol="features", labelCol="mean_celsius", predictionCol="forecast",
                             regParam=0.0).fit(train)
    scored = model.transform(test)
    err = F.col("forecast") - F.col("mean_celsius")
    naive = F.col("lag1") - F.col("mean_celsius")
    return scored.groupBy("station").agg(
        F.count(F.lit(1)).alias("test_hours"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(naive)).alias("persistence_mae"),
    )
