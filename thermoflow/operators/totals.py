"""Per-station totals, means and the published summary sentences.

Totals are ``count``, the sum of Fahrenheit temperatures and the sum of
humidities of a station's hot readings.  They are built with Spark's partial
and final hash aggregation: each task folds its rows per station before the
shuffle, so a station sending a third of all records costs one small row per
task, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import summary_sentence

# Exact sums: each value is rounded to six decimals and summed as a decimal.
EXACT_TYPE = "decimal(38,6)"
# Larger values are whole multiples of a power of two; each band of ten powers is summed in its own unit.
BAND_START, BAND_BITS = 69, 10


def _band(value: Column) -> Column:
    """0 for values that fit the decimal type, else the band of the value's magnitude."""
    large = F.floor((F.log2(F.abs(value)) - BAND_START) / BAND_BITS) + 1
    return F.when(F.abs(value).between(2.0 ** BAND_START, 1.7976931348623157e308), F.greatest(F.lit(1), large)) \
        .otherwise(0).cast("int")


def _unit(band: Column) -> Column:
    """The power of two that all values of a band are multiples of."""
    return F.pow(F.lit(2.0), (band - 1) * BAND_BITS + BAND_START - 53)


def _exact_parts(name: str) -> list[Column]:
    value, band = F.col(name), F.col(f"_band_{name}")
    finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
    return [
        F.sum(F.when(finite, F.when(band == 0, value.cast("decimal(28,6)")).otherwise(
            (value / _unit(band)).cast("long").cast("decimal(28,6)")))).cast(EXACT_TYPE).alias(f"_sum_{name}"),
        # NaN, or infinities of either sign, decide the sum on their own and add up in any order.
        F.sum(F.when(~finite, value)).alias(f"_special_{name}"),
    ]


def _exact_total(name: str) -> Column:
    """The exact sum as a double: bands are added from the largest down, so row order plays no part."""
    band, part = F.col(f"_band_{name}"), F.col(f"_sum_{name}")
    small = F.coalesce(F.sum(F.when(band == 0, part)).cast("double"), F.lit(0.0))
    large = F.array_sort(F.collect_list(F.when(band > 0, F.struct((-band).alias("b"), part.alias("s")))))
    total = F.aggregate(large, F.lit(0.0), lambda sum_, x: sum_ + x["s"].cast("double") * _unit(-x["b"])) + small
    return F.coalesce(F.sum(f"_special_{name}"), total)


def station_totals(hot: DataFrame, exact: bool = False, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Count, temperature sum and humidity sum per station.

    ``exact=False`` adds doubles, the station job's own arithmetic (order may
    change the last bits).  ``exact=True`` gives order-independent sums.
    """
    if not exact:
        return hot.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("temperature").alias("temperatures"),
            F.sum("humidity").alias("humidities"),
        )
    measures = ("temperature", "humidity")
    banded = hot.withColumns({f"_band_{m}": _band(F.col(m)) for m in measures})
    parts = banded.groupBy(*keys, *(f"_band_{m}" for m in measures)).agg(
        F.count(F.lit(1)).alias("count"), *(p for m in measures for p in _exact_parts(m)))
    return parts.groupBy(*keys).agg(F.sum("count").alias("count"), _exact_total("temperature").alias("temperatures"),
                                    _exact_total("humidity").alias("humidities"))


def station_means(totals: DataFrame, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Each sum divided by the count (count is at least 1 for every row)."""
    return totals.select(
        *keys, "count",
        (F.col("temperatures") / F.col("count")).alias("mean_temperature"),
        (F.col("humidities") / F.col("count")).alias("mean_humidity"),
    )


def station_summaries(means: DataFrame) -> DataFrame:
    """The published feed: key = station, value = the summary sentence."""
    return means.select(
        F.col("station").alias("key"),
        summary_sentence(F.col("station"), F.col("mean_temperature"), F.col("mean_humidity")).alias("value"),
    )


def summaries_from_totals(totals: DataFrame) -> DataFrame:
    """Shortcut for ``station_summaries(station_means(totals))``."""
    return station_summaries(station_means(totals))


def add_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two totals tables by station: counts and sums add; a missing side adds zero.

    A NaN on either side keeps the sum NaN.  Implemented as union plus
    aggregation (partial aggregation before the shuffle), never a join.
    """
    cols = ["station", "count", "temperatures", "humidities"]
    return (left.select(*cols).unionByName(right.select(*cols))
            .groupBy("station")
            .agg(F.sum("count").alias("count"), F.sum("temperatures").alias("temperatures"),
                 F.sum("humidities").alias("humidities")))
