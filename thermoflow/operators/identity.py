"""Which station names belong to one physical station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.components import connected_components
from thermoflow.operators.quality import fold_names


def station_identities(readings: DataFrame) -> DataFrame:
    """Names linked by equal folds or a shared message key, each with its group's most used name.

    ``readings`` holds ``station`` and ``msg_key``.  Names, folds and keys are
    the nodes of one graph, so names that share a key are never paired with
    each other.  A name whose fold is empty stays alone, and null and empty
    keys link nothing.
    """
    pairs = readings.groupBy("station", "msg_key").agg(F.count(F.lit(1)).alias("n"))
    names = pairs.groupBy("station").agg(F.sum("n").alias("readings"))
    folds = names.select("station", fold_names("station").alias("fold")).where("fold != ''")
    keys = (pairs.where(F.octet_length("msg_key") > 0).join(folds.select("station"), "station")
            .select("station", F.concat(F.lit("key "), F.hex("msg_key")).alias("v")))
    name = F.concat(F.lit("name "), F.col("station")).alias("u")
    groups = connected_components(folds.select(name, F.concat(F.lit("fold "), F.col("fold")).alias("v"))
                                  .union(keys.select(name, "v"))).withColumnRenamed("node", "u")
    grouped = names.withColumn("u", name).join(groups, "u", "left").select(
        "station", "readings", F.coalesce("component", "u").alias("component"))
    best = grouped.groupBy("component").agg(
        F.min(F.struct((-F.col("readings")).alias("n"), "station"))["station"].alias("identity"))
    return grouped.join(best, "component").select("station", "identity", "readings")
