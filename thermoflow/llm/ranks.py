"""Numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.common import stored


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, each row's number from 0 in its ``group``, and ``size``, the group's rows.

    Rows are range-sorted by group and ``order`` (nulls first), so a group that
    holds most of them is spread over many tasks; only one count per group and
    task is then summed up.  Rows equal in every given column are numbered in
    any order.  ``group`` must not be null.
    """
    keys = [group, *order]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the task's number above 33 bits, and below them the row's number in the task.
    ranged = stored(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                    .withColumn("__at", F.monotonically_increasing_id()), "sorted-rows").withColumn(
        "__block", F.shiftright("__at", 33))
    of_group = Window.partitionBy(group)
    blocks = ranged.groupBy(group, "__block").agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    blocks = blocks.withColumn("size", F.sum("__n").over(of_group)).withColumn(
        "__start", F.sum("__n").over(of_group.orderBy("__block")) - F.col("__n") - F.col("__first")).drop("__n", "__first")
    return ranged.join(blocks, [group, "__block"]).withColumn("place", F.col("__at") + F.col("__start")).drop(
        "__at", "__block", "__start")
