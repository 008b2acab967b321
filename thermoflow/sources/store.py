"""Write a job's named outputs as Parquet tables and read the result back.

Jobs that must leave tables behind (summaries, quarantine, new state) write
each output once to a fresh folder of one run; the returned DataFrame reads
the stored result, which also cuts the lineage of later work on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.session import new_work_dir


def write_outputs(spark: SparkSession, name: str, outputs: dict[str, DataFrame], result: str,
                  root: str | None = None) -> DataFrame:
    """Write every output to ``<root>/<key>`` and return the stored ``result`` table."""
    root = (root or new_work_dir(spark, name)).rstrip("/")
    for key, df in outputs.items():
        df.write.mode("errorifexists").parquet(f"{root}/{key}")
    return spark.read.parquet(f"{root}/{result}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back, so that later steps do not redo it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
