"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.session import new_work_dir

# Maps A-Z to a-z and leaves every other byte, and so every UTF-8 character, alone.
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


@lru_cache(maxsize=1)
def _send_package(application: str) -> None:
    package = Path(__file__).parent.parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    SparkContext.getOrCreate().addPyFile(archive)


def runs_in_tasks(work: Callable) -> Callable:
    """Mark a function for Spark's Python workers and make sure that they can import this package.

    Workers import it rather than receive copies of its functions, so what a
    module remembers stays warm from task to task.
    """
    _send_package(SparkContext.getOrCreate().applicationId)
    return work


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps start from the stored rows, so a lost executor costs them a
    read and not the whole computation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_values(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8 bytes; null becomes empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [b"" if v is None else v for v in column.cast(kind).to_pylist()]


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator works on, under names of its own."""
    return df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def widened(df: DataFrame, **columns: str) -> T.StructType:
    """The schema of ``df`` with further columns, given by name and type."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(
        ", ".join(f"`{name}` {kind}" for name, kind in columns.items())).fields])


def without(df: DataFrame, names: set[str]) -> DataFrame:
    """``df`` less the columns that an operator is about to add."""
    return df.drop(*[c for c in df.columns if c.lower() in names])
