"""Order-dependent operators that never put a whole key into one task.

A running total per station, or the previous offset of a topic partition,
is naturally a window ``partitionBy(key).orderBy(...)``.  Spark evaluates
such a window with all rows of one key in one task, which breaks when one
station or partition holds a third of all records.

These helpers split each key's order into *buckets*: a caller-chosen column
that never decreases along the order (a minute of the create time, a block
of offsets).  Rows are windowed per ``(key, bucket)``, whose size is bounded
by the bucket width, while a small per-bucket summary table (one row per key
and bucket) carries what earlier buckets contribute.  The summary is joined
back on ``(key, bucket)``; the big side keeps the partitioning of its window,
so the raw rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths: one minute of create time, and 65,536 offsets of one partition.
MINUTE_MICROS = 60_000_000
OFFSET_BLOCK = 65_536


def minute_bucket(ts: str = "msg_ts") -> Column:
    """Minute of a timestamp as a number (time-zone independent)."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MINUTE_MICROS))


def offset_bucket(offset: str = "msg_offset", width: int = OFFSET_BLOCK) -> Column:
    return F.floor(F.col(offset) / F.lit(width))


def with_running(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
                 sums: dict[str, Column] | None = None, maxes: dict[str, Column] | None = None,
                 inclusive: bool = True, block: int | None = None) -> DataFrame:
    """Add running sums and maxima per key along ``order``.

    ``sums`` and ``maxes`` map output names to value columns.  With
    ``inclusive=False`` the current row is excluded (a strict prefix), and the
    first row of a key gets null.  A key's bucket summaries meet in one task;
    where they are too many for that, ``block`` of them at a time are summed up
    in the same way first.
    """
    sums, maxes = sums or {}, maxes or {}
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    upper = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    within = b.select("*", *[F.sum(c).over(w).alias(f"_in_{n}") for n, c in sums.items()],
                      *[F.max(c).over(w).alias(f"_in_{n}") for n, c in maxes.items()])
    per_bucket = b.groupBy(*keys, "_bucket").agg(
        *[F.sum(c).alias(f"_b_{n}") for n, c in sums.items()],
        *[F.max(c).alias(f"_b_{n}") for n, c in maxes.items()])
    if block:
        prior = with_running(per_bucket.withColumnRenamed("_bucket", "_own"), keys, ["_own"], F.floor(F.col("_own") / block),
                             {f"_p_{n}": F.col(f"_b_{n}") for n in sums}, {f"_p_{n}": F.col(f"_b_{n}") for n in maxes},
                             inclusive=False)
        prior = prior.select(*keys, F.col("_own").alias("_bucket"), *[f"_p_{n}" for n in (*sums, *maxes)])
    else:
        wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        prior = per_bucket.select(*keys, "_bucket",
                                  *[F.sum(f"_b_{n}").over(wb).alias(f"_p_{n}") for n in sums],
                                  *[F.max(f"_b_{n}").over(wb).alias(f"_p_{n}") for n in maxes])
    joined = within.join(prior, [*keys, "_bucket"], "left")
    out = [F.col(c) for c in df.columns]
    for n in sums:
        p, i = F.col(f"_p_{n}"), F.col(f"_in_{n}")
        out.append((F.when(p.isNull(), i).when(i.isNull(), p).otherwise(p + i)).alias(n))
    for n in maxes:
        out.append(F.greatest(F.col(f"_p_{n}"), F.col(f"_in_{n}")).alias(n))
    return joined.select(*out)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<col>``: the value at the previous row of the same key along ``order``."""
    keys, cols = list(keys), list(cols)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    within = b.select("*", F.row_number().over(w).alias("_rn"),
                      *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols])
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.struct(*order)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    prior = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_prev"))
    joined = within.join(prior, [*keys, "_bucket"], "left")
    return joined.select(*df.columns, *[
        F.when(F.col("_rn") == 1, F.col(f"_prev.{c}")).otherwise(F.col(f"_in_{c}")).alias(f"prev_{c}")
        for c in cols])
