"""Mixing of sources to target weights, exact to the word.

Every document gets a random key by hashing.  Within a source, documents are
sorted by key in ranges, and prefix sums of their word counts say where the
source's budget ends: documents before that place are taken, the one that
holds it is cut there.  A source whose budget exceeds its size is first taken
whole, as often as it fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.common import runs_in_tasks, stored, utf8_values

# Bytes that separate words: the space and U+0009 to U+000D.
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
BYTES_AT_ONCE = 1 << 22


def word_starts(text: bytes) -> Iterator[np.ndarray]:
    """Where each word begins, a stretch of the text at a time."""
    for at in range(0, len(text), BYTES_AT_ONCE):
        # One byte before the stretch tells whether a word goes on there.
        blank = BLANK[np.frombuffer(text[max(0, at - 1):at + BYTES_AT_ONCE], np.uint8)]
        if not at:
            blank = np.concatenate([[True], blank])
        yield np.flatnonzero(blank[:-1] & ~blank[1:]) + at


def count_words(text: bytes) -> int:
    return sum(map(len, word_starts(text)))


def first_words(text: bytes, words: int) -> bytes:
    """``text`` up to where word number ``words`` (from 0) begins, without the blanks before it."""
    for starts in word_starts(text):
        if words < len(starts):
            return text[:starts[words]].rstrip(b" \t\n\v\f\r")
        words -= len(starts)
    return text


def document_sizes(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """``id``, ``source`` and ``size``, the number of words, of every row."""
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([count_words(t) for t in utf8_values(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("source"), sizes], ["id", "source", "size"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                       F.col(text_col).alias("text")).mapInArrow(work, "id long, source string, size long")


def source_targets(sizes: DataFrame, weights: DataFrame, words: int | None, most_epochs: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the share of ``words`` that each source's weight gives it.

    No target exceeds ``most_epochs`` times the source's size; what a source
    cannot take is shared again among the others by weight.  Each round of this
    reads two sums from the table of sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").cast("string").alias("name"), F.col("weight").cast("decimal(18,6)").alias("weight"))
    shares = stored(totals.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight"),
        (F.col("source_size") * most_epochs).alias("most")), "source-shares")
    if words is None:
        words = shares.agg(F.sum("source_size")).first()[0] or 0
    rate, higher = -1.0, 0.0  # words per unit of weight
    while higher > rate:
        rate = higher
        full = F.col("weight").cast("double") * rate >= F.col("most")
        taken, weight = shares.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (words - (taken or 0)) / float(weight) if weight else rate
    return shares.select("source", "source_size",
                         F.least(F.col("weight").cast("double") * rate, F.col("most").cast("double")).alias("target"))


def mixture(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source",
            text_col: str = "text", words: int | None = None, most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How many words a mix of ``docs`` takes from every document.

    ``weights`` has a ``weight`` of at most six decimals for each ``source``; a
    source without one is left out, and the null source is one like any other.
    The mix has ``words`` words (by default as many as ``docs``), or less if
    the sources with a weight can't give that many.  Returns a row per input
    row: ``id``, ``source``, ``size`` (words; null and empty texts have none),
    ``source_size``, ``target`` (words wanted of the source) and ``taken``,
    which counts repeats.  Over a source, ``taken`` adds up to the rounded
    target.  The choice depends on ids, sizes and ``seed`` only, so reruns
    agree; rows that share an id are chosen one by one.
    """
    sizes = stored(document_sizes(docs, id_col, source_col, text_col), "document-sizes")
    targets = source_targets(sizes, weights, words, most_epochs)
    # Hashed keys are uniform: equal ranges of them hold equal parts of a source, however large it is.
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = sizes.withColumn("key", F.xxhash64(F.lit(seed), "id", "size")).withColumn(
        "range", F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * ranges))
    in_source = Window.partitionBy("source").orderBy("range")
    ends = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size")).withColumn(
        "range_start", F.sum("range_size").over(in_source) - F.col("range_size"))
    ends = ends.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("source").alias("name"), F.col("range").alias("nth"), "range_start", "source_size", "target")
    in_range = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = keyed.withColumn("before", F.sum("size").over(in_range) - F.col("size")).join(
        ends, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("nth")))
    budget = F.round("target").cast("long")
    placed = placed.withColumn("budget", budget).withColumn(
        "epochs", F.expr("budget div greatest(source_size, 1)"))
    rest = F.col("budget") - F.col("epochs") * F.col("source_size") - F.col("range_start") - F.col("before")
    return placed.select("id", "source", "size", "source_size", "target", (
        F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, taken: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix itself: every document as often as ``taken`` says, the last time cut to the words left.

    ``taken`` comes from :func:`mixture`; ids must be unique.  ``epoch`` counts
    a document's copies from 0.
    """
    plan = taken.where("taken > 0").select(F.col("id").alias("__id"), F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    joined = docs.join(plan, docs[id_col] == plan["__id"]).drop("__id")
    epochs = F.sequence(F.lit(0).cast("long"), F.expr("(__taken - 1) div __size"))
    copies = joined.withColumn("epoch", F.explode(epochs)).withColumn(
        "__taken", F.least("__size", F.col("__taken") - F.col("epoch") * F.col("__size")))
    schema = copies.drop("__size", "__taken").schema

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words = (batch.column(c).to_pylist() for c in ("__size", "__taken"))
            texts = [t if w == s else first_words(t, w) for t, s, w in zip(utf8_values(batch.column(text_col)), sizes, words)]
            names = schema.names
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.binary()).cast(pa.string()) if n == text_col else batch.column(n) for n in names], names)

    return copies.mapInArrow(work, schema)
