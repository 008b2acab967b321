"""Corpus preparation from raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the
stage before it kept.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import decontaminate, packing, repeats, simhash, toxicity
from thermoflow.llm.common import read_table, stored
from thermoflow.llm.queries import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model, score_col="toxicity").where("toxicity < 0.5").drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs)
    return docs.join(groups.where("id != component").select(F.col("id").alias("doc_id")), "doc_id", "left_anti")


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the 50-byte strings of earlier ones.

    Only whole characters go.  Documents of which nothing is left go too; those
    that had no text before stay.
    """
    left = repeats.remove_repeats(docs, kept_col="rest", whole_characters=True).where("n_removed = 0 or n_removed < n_bytes")
    changed = F.col("n_removed") > 0
    return left.withColumn("text", F.when(changed, F.col("rest").cast("string")).otherwise(F.col("text"))).withColumn(
        "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of any benchmark item."""
    return decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark")) \
        .where("not contaminated").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as pieces, each with its token ids, placed in sequences of 4096 tokens."""
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", remove_repeated_strings),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each one's result before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
