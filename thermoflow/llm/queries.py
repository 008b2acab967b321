"""Whole jobs over a folder of corpus tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import alignment, caps, decontaminate, merkle, mixing, packing, repeats, sections, simhash, toxicity, urls, warc
from thermoflow.llm.common import ASCII_LOWER, read_table
from thermoflow.llm.ranks import numbered
from thermoflow.session import new_work_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 4096 tokens; one row per piece."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumnRenamed("id", "doc_id")


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing every 50-byte string of an earlier document leaves of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash over four-word shingles, at most 4 bits apart."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those whose labels the model never sees."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", (toxicity.fold_of("doc_id") == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    return decontaminate.contamination(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark")).drop("text")


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from encoding each document as a whole."""
    counts = sections.section_token_counts(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return counts.withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of equal label linked at a cosine of 0.98 or more; the smallest id of each component is kept."""
    found = caps.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared working folder and read back."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


# Which hosts and paths a crawl keeps.
CRAWL_RULES = [
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl rules allow each page's URL, and which rule decides."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), CRAWL_RULES).drop("url")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, the sources weighing 1, 2 and 3 in turn by name."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    sources = docs.select("source").distinct().select(F.lit("").alias("all"), F.isnull("source").alias("unnamed"), "source")
    weights = numbered(sources, "all", ["unnamed", "source"]).select("source", (1 + F.col("place") % 3).alias("weight"))
    return mixing.mixture(docs, weights).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether the proofs expose texts that were lower-cased.

    A third of the documents, chosen by the checksum of their ids, is checked
    with such a text.
    """
    docs = read_table(spark, tables_dir, "documents")
    letters = [bytes(c for c in range(256) if ASCII_LOWER[c] != c).decode(), bytes(ASCII_LOWER[65:91]).decode()]
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.leaf_digest(*fields, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    claimed = F.when(changed, merkle.leaf_digest(*fields, F.translate("text", *letters))).otherwise(leaf)
    found = merkle.manifest(docs, leaf, claimed).withColumn("folded_root", merkle.folded_root(F.col("claimed"), F.col("proof")))
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece vocabulary overlap in every document."""
    return alignment.align_tokenizers(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"),
    ).withColumnsRenamed({"id": "doc_id", "sha256": "groups_sha256"})
