"""SimHash near-duplicate groups by bit-sliced comparison.

A document's 64-bit fingerprint takes, bit by bit, the majority over the
XXH64 values of its word shingles.  Fingerprints at most ``radius`` bits apart
are linked.  Candidates agree on some of the fingerprint's bit blocks (with
``radius`` differing bits spread over ``radius + 2`` blocks, two are always
untouched), and within a bucket all distances are counted at once on bit
planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.common import ASCII_LOWER, id_and_text, runs_in_tasks, stored, utf8_values
from thermoflow.operators.components import connected_components

SHINGLE_SEED = 42
SHINGLES_AT_ONCE = 1 << 20
# Fingerprints of one bucket compared in one piece; larger buckets are cut and their pieces meet two by two.
PIECE = 20_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text; zero when it has no words."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    ends = ends[size - 1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = b"".join([digest(joined[s:e], SHINGLE_SEED)
                           for s, e in zip(starts[part].tolist(), ends[part].tolist())])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """One row per document: ``id`` and ``print``, the fingerprint as a signed long."""
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8_values(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    return id_and_text(docs, id_col, text_col).mapInArrow(work, "id long, print long")


class Planes:
    """Fingerprints stored as 64 rows of bits, one bit per fingerprint in each row."""

    def __init__(self, prints: np.ndarray):
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
        padded = np.zeros((64, (len(prints) // 64 + 2) * 64), np.uint8)
        padded[:, : len(prints)] = bits
        self.rows = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
        self.size = len(prints)

    def near(self, lag: int, wanted: np.ndarray, radius: int) -> np.ndarray:
        """Positions ``i`` in ``wanted`` whose fingerprint is within ``radius`` bits of that at ``i + lag``.

        Each plane's differences are added to bitwise counters, 64 pairs in a
        machine word; words in which every pair is already too far are dropped
        along the way.
        """
        mask = np.zeros(self.rows.shape[1] * 64, np.uint8)
        mask[wanted] = 1
        alive = np.packbits(mask, bitorder="little").view(np.uint64)
        words = np.flatnonzero(alive)
        alive = alive[words]
        jump, shift = divmod(lag, 64)
        last = self.rows.shape[1] - 1
        right, over = np.minimum(words + jump, last), np.minimum(words + jump + 1, last)
        depth = (radius + 1).bit_length()
        counters = np.zeros((depth, len(words)), np.uint64)
        beyond = np.zeros(len(words), np.uint64)
        for plane in range(64):
            row = self.rows[plane]
            other = row[right]
            if shift:
                other = (other >> np.uint64(shift)) | (row[over] << np.uint64(64 - shift))
            carry = row[words] ^ other
            for level in range(depth):
                counters[level], carry = counters[level] ^ carry, counters[level] & carry
            beyond |= carry
            if plane % 8 == 7:
                alive &= ~(beyond | _above(counters, radius))
                if not alive.all():
                    keep = np.flatnonzero(alive)
                    words, right, over, alive = words[keep], right[keep], over[keep], alive[keep]
                    counters, beyond = counters[:, keep], beyond[keep]
                    if not len(words):
                        break
        found = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        word, bit = np.nonzero(found)
        return words[word] * 64 + bit


def _above(counters: np.ndarray, radius: int) -> np.ndarray:
    """Bits whose counter, read over its levels, exceeds ``radius``."""
    above = np.zeros(counters.shape[1], np.uint64)
    equal = ~above
    for level in reversed(range(len(counters))):
        if radius >> level & 1:
            equal &= counters[level]
        else:
            above |= equal & counters[level]
            equal &= ~counters[level]
    return above


def spanning_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect all fingerprints linked within equal ``keys`` (sorted).

    Pairs at distance 1, 2, ... in the sorted order are compared together over
    all buckets.  Only links between groups not yet joined are kept, so the
    result has fewer rows than the input however dense a bucket is.
    """
    parent = np.arange(len(keys))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    left, right = [], []
    change = np.flatnonzero(np.diff(keys)) + 1
    bounds = np.concatenate([[0], change, [len(keys)]])
    rest = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(keys))  # rows of the bucket from here on
    index = np.flatnonzero(np.repeat(np.diff(bounds), np.diff(bounds)) > 1)
    planes, lag = Planes(prints[index]), 1
    while True:
        wanted = np.flatnonzero(rest[index] > lag)
        if not len(wanted):
            return np.array(left, np.int64), np.array(right, np.int64)
        if len(index) > 1024 and 4 * len(wanted) < len(index) and lag > 8:  # most buckets are done: keep the long ones
            heads = index[wanted]
            size = np.repeat(np.diff(bounds), np.diff(bounds))
            index = index[size[index] > lag]
            planes, wanted = Planes(prints[index]), np.searchsorted(index, heads)
        near = planes.near(lag, wanted, radius)
        a, b = index[near], index[near + lag]
        if len(a):
            tops = parent
            while not np.array_equal(tops, tops[tops]):
                tops = tops[tops]
            parent = tops.copy()
            for i, j in zip(*(x[tops[a] != tops[b]].tolist() for x in (a, b))):
                p, q = root(i), root(j)
                if p != q:
                    parent[max(p, q)] = min(p, q)
                    left.append(i)
                    right.append(j)
        lag += 1


def block_masks(radius: int) -> list[int]:
    """Bit masks of every pair of blocks when 64 bits are cut into ``radius + 2`` blocks."""
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def in_pieces(keyed: DataFrame) -> DataFrame:
    """``keyed`` with new keys, so that any two rows of one key still meet but no key has many more than two pieces' rows."""
    large = keyed.groupBy("key").count().where(F.col("count") > PIECE).select(
        "key", F.ceil(F.col("count") / PIECE).alias("pieces"))
    cut = keyed.join(large, "key", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1))).withColumn(
        "piece", F.pmod(F.xxhash64("print"), F.col("pieces")))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    return met.select(F.when(F.col("pieces") == 1, F.col("key")).otherwise(
        F.xxhash64("key", F.least("piece", "other"), F.greatest("piece", "other"))).alias("key"), "print", "rep")


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``u``, ``v`` between representatives of distinct fingerprints (``print``, ``rep``).

    Enough links to connect every group; not all pairs.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius)]
    keyed = prints.select(
        "print", "rep", F.explode(F.array(*[
            F.struct(F.lit(i).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(masks)])).alias("key"),
    ).select(F.xxhash64("key.t", "key.bits").alias("key"), "print", "rep")

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        key, bits, rep = (table.column(c).to_numpy() for c in ("key", "print", "rep"))
        order = np.argsort(key, kind="stable")
        a, b = spanning_links(key[order], bits[order].view(np.uint64), radius)
        yield pa.RecordBatch.from_arrays([pa.array(rep[order][a]), pa.array(rep[order][b])], ["u", "v"])

    return in_pieces(keyed).repartition("key").mapInArrow(work, "u long, v long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Words are runs without ASCII white space, A-Z lower-cased; a text of fewer
    words than a shingle is one shingle; a text without words (null, empty)
    has fingerprint zero and is grouped like any other.  Returns one row per
    input row: ``id``, ``fingerprint`` (16 hex digits) and ``component``, the
    smallest id of the group.  Rows with a null id take part in nothing and
    have a null component.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words)
    prints = stored(prints, "simhash-prints")
    distinct = prints.where("id is not null").groupBy("print").agg(F.min("id").alias("rep"))
    groups = connected_components(near_links(distinct, radius))
    labels = distinct.join(groups, distinct.rep == groups.node, "left").select(
        "print", F.coalesce("component", "rep").alias("component"))
    return prints.join(labels, "print", "left").select(
        "id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))
