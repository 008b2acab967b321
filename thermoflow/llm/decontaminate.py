"""Benchmark decontamination by Wu-Manber search for many word windows.

Texts are searched word by word.  A shift table over blocks of two words says
how far the search may jump; where it says zero, the block's bucket names the
windows that end there and each is compared directly.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.common import ASCII_LOWER, runs_in_tasks, utf8_values, widened, without
from thermoflow.session import new_work_dir

# Lower-cases A-Z and turns every byte that no word holds into a space.
WORD_BYTES = bytes(c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in ASCII_LOWER)
# Benchmark items whose windows are searched together; bounds a task's tables.
BLOCK_BYTES = 2 << 20
# Text that is searched for one block after another, if there are several.
HELD_BYTES = 64 << 20


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber tables for the windows of some benchmark items, one set per window length."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        by_length: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if words else 0):
                by_length[size][tuple(words[at:at + size])].add(item)
        self.tables = []
        for size, windows in by_length.items():
            block = min(2, size)
            shifts: dict[tuple, int] = {}
            endings: dict[tuple, list] = defaultdict(list)
            for words, owners in windows.items():
                for end in range(block, size + 1):
                    part = words[end - block:end]
                    shifts[part] = min(shifts.get(part, size), size - end)
                endings[words[-block:]].append((list(words), owners))
            self.tables.append((size, block, shifts, dict(endings)))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Every occurrence as first word, end and the items that hold the window."""
        for size, block, shifts, endings in self.tables:
            farthest, end, last, shift_of = size - block + 1, size, len(words), shifts.get
            while end <= last:
                part = tuple(words[end - block:end])
                shift = shift_of(part, farthest)
                if shift:
                    end += shift
                    continue
                for window, owners in endings[part]:
                    if words[end - size:end] == window:
                        yield end - size, end, owners
                end += 1


@lru_cache(maxsize=1)
def block_search(name: str, window: int) -> WindowSearch:
    """The tables for one block of items, which Spark has copied to every executor; a process holds one at a time."""
    items = pq.read_table(SparkFiles.get(name), partitioning=None)
    return WindowSearch(list(zip(items.column("i").to_pylist(), utf8_values(items.column("t").combine_chunks()))), window)


def shared_blocks(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Store the items (``i``, ``t``) in blocks of about ``block_bytes`` and have Spark copy them to all executors.

    Spark fetches the files itself, so any file system will do, and hands them
    to executors that join later too.  Only their names reach the driver.
    """
    size = benchmark.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    path = new_work_dir(benchmark.sparkSession, "benchmark-items")
    benchmark.repartition(1 + size // block_bytes, "i", "t").write.parquet(path)
    files = benchmark.sparkSession.read.schema(benchmark.schema).parquet(path).inputFiles()
    for file in files:
        benchmark.sparkSession.sparkContext.addFile(file)
    return sorted(file.rpartition("/")[2] for file in files)


def batches_at_once(batches: Iterator[pa.RecordBatch], text_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= text_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def searched(batch: pa.RecordBatch, text_col: str, hits: list[tuple[bytearray, set[str]] | None], search: WindowSearch) -> None:
    """Add to ``hits`` the words of each text that ``search`` finds, as marks, and the items they belong to."""
    for row, text in enumerate(utf8_values(batch.column(text_col))):
        words = words_of(text)
        for start, end, owners in search.find(words):
            if hits[row] is None:
                hits[row] = bytearray(len(words)), set()
            marks, found = hits[row]
            marks[start:end] = b"\1" * (end - start)
            found |= owners


ADDED = {"n_words": "long", "n_hit": "long", "n_items": "long", "items_sha256": "string", "contaminated": "boolean"}


def with_hits(batches: Iterator[pa.RecordBatch], text_col: str, blocks: list[str], window: int) -> Iterator[pa.RecordBatch]:
    """``batches`` with the columns of ``ADDED``.

    If there are several blocks, texts are gathered first, so that each block's
    tables are built once for all of them.
    """
    for held in batches_at_once(batches, HELD_BYTES if len(blocks) > 1 else 0):
        hits = [[None] * batch.num_rows for batch in held]
        for name in blocks:
            search = block_search(name, window)
            for batch, found in zip(held, hits):
                searched(batch, text_col, found, search)
        for batch, found in zip(held, hits):
            n_hit = [h[0].count(1) if h else 0 for h in found]
            items = [sorted(h[1]) if h else [] for h in found]
            columns = [[len(words_of(t)) for t in utf8_values(batch.column(text_col))], n_hit, [len(i) for i in items],
                       [hashlib.sha256(",".join(i).encode()).hexdigest() for i in items], [n > 0 for n in n_hit]]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, k) for c, k in zip(columns, kinds))], [*batch.schema.names, *ADDED])


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the benchmark windows found in each text.

    A window is ``window`` consecutive words of an item, or a whole shorter
    item.  Adds ``n_words``, ``n_hit`` (words inside any occurrence),
    ``n_items``, ``items_sha256`` (of the sorted, comma-joined item ids) and
    ``contaminated``; columns of these names are replaced.  Null and empty
    texts have no words; items without text or id are not searched for; items
    repeated under one id count once.  No row is shuffled: every task goes
    through the benchmark in blocks of about ``block_bytes``.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("i"), F.col(item_text_col).alias("t")).dropna()
    blocks = shared_blocks(items, block_bytes)
    kept = without(docs, set(ADDED))

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return with_hits(batches, text_col, blocks, window)

    return kept.mapInArrow(work, widened(kept, **ADDED))
