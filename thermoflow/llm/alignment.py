"""Alignment of two tokenizers over a corpus.

Each text is encoded by both.  Where tokens of both end at one byte, the text
is cut into groups; a token of one and a token of the other that share a byte
are linked.  How often each pair of ids is linked in the whole corpus tells
which token of one vocabulary stands for which of the other.

A long text is cut into byte ranges that are encoded in different tasks; their
fragments (see :mod:`thermoflow.llm.fragments`) are joined in a tree.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from thermoflow.llm.common import id_and_text, runs_in_tasks, stored
from thermoflow.llm.fragments import ID_BITS, PAIR_BITS, Fragment, GroupWriter, Run, at_cut

# Both tokenizers begin a new token at a space before one of these bytes, unless a space precedes it.
WORD_START = re.compile(rb"(?<=[^ ]) (?=[\x21-\x7e\xc3-\xdf\xe4-\xed\xf0-\xf4])")
OTHER_SPACE = re.compile(rb" (?![\x21-\x7e\xc3-\xdf\xe4-\xed\xf0-\xf4])|^ ")
REMEMBERED = 250_000
WORDS_AT_ONCE, WORDS_JOINED = 8000, 32
TEXTS_AT_ONCE = 100
# Texts are cut into ranges of this size if there is a word's start this near on both sides.
RANGE_BYTES, REACH = 1 << 16, 1 << 12
# Text whose links are counted together.
BLOCK_BYTES = 1 << 21
# Neighbouring fragments that one row joins.
JOINED = 16
SPACE_MARK = "▁"

LONG, LONGS = pa.int64(), pa.list_(pa.int64())
# Closed groups of one text, or of a part of a long one (then with ``doc``).
RUN = pa.struct([*((c, LONG) for c in ("id", "doc", "end", "n_a", "n_b", "n_groups", "n_links")), ("groups", pa.binary()), ("sha256", pa.string())])
# Open tokens around one range of a long text.
FRAGMENT = pa.struct([("doc", LONG), ("id", LONG), ("at", LONG), ("cut", pa.bool_()),
                      *((c, LONGS) for c in ("head_a", "head_b", "tail_a", "tail_b"))])
BLOCK = pa.schema([("pairs", LONGS), ("times", LONGS), ("links", pa.binary()), ("runs", pa.list_(RUN)), ("fragments", pa.list_(FRAGMENT))])


class Aligner(GroupWriter):
    """Encodes words by a byte-level BPE (``a``) and by SentencePiece (``b``), each distinct word once."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # Every core has a task of its own, so more threads would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        # Byte-level BPE writes printable bytes as themselves and the others, in order, as U+0100 and on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        names = {i: t for t, i in self.a.get_vocab().items()}
        self.a_bytes = [bytes(byte_of.get(c, 32) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        super().__init__(max(len(self.a_bytes), len(self.b_bytes)))
        self.known: dict[bytes, tuple[bytes, bytes, int, int] | None] = {}

    def encoded(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends of both tokenizers' tokens over ``texts``, each with a space before it; None if bytes differ."""
        strings = [t.decode(errors="replace") for t in texts]
        first = self.a.encode_batch_fast([" " + t for t in strings], add_special_tokens=False)
        sides = [list(chain.from_iterable(ids)) for ids in ((e.ids for e in first), self.b.encode(strings, num_threads=1))]
        whole = b" ".join([b"", *texts])
        if any(b"".join(map(size.__getitem__, ids)) != whole for ids, size in zip(sides, (self.a_bytes, self.b_bytes))):
            return None
        a, b = (np.array(ids, np.int64) for ids in sides)
        return a, np.cumsum(self.a_sizes[a]), b, np.cumsum(self.b_sizes[b])

    def learn(self, words: Iterable[bytes]) -> None:
        """Remember what :meth:`run` needs of each word."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = list({w for w in words if w not in self.known})
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at:at + WORDS_AT_ONCE]
            # Words are encoded some together, which is faster, and told apart by where they end.
            found = self.encoded([b" ".join(part[i:i + WORDS_JOINED]) for i in range(0, len(part), WORDS_JOINED)])
            if found is None:
                self.known.update((w, None) for w in part if self.encoded([w]) is None)
                part = [w for w in part if w not in self.known]
                found = self.encoded(part)
            if not part:
                continue
            names, links, count = self.aligned(*found)
            ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
            to_a, to_b = (np.searchsorted(e, ends, side="right") for e in (found[1], found[3]))
            to, end = (to_a + to_b).tolist(), (8 * np.cumsum(count)[to_a - 1]).tolist()
            packed, n_a, n_b = links.tobytes(), np.diff(to_a, prepend=0).tolist(), np.diff(to_b, prepend=0).tolist()
            self.known.update(zip(part, zip([b"".join(names[i:j]) for i, j in zip([0, *to], to)],
                                            [packed[i:j] for i, j in zip([0, *end], end)], n_a, n_b)))

    def run(self, words: list[bytes], end: int) -> Run | None:
        """The groups of whole words; None if a word can't be told from its tokens."""
        found = list(map(self.known.get, words, repeat(())))
        if () in found:
            self.learn(words)
            found = list(map(self.known.get, words))
        if None in found:
            return None
        groups, links, n_a, n_b = zip(*found)
        return Run(end, b"".join(groups), b"".join(links), sum(n_a), sum(n_b))

    def range_fragment(self, text: bytes, start: int, low: int, high: int) -> Fragment:
        """The fragment of the tokens that end behind ``low`` and up to ``high``; the space before ``text`` is at ``start``."""
        found, whole, at = at_cut() if low == 0 else Fragment(), [], start

        def add_whole() -> None:
            nonlocal found, whole
            if whole:
                found, whole = self.joined(found, Fragment(runs=[self.run(whole, at)], tail=([], []))), []

        for word in words_of(text):
            end = at + 1 + len(word)
            if low <= at and end <= high:
                whole.append(word)
            else:
                add_whole()
                a, a_ends, b, b_ends = self.encoded([word])
                sides = [[e << ID_BITS | i for e, i in zip((ends + at).tolist(), ids.tolist()) if low < e <= high]
                         for ids, ends in ((a, a_ends), (b, b_ends))]
                found = self.joined(found, self.fragment(*sides))
            at = end
        add_whole()
        return found


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The process's aligner, which later tasks of a Python worker find warm."""
    return Aligner(a_path, b_path)


def words_of(text: bytes) -> list[bytes]:
    """``text`` cut at the spaces where words start."""
    return WORD_START.split(text) if OTHER_SPACE.search(text) else text.split(b" ")


def byte_ranges(text: bytes, size: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Ranges of about ``size`` bytes: where the piece begins, the range's bounds, and the whole words around it.

    Places count from a space put before ``text``, which is left out of the
    pieces like that before any other word.  No bound lies in a word too long to be read by both of its sides.
    """
    text = b" " + text
    bounds = [(0, 0, 0)]
    for at in range(size, len(text), size):
        before = [m.start() for m in WORD_START.finditer(text, at - min(size, REACH), at)]
        after = WORD_START.search(text, at, at + REACH)
        if before and after:
            bounds.append((before[-1], at, after.start()))
    for (start, low, _), (_, high, end) in zip(bounds, [*bounds[1:], (len(text),) * 3]):
        yield start, low, high, text[start + 1:end]


def block(runs: list[tuple[int | None, int | None, Run]], fragments: list[dict], keep_groups: bool) -> pa.RecordBatch:
    """Runs as one row, with every linked pair listed once and the links as places in that list."""
    links = np.frombuffer(b"".join(r.links for *_, r in runs), "<i8")
    pairs, place, times = np.unique(links, return_inverse=True, return_counts=True)
    place = place.astype("<u2" if len(pairs) <= 1 << 16 else "<u4")
    rows = [{"id": key, "doc": doc, "end": r.end, "n_a": r.n_a, "n_b": r.n_b, "n_groups": r.groups.count(b";"),
             "n_links": len(r.links) // 8, "groups": r.groups[:-1] if keep_groups or doc is not None else None,
             "sha256": hashlib.sha256(r.groups[:-1]).hexdigest() if r.groups else ""} for key, doc, r in runs]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(
        (pairs, times, place.tobytes(), rows, fragments), BLOCK)], schema=BLOCK)


def open_row(found: Fragment, doc: int, key: int | None, at: int) -> dict:
    tail = found.tail or (None, None)
    return {"doc": doc, "id": key, "at": at, "cut": found.tail is not None, "head_a": found.head[0], "head_b": found.head[1],
            "tail_a": tail[0], "tail_b": tail[1]}


def stored_blocks(blocks: DataFrame, step: int) -> DataFrame:
    """Rows of ``BLOCK``, each named by the step it comes from and its number there."""
    return stored(blocks.withColumn("block", F.struct(F.lit(step).alias("step"), F.monotonically_increasing_id().alias("nth"))),
                  "aligned-blocks")


def aligned_blocks(pieces: DataFrame, paths: tuple[str, str], keep_groups: bool, step: int) -> DataFrame:
    """Whole texts, or ranges of long ones, aligned and stored in blocks (``BLOCK`` with ``block``, its name).

    ``pieces``: ``id``, ``text`` (bytes) and, null for whole texts, ``doc``,
    ``at``, ``start``, ``low`` and ``high``.
    """
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, runs, fragments, size = aligner(*paths), [], [], 0
        for part in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows = list(zip(*(c.to_pylist() for c in part.columns)))
            words = [words_of(text) if text and doc is None else [] for _, text, doc, *_ in rows]
            tool.learn(chain.from_iterable(words))
            for (key, text, doc, at, start, low, high), own in zip(rows, words):
                if doc is None:
                    runs.append((key, None, (own and tool.run(own, len(text) + 1)) or Run(0, b"", b"", 0, 0)))
                else:
                    found = tool.range_fragment(text, start, low, high)
                    runs += [(key, doc, r) for r in found.runs]
                    fragments.append(open_row(found, doc, key, at))
                size += len(text or b"")
                if size >= BLOCK_BYTES:
                    yield block(runs, fragments, keep_groups)
                    runs, fragments, size = [], [], 0
        if runs or fragments:
            yield block(runs, fragments, keep_groups)

    return stored_blocks(pieces.select("id", "text", "doc", "at", "start", "low", "high").mapInArrow(work, from_arrow_schema(BLOCK)), step)


def text_ranges(texts: DataFrame) -> DataFrame:
    """Long texts (``id``, ``text``) as rows for :func:`aligned_blocks`, dealt over all tasks.

    A text that holds the sign which stands for a space in the second
    vocabulary, or is not UTF-8, can't be told from its tokens and gives one
    row without text.
    """
    names = ["id", "text", "doc", "at", "start", "low", "high"]
    kinds = (pa.int64(), pa.binary(), *[pa.int64()] * 5)

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, doc in zip(*(c.to_pylist() for c in batch.columns)):
                rows = [(key, None, None, None, None, None, None)]
                if SPACE_MARK not in text.decode(errors="replace") and text.decode(errors="ignore").encode() == text:
                    rows = [(key, piece, doc, at, start, low, high)
                            for at, (start, low, high, piece) in enumerate(byte_ranges(text, RANGE_BYTES))]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    ranges = texts.select("id", "text", F.monotonically_increasing_id().alias("doc")).mapInArrow(
        work, "id long, text binary, doc long, at long, start long, low long, high long")
    return stored(ranges, "text-ranges").repartition("id", "doc", "at")


def joined_fragments(blocks: DataFrame, paths: tuple[str, str]) -> list[DataFrame]:
    """Blocks of the groups that lie across ranges, found by joining 16 neighbouring fragments at a time."""
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*paths)
        for batch in batches:
            for doc, at, parts in zip(*(c.to_pylist() for c in batch.columns)):
                whole = reduce(tool.joined, [Fragment((p["head_a"], p["head_b"]), [], (p["tail_a"], p["tail_b"]) if p["cut"] else None)
                                             for p in parts])
                key = parts[0]["id"]
                yield block([(key, doc, r) for r in whole.runs], [open_row(whole, doc, key, at)], True)

    found = []
    while True:
        fragments = blocks.select(F.inline("fragments"))
        if not (fragments.agg(F.max("at")).first()[0] or 0):
            return found
        neighbours = fragments.groupBy("doc", F.expr(f"at div {JOINED}").alias("nth")).agg(
            F.array_sort(F.collect_list(F.struct("at", "id", "cut", "head_a", "head_b", "tail_a", "tail_b"))))
        blocks = stored_blocks(neighbours.mapInArrow(work, from_arrow_schema(BLOCK)), 2 + len(found))
        found.append(blocks)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How often each pair is linked: ``pair``, ``n`` and ``best``, whether no other pair of its second id has more."""
    pairs = blocks.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n")))).groupBy("pair").agg(
        F.sum("n").alias("n"))
    pairs = stored(pairs.withColumn("second", F.col("pair").bitwiseAND(F.lit((1 << PAIR_BITS) - 1))), "pair-counts")
    most = pairs.groupBy("second").agg(F.max("n").alias("most"))
    return pairs.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def counted_runs(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Every run with ``n_best`` and ``count_sum`` over its links; a block asks once for each of its pairs."""
    asked = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("place", "n", "best"))).alias("found"))
    names = [f.name for f in RUN]

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # all is encoded, so the words remembered for it make room for the blocks
        for batch in batches:
            for row in range(batch.num_rows):
                links, runs, n, best = (batch.column(c).slice(row, 1) for c in ("links", "runs", "n", "best"))
                runs = runs.flatten()
                place = np.frombuffer(links[0].as_py(), "<u2" if len(n.flatten()) <= 1 << 16 else "<u4")
                ends = np.cumsum(runs.field(names.index("n_links")).to_numpy())
                sums = []
                for values in (best.flatten().to_numpy(zero_copy_only=False), n.flatten().to_numpy()):
                    before = np.concatenate([[0], np.cumsum(values.astype(np.int64)[place] if len(place) else [])]).astype(np.int64)
                    sums.append(pa.array(np.diff(before[np.concatenate([[0], ends])])))
                yield pa.RecordBatch.from_arrays([*runs.flatten(), *sums], [*names, "n_best", "count_sum"])

    return blocks.join(asked, "block", "left").select("links", "runs", F.col("found.n").alias("n"), F.col("found.best").alias("best")).mapInArrow(
        work, from_arrow_schema(pa.schema([*RUN, ("n_best", LONG), ("count_sum", LONG)])))


def whole_texts(runs: DataFrame, keep_groups: bool) -> DataFrame:
    """Runs of long texts put together: counts added, group texts hashed one after another in their order."""
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "sha256"]
    kinds = (*[pa.int64()] * 7, pa.binary(), pa.string())

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums, digest, texts = None, None, None, []

        def finished() -> pa.RecordBatch:
            row = (current[0], *sums.tolist(), b";".join(texts) if keep_groups else None, digest.hexdigest())
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for key, doc, text, *numbers in zip(*(batch.column(c).to_pylist() for c in ("id", "doc", "groups", *names[1:7]))):
                if (key, doc) != current:
                    if current:
                        yield finished()
                    current, sums, digest, texts = (key, doc), np.zeros(6, np.int64), hashlib.sha256(text), []
                else:
                    digest.update(b";" + text)
                sums += numbers
                if keep_groups:
                    texts.append(text)
        if current:
            yield finished()

    return runs.repartition("doc").sortWithinPartitions("doc", "end").mapInArrow(
        work, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups binary, sha256 string")


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                     keep_groups: bool = False) -> DataFrame:
    """Align a byte-level BPE (``a_path``) with a SentencePiece vocabulary (``b_path``) over all ``docs``.

    Texts are encoded without special tokens and after a space, which the
    second tokenizer adds itself.  Returns one row per input row: ``id``,
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping pairs),
    ``n_best`` (links whose pair is the corpus-wide most frequent one of its
    second id, ties included), ``count_sum`` (of the links' pair counts),
    ``sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3`` and, if asked
    for, ``groups`` itself.  Null and empty texts, and texts whose bytes the
    tokens do not give back, have no tokens: zeros and an empty ``sha256``.
    Rows that share an id are separate texts.
    """
    paths = (a_path, b_path)
    texts = id_and_text(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    long = F.coalesce(F.length("text") > RANGE_BYTES, F.lit(False))
    nothing = {c: F.lit(None).cast("long") for c in ("doc", "at", "start", "low", "high")}
    short = aligned_blocks(texts.where(~long).withColumns(nothing), paths, keep_groups, 0)
    ranges = aligned_blocks(text_ranges(texts.where(long)), paths, keep_groups, 1)
    parts = reduce(DataFrame.union, joined_fragments(ranges, paths), ranges)
    counts = stored(pair_counts(short.select("pairs", "times").union(parts.select("pairs", "times"))), "pair-ranks")
    kept = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "sha256"]
    pieces = counted_runs(parts, counts)
    whole = counted_runs(short, counts).select(kept).union(pieces.where("doc is null").select(kept)).union(
        whole_texts(pieces.where("doc is not null"), keep_groups))
    return whole if keep_groups else whole.drop("groups")
