"""Removal of byte strings that an earlier document already holds.

Every string of ``length`` bytes that also starts in a document with a smaller
id is cut out.  Three steps keep the shuffled data well below the text:

1. Each string of that length has an anchor, the 20 bytes in it with the least
   hash, so copies share it.  Neighbouring strings with one anchor form a
   stretch, and only two hashes per stretch are shuffled, by anchor.  Equal
   stretches are settled at once; anchors found in one document only are done.
2. Where an anchor stands in differing stretches, as at the edges of a copied
   passage, the stretches' text is brought together and a suffix array over it
   finds the equal strings exactly.
3. The removed spans are joined to their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.common import id_and_text, runs_in_tasks, stored, utf8_values, widened, without
from thermoflow.llm.suffixes import eight_bytes, suffix_buckets

# Shorter anchors stand in many unrelated contexts of a large corpus, all of which would be compared.
ANCHOR = 20
BYTES_AT_ONCE = 1 << 21
# Text whose equal stretches are settled before anything is shuffled.
HASHED_AT_ONCE = 1 << 22
# Passages whose suffixes are sorted together; small enough for a processor's cache.
TEXT_AT_ONCE = 1 << 19
# Anchors with more differing stretches than this have each string placed by its own hash.
CROWDED = 2000
SPAN = "id long, start long, end long"


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``length``-byte strings with a common anchor: first and last start, and the anchor's hash."""
    ahead = eight_bytes(text + bytes(ANCHOR)).astype(np.uint64)
    size, wide = len(text), min(ANCHOR, length)
    mixed = ahead[:size] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= (ahead[8:8 + size] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    mixed = (mixed ^ ahead[wide - 8:wide - 8 + size]) * np.uint64(0x9FB21C651E98DF25)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    # The least hash of the anchors within each string; the position in the low bits picks the first.
    least = mixed & ~np.uint64((1 << 24) - 1) | np.arange(len(mixed), dtype=np.uint64)
    places, width = length - wide + 1, 1
    while 2 * width <= places:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = places - width
    least = np.minimum(least[:len(least) - rest], least[rest:])[:len(text) - length + 1]
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], np.diff(anchor) != 0]))
    return first, np.concatenate([first[1:], [len(anchor)]]) - 1, mixed[anchor[first]]


def shared_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Stretches that repeat, or could in part repeat, text of a smaller id.

    Returns ``id``, ``start``, ``end`` and ``anchor``: null where the whole
    stretch is to be removed, else the key under which its text must be
    compared (negative where the anchor is crowded).
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @runs_in_tasks
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), utf8_values(batch.column("text"))):
                for at in range(0, len(text) - length + 1, BYTES_AT_ONCE):
                    part = text[at:at + BYTES_AT_ONCE + length - 1]
                    first, last, anchor = stretches(part, length)
                    content = b"".join([xxhash.xxh3_64_digest(part[s:e])
                                        for s, e in zip(first.tolist(), (last + length).tolist())])
                    held.append((np.full(len(first), key), first + at, (last - first).astype(np.uint8), anchor,
                                 np.frombuffer(content, ">u8").astype(np.uint64)))
                    size += len(part)
                if size >= HASHED_AT_ONCE:
                    yield dealt(held)
                    held, size = [], 0
        if held:
            yield dealt(held)

    def dealt(held: list[tuple]) -> pa.RecordBatch:
        """One row for each target partition, each column packed.

        Of equal stretches only those of the smallest id are compared further;
        the others are settled here, so a passage that stands in most documents
        sends few rows to its anchor's partition.  Settled ones are dealt by id
        and have neither anchor nor content.
        """
        ids, first, width, anchor, content = map(np.concatenate, zip(*held))
        order = np.lexsort((ids, content, anchor))
        new = np.concatenate([[True], (np.diff(anchor[order]) != 0) | (np.diff(content[order]) != 0)])
        copied = np.zeros(len(ids), bool)
        copied[order] = ids[order] > ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        rows = []
        for chosen, deal in ((~copied, anchor), (copied, ids.astype(np.uint64))):
            own = np.flatnonzero(chosen)
            target = (deal[own] % np.uint64(parts)).astype(np.int64)
            own = own[np.argsort(target, kind="stable")]
            cuts = np.searchsorted(np.sort(target), np.arange(parts + 1))
            rows += [(t, ids[o].tobytes(), first[o].astype("<u4").tobytes(), width[o].tobytes(),
                      *((b"", b"") if deal is not anchor else ((anchor[o] >> np.uint64(32)).astype("<u4").tobytes(), content[o].tobytes())))
                     for t in range(parts) if len(o := own[cuts[t]:cuts[t + 1]])]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 5))], names)

    def spans(ids: np.ndarray, first: np.ndarray, width: np.ndarray, key: pa.Array) -> pa.RecordBatch:
        start = first.astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start), pa.array(start + width + length), key],
                                          ["id", "start", "end", "anchor"])

    @runs_in_tasks
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {n: [] for n in names[1:]}
        number = []
        for batch in batches:
            for part, *row in zip(*(batch.column(n).to_pylist() for n in names)):
                if row[-1]:
                    number.append(np.full(len(row[2]), part, np.uint64))
                    for values, value in zip(held.values(), row):
                        values.append(value)
                else:
                    columns = [np.frombuffer(v, k) for v, k in zip(row, ("<i8", "<u4", "u1"))]
                    yield spans(*columns, pa.nulls(len(columns[0]), pa.int64()))
        if not number:
            return
        ids, first, width, anchor, content = (
            np.frombuffer(b"".join(held[n]), k) for n, k in zip(names[1:], ("<i8", "<u4", "u1", "<u4", "<u8")))
        # The partition's number is part of the anchor's hash.
        anchor = np.concatenate(number) << np.uint64(32) | anchor
        order = np.lexsort((ids, content, anchor))
        ids, first, width, anchor, content = (c[order] for c in (ids, first, width, anchor, content))
        new_anchor = np.concatenate([[True], np.diff(anchor) != 0])
        new = new_anchor | np.concatenate([[True], np.diff(content) != 0])
        smallest = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        copied = ids > smallest
        heads, group = np.flatnonzero(new_anchor), np.cumsum(new_anchor) - 1
        kinds = np.add.reduceat(new.astype(np.int64), heads)[group]
        several = (np.minimum.reduceat(ids, heads) < np.maximum.reduceat(ids, heads))[group]
        open_ = ~copied & (kinds > 1) & several
        keep = np.flatnonzero(copied | open_)
        key = np.where(kinds[keep] > CROWDED, -1 - anchor[keep].astype(np.int64), anchor[keep].astype(np.int64))
        yield spans(ids[keep], first[keep], width[keep], pa.array(key, mask=copied[keep]))

    names = ["part", "ids", "first", "width", "anchor", "content"]
    return (docs.mapInArrow(hashed, "part int, ids binary, first binary, width binary, anchor binary, content binary")
            .repartitionById(parts, "part").mapInArrow(compared, SPAN + ", anchor long"))


def removable(passages: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Spans to remove from one block of passages, by the suffix array of their text."""
    texts = utf8_values(passages.column("text").combine_chunks())
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    joined, begins = b"".join(texts), np.cumsum(sizes) - sizes
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), strings)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings) + begins[owner]
    of_start = np.zeros(len(joined), np.int64)
    of_start[starts] = owner
    ids = passages.column("id").to_numpy()
    ahead, removed = eight_bytes(joined + bytes(length)), np.zeros(len(joined) + 1, bool)
    for found in suffix_buckets(joined, starts, length):
        new = np.ones(len(found), bool)
        new[1:] = False
        for offset in [*range(0, length - 8, 8), length - 8]:
            new[1:] |= np.diff(ahead[found + offset].astype(np.uint64)) != 0
        holder = ids[of_start[found]]
        smallest = np.minimum.reduceat(holder, np.flatnonzero(new))[np.cumsum(new) - 1]
        removed[found[holder > smallest]] = True
    at = np.flatnonzero(removed)
    if len(at):
        breaks = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(of_start[at]) != 0)])
        first, last = at[breaks], at[np.concatenate([breaks[1:], [True]])]
        who = of_start[first]
        place = passages.column("start").to_numpy()[who] - begins[who]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[who]), pa.array(first + place), pa.array(last + place + length)], ["id", "start", "end"])


def repeated_strings(passages: DataFrame, length: int) -> DataFrame:
    """Spans of ``passages`` whose ``length``-byte strings also start in one with a smaller id.

    ``passages``: ``id``, ``start`` (place in the document), ``key`` and
    ``text``; equal strings always meet under one key.  Each task goes
    through its passages in blocks of whole keys.
    """
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        key = table.column("key").to_numpy()
        order = np.argsort(key, kind="stable")
        sizes = np.cumsum(pa.compute.binary_length(table.column("text")).to_numpy()[order])
        first = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
        block = (sizes[first] - 1) // TEXT_AT_ONCE
        cuts = first[np.concatenate([[True], np.diff(block) != 0])].tolist()
        for start, end in zip(cuts, [*cuts[1:], len(order)]):
            yield from removable(table.take(pa.array(order[start:end])), length)

    return passages.repartition("key").mapInArrow(work, SPAN)


def passages_of(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of ``wanted`` stretches (``id``, ``start``, ``end``, ``anchor``) as rows for comparison."""
    lists = wanted.groupBy("id").agg(F.collect_list(F.struct("start", "end", "anchor")).alias("wanted"))

    @runs_in_tasks
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("id").to_pylist(), utf8_values(batch.column("text"))
            for row, (key, text) in enumerate(zip(ids, texts)):
                spans = batch.column("wanted").slice(row, 1).flatten()
                rows = []
                for start, end, anchor in zip(*(c.to_pylist() for c in spans.flatten())):
                    if anchor >= 0:
                        rows.append((key, start, anchor, text[start:end]))
                    else:
                        rows += [(key, s, int.from_bytes(xxhash.xxh3_64_digest(t)[:7], "big"), t)
                                 for s in range(start, end - length + 1) for t in [text[s:s + length]]]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["id", "start", "key", "text"])

    return docs.join(lists, "id").mapInArrow(cut, "id long, start long, key long, text binary")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Per document the byte spans to remove: ``id`` and ``spans``, which may overlap."""
    texts = id_and_text(docs, id_col, text_col).where("id is not null and text is not null")
    found = stored(shared_stretches(texts, length), "repeated-stretches")
    whole = found.where("anchor is null").select("id", "start", "end")
    parts = repeated_strings(passages_of(texts, found.where("anchor is not null"), length), length)
    return whole.union(parts).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def runs_to_remove(text: bytes, spans: pa.Array, whole_characters: bool) -> list[tuple[int, int]]:
    """The maximal runs that ``spans`` cover, or only those characters of them that are covered whole."""
    runs: list[list[int]] = []
    start, end = (c.to_numpy() for c in spans.flatten())
    order = np.argsort(start, kind="stable")
    for s, e in zip(start[order].tolist(), end[order].tolist()):
        if runs and s <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], e)
        else:
            runs.append([s, e])
    if whole_characters:
        for run in runs:  # bytes 0x80 to 0xBF go on with a character
            while run[0] < run[1] and text[run[0]] & 0xC0 == 0x80:
                run[0] += 1
            while run[0] < run[1] < len(text) and text[run[1]] & 0xC0 == 0x80:
                run[1] -= 1
    return [(s, e) for s, e in runs if s < e]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   kept_col: str = "kept", whole_characters: bool = False) -> DataFrame:
    """``docs`` with what remains of each text.

    Texts are compared as UTF-8 bytes, and never across documents.  Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept_col``, the remaining bytes; columns of these
    names are replaced.  Null texts count as empty.  Rows with a null id keep
    their whole text; rows that share an id are one document to each other and
    remove nothing from one another, but must hold the same text.  With
    ``whole_characters`` a character goes only if all of its bytes do, so what
    is kept is valid UTF-8.
    """
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string", kept_col: "binary"}
    kept = without(docs, set(added))
    spans = repeated_spans(docs, id_col, text_col, length).select(
        F.col("id").alias("__id"), F.col("spans").alias("__spans"))
    joined = kept.join(spans, kept[id_col] == spans["__id"], "left").drop("__id")

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, listed = [], batch.column("__spans")
            for row, text in enumerate(utf8_values(batch.column(text_col))):
                runs = runs_to_remove(text, listed.slice(row, 1).flatten(), whole_characters) if listed[row].is_valid else []
                ends = [0, *(at for run in runs for at in run), len(text)]
                rest = b"".join([text[s:e] for s, e in zip(ends[::2], ends[1::2])])
                rows.append((len(text), len(text) - len(rest), len(runs), hashlib.sha256(rest).hexdigest(), rest))
            others = [n for n in batch.schema.names if n != "__spans"]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in others), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                [*others, *added])

    return joined.mapInArrow(work, widened(kept, **added))
