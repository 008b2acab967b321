"""Token counts of the sections of a document, encoded as a whole.

Encoding sections one by one would give other tokens at their edges.  Here
each text is encoded once, the tokens' character spans are joined to the
sections' intervals, and a token that crosses an edge goes to the section that
holds most of its characters, the earlier one if two hold as many.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.common import runs_in_tasks, utf8_values

# How texts are split before byte pairs are merged; belongs to the vocabulary file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern engine gives up on very long white space, so it never sees any.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


class SpanEncoder:
    """Byte-pair tokens of a text as the number of bytes each covers."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]

    def ids(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last blank of a run belongs to what follows it.
            end = run.end() - (run.end() < len(text))
            parts += [self.encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                      np.array(self.encoding._encode_single_piece(text[run.start():end]), np.uint32)]
            at = end
        return np.concatenate([*parts, self.encoding.encode_to_numpy(text[at:], disallowed_special=())])

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character and end of each token; a token may hold only part of a character."""
        ends = np.cumsum(self.sizes[self.ids(text.decode())])
        character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
        starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
        return character[starts], character[ends - 1] + 1


@lru_cache(maxsize=1)
def span_encoder(ranks_path: str) -> SpanEncoder:
    return SpanEncoder(ranks_path)


def line_sections(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Character spans of the lines, each with its line break."""
    characters = np.frombuffer(text, np.uint8)
    characters = characters[(characters & 0xC0) != 0x80]
    breaks = np.flatnonzero(characters == 10) + 1
    return np.concatenate([[0], breaks]), np.concatenate([breaks, [len(characters)]])


def attribute(token_start: np.ndarray, token_end: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Tokens per section; sections ascend and do not overlap, and may leave gaps."""
    first = np.searchsorted(end, token_start, side="right")
    last = np.searchsorted(start, token_end, side="left") - 1
    counts = np.bincount(first[first == last], minlength=len(start))[:len(start)]
    for token in np.flatnonzero(first < last):
        inside = slice(first[token], last[token] + 1)
        held = np.minimum(end[inside], token_end[token]) - np.maximum(start[inside], token_start[token])
        counts[first[token] + held.argmax()] += 1
    return counts


def section_token_counts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                         sections_col: str | None = None) -> DataFrame:
    """Tokens of every section of every document.

    ``sections_col`` holds an array of (start, end) character spans, ascending
    and without overlap; by default the sections are the lines.  Returns
    ``id``, ``section`` (from 0), ``start``, ``end``, ``n_tokens``.  An empty
    or null text has one empty line.  Tokens outside all sections count
    nowhere; null spans count as no sections.
    """
    chosen = F.col(sections_col) if sections_col else F.lit(None)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.transform(chosen.cast("array<struct<start:long,end:long>>"), lambda s: s).alias("sections"))

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = span_encoder(ranks_path)
        for batch in batches:
            given = batch.column("sections").to_pylist() if sections_col else None
            rows: list[tuple] = []
            for row, text in enumerate(utf8_values(batch.column("text"))):
                if given is None:
                    start, end = line_sections(text)
                else:
                    start, end = (np.array([s[k] for s in given[row] or []], np.int64) for k in ("start", "end"))
                counts = attribute(*encoder.spans(text), start, end) if text else np.zeros(len(start), np.int64)
                rows.append((np.full(len(start), row), np.arange(len(start)), start, end, counts))
            if rows:
                row, *columns = map(np.concatenate, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                    ["id", "section", "start", "end", "n_tokens"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(work, f"id {kind}, section long, start long, end long, n_tokens long")
