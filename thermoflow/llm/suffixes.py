"""Suffix order of a block of text by prefix doubling.

Positions are ranked by their first eight bytes.  Two ranks, of a position and
of the one where its ranked bytes end, then rank twice as many bytes, until the
wanted depth is reached.  Only positions that the wanted suffixes lead to are
ranked, and the last order is made one bucket of suffixes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD = 8
BUCKET = 1 << 20


def eight_bytes(text: bytes) -> np.ndarray:
    """The eight bytes from every position on as one number, ordered like the bytes (zeros past the end)."""
    return np.ndarray((len(text),), ">u8", text + bytes(8), 0, (1,))


def doubled(depth: int) -> list[tuple[int, int, set[int]]]:
    """Steps from eight bytes to ``depth``: bytes ranked, distance of the second rank, and where ranks are needed.

    The last are distances from the wanted suffixes.
    """
    steps, width, needed = [], depth, {0}
    while width > WORD:
        half = max(WORD, -(-width // 2))
        steps.append((width, width - half, needed))
        needed = needed | {at + width - half for at in needed}
        width = half
    return [(width, 0, needed), *reversed(steps)]


def suffix_buckets(text: bytes, starts: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """``starts`` in the order of the ``depth`` bytes (over eight) that follow them, one bucket after another.

    Starts with equal following bytes are neighbours within one bucket.
    """
    size = len(text) + depth
    ahead, ranks = eight_bytes(text + bytes(depth)), np.zeros(0, np.uint32)

    def keys(at: np.ndarray, distance: int) -> np.ndarray:
        return ranks[at].astype(np.uint64) << np.uint64(32) | ranks[at + distance] if distance else ahead[at].astype(np.uint64)

    *steps, (_, last, _) = doubled(depth)
    for _, distance, needed in steps:
        marked = np.zeros(size, bool)
        for offset in needed:
            marked[starts + offset] = True
        at = np.flatnonzero(marked)
        key = keys(at, distance)
        order = np.argsort(key)
        key = key[order]
        ranks = np.zeros(size, np.uint32)
        ranks[at[order]] = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]]))
    lead = ranks[starts]
    bucket = ((np.cumsum(np.bincount(lead)) - 1) // BUCKET)[lead]
    for number in range(bucket.max(initial=-1) + 1):
        own = starts[bucket == number]
        yield own[np.argsort(keys(own, last))]
