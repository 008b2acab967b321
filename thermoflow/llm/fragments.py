"""Alignment of two token streams as a monoid of fragments.

Both streams cover the same bytes.  Offsets where tokens of both end cut them
into groups.  Any byte range of a text yields a fragment: the tokens up to its
first cut, the closed groups behind it and the tokens after its last cut.
Fragments of neighbouring ranges join into that of the whole range, and in
whatever order neighbours are joined, the result is the same.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# A token of an open run is one number: the offset of its end above these bits, its id below.
ID_BITS = 24
PAIR_BITS = 32


@dataclass
class Run:
    """Closed groups that end at ``end``, as text, and every overlapping pair of tokens."""

    end: int
    groups: bytes
    links: bytes
    n_a: int
    n_b: int


@dataclass
class Fragment:
    """Tokens of both streams before the first cut and after the last; without a cut all are in ``head``."""

    head: tuple[list[int], list[int]] = field(default_factory=lambda: ([], []))
    runs: list[Run] = field(default_factory=list)
    tail: tuple[list[int], list[int]] | None = None


def at_cut() -> Fragment:
    """The fragment of no bytes at a place where both streams are known to end."""
    return Fragment(tail=([], []))


class GroupWriter:
    """Writes groups as ``a1,a2|b1;``: ids of the first stream, then of the second."""

    def __init__(self, ids: int):
        self.ids = ids
        self.names = [b"%d%c" % (i, sign) for sign in b",|;" for i in range(ids)]

    def aligned(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Two streams from one cut to another.

        Returns the text of every token in the order of groups, the pairs of
        overlapping tokens (first id above 32 bits), and how many each token of
        the first stream has.
        """
        # A token overlaps those from the first that ends behind its start to the first that ends no earlier than it.
        first = np.searchsorted(b_ends, np.concatenate([[-1], a_ends[:-1]]), side="right")
        count = np.searchsorted(b_ends, a_ends) - first + 1
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        links = np.repeat(a, count) << PAIR_BITS | b[np.repeat(first, count) + nth]
        cuts = a_ends[np.isin(a_ends, b_ends)]
        group_a, group_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        name = np.concatenate([a + self.ids * (a_ends == cuts[group_a]), b + 2 * self.ids * (b_ends == cuts[group_b])])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        return list(map(self.names.__getitem__, name[order].tolist())), links, count

    def closed(self, a: list[int], b: list[int]) -> Run:
        """One group from the open tokens of both streams."""
        (a_ends, a_ids), (b_ends, b_ids) = (np.divmod(np.array(x, np.int64), 1 << ID_BITS) for x in (a, b))
        names, links, _ = self.aligned(a_ids, a_ends, b_ids, b_ends)
        return Run(int(a_ends[-1]), b"".join(names), links.tobytes(), len(a), len(b))

    def fragment(self, a: list[int], b: list[int]) -> Fragment:
        """The fragment of some neighbouring tokens, of which nothing before them is known."""
        cuts = sorted({x >> ID_BITS for x in a} & {x >> ID_BITS for x in b})
        if not cuts:
            return Fragment((a, b))
        last, parts = -1, []
        for cut in [*cuts, None]:
            parts.append(tuple([x for x in side if last < x >> ID_BITS and (cut is None or x >> ID_BITS <= cut)] for side in (a, b)))
            last = cut
        return Fragment(parts[0], [self.closed(*p) for p in parts[1:-1]], parts[-1])

    def joined(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        if left.tail is None:
            return Fragment(tuple(x + y for x, y in zip(left.head, right.head)), right.runs, right.tail)
        between = tuple(x + y for x, y in zip(left.tail, right.head))
        if right.tail is None:
            return Fragment(left.head, left.runs, between)
        return Fragment(left.head, left.runs + ([self.closed(*between)] if between[0] else []) + right.runs, right.tail)
