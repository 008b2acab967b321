"""Packing documents into fixed-length sequences by a configuration linear program.

The lengths of all pieces form a histogram of at most ``capacity`` bars, which
is all that the planner sees.  Which combinations of lengths to use, and how
often, is a linear program over configurations; multiplicative weights solve
it approximately, with a knapsack dynamic program finding the configurations
of greatest value under the current prices.  Rounding keeps whole uses, fills
the rest sequence by sequence, and the pieces then look up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.common import id_and_text, runs_in_tasks, stored, utf8_values, widened
from thermoflow.llm.tokens import word_encoder

# After how many rounds of pricing a plan is tried.
PRICE_ROUNDS = (4, 16, 64, 256)
# How fast prices answer to demand served, and the share of its demand that a configuration serves at once.
LEARNING_RATE, STEP = 3.0, 0.1
TEXTS_AT_ONCE = 500


@dataclass
class Plan:
    """Where pieces go: pieces of ``length`` ranked ``first`` and on fill ``per`` places in each sequence from ``sequence``."""

    length: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    per: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    sequences: int = 0

    def add(self, config: dict[int, int], times: int, used: np.ndarray) -> None:
        """Use ``config`` (length -> pieces) for ``times`` new sequences."""
        offset = 0
        for length, per in config.items():
            for column, value in zip((self.length, self.first, self.per, self.sequence, self.offset),
                                     (length, int(used[length]), per, self.sequences, offset)):
                column.append(value)
            used[length] += per * times
            offset += per * length
        self.sequences += times


def best_fill(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: for every room the greatest value, and the length to place first (0: none)."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        choice[room] = 0 if choice[room - 1] == 0 else -1
        if fits[room]:
            options = value[room - lengths[:fits[room]]] + prices[:fits[room]]
            best = int(options.argmax())
            if options[best] > value[room]:
                value[room], choice[room] = options[best], lengths[best]
    return value, choice


def best_configuration(choice: np.ndarray, first: int, capacity: int) -> dict[int, int]:
    """The piece of length ``first`` and what :func:`best_fill` puts beside it, as pieces per length."""
    config, room = {first: 1}, capacity - first
    while room > 0 and choice[room]:
        if choice[room] < 0:
            room -= 1
            continue
        config[int(choice[room])] = config.get(int(choice[room]), 0) + 1
        room -= int(choice[room])
    return config


def fractional_plans(counts: np.ndarray) -> Iterator[tuple[float, dict[tuple[tuple[int, int], ...], float]]]:
    """Ever better solutions of the linear program by multiplicative weights, one a round.

    Yields a lower bound on the sequences needed and how often each
    configuration is used.  A length's price is its share of a sequence times a
    weight that falls exponentially with how far its demand is served, so that
    lengths left behind soon lead the next configurations.  Any prices bound
    the program from below: the demand's price over that of the dearest
    configuration.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    demand = counts[lengths].astype(float)
    served, total, bound = np.zeros(len(lengths)), 0.0, 0.0
    uses: dict[tuple[tuple[int, int], ...], float] = {}
    while True:
        done = served / demand
        prices = lengths / capacity * np.exp(-LEARNING_RATE * (done - done.min()))
        value, choice = best_fill(lengths, prices, capacity)
        bound = max(bound, demand @ prices / value[capacity])
        worth = value[capacity - lengths] + prices
        for length in lengths[worth >= 0.999 * worth.max()].tolist():
            config = best_configuration(choice, length, capacity)
            at, pieces = np.searchsorted(lengths, list(config)), np.array(list(config.values()))
            times = STEP * (demand[at] / pieces).min()
            served[at] += times * pieces
            total += times
            key = tuple(sorted(config.items(), reverse=True))
            uses[key] = uses.get(key, 0.0) + times
        yield bound, {config: times * bound / total for config, times in uses.items()}


def fullest(left: np.ndarray, capacity: int) -> dict[int, int]:
    """The longest piece left, and with it the pieces that fill its sequence as far as any choice can.

    Sums reachable with the pieces left are kept as the bits of one number,
    longest lengths first, so that short pieces stay for later sequences.
    """
    lengths = np.flatnonzero(left)[::-1]
    head = int(lengths[0])
    room = capacity - head
    config = {head: 1}
    limit = (1 << room + 1) - 1
    reach, steps = 1, []
    for length in lengths[lengths <= room].tolist():
        spare = min(int(left[length]) - (length == head), room // length)
        for _ in range(spare):
            wider = (reach | reach << length) & limit
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room:
            break
    total = reach.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            config[length] = config.get(length, 0) + 1
            total -= length
    return config


def rounded(counts: np.ndarray, uses: dict[tuple[tuple[int, int], ...], float]) -> Plan:
    """A whole plan from fractional uses: whole uses first, fullest configurations leading, then :func:`fullest`."""
    capacity, plan = len(counts) - 1, Plan()
    left, used = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)

    def use(config: dict[int, int], most: float) -> None:
        times = min(int(most), *(int(left[n]) // k for n, k in config.items()))
        if times:
            plan.add(config, times, used)
            for n, k in config.items():
                left[n] -= k * times

    for config in sorted(uses, key=lambda c: (-sum(n * k for n, k in c), -uses[c])):
        use(dict(config), uses[config])
    while left.any():
        use(fullest(left, capacity), np.iinfo(np.int64).max)
    return plan


def plan_sequences(counts: np.ndarray, rounds: tuple[int, ...] = PRICE_ROUNDS) -> Plan:
    """Place ``counts[length]`` pieces of every length into sequences of ``len(counts) - 1`` tokens.

    The linear program is rounded after each of ``rounds``, until a plan needs
    no more sequences than the program's bound.  Else the best plan is taken, be
    it the one that fills all sequences one by one: where few pieces share a
    length, rounding can cost more than the program gains.
    """
    if not counts.any():
        return Plan()
    plans = []
    for nth, (bound, uses) in enumerate(islice(fractional_plans(counts), rounds[-1]), 1):
        if nth in rounds:
            plans.append(rounded(counts, uses))
            if plans[-1].sequences <= bound + 1 - 1e-6:
                return plans[-1]
    return min([*plans, rounded(counts, {})], key=lambda plan: plan.sequences)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Each document's tokens, ended by ``end_id`` and cut only where longer than ``capacity``.

    One row per piece: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers) and, if asked for,
    the packed ``ids`` themselves.
    """
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names = word_encoder(tokenizer_path), ["id", "piece", "start", "length", "ids_crc32", "ids"]
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(at, TEXTS_AT_ONCE), []
                for key, ids in zip(part.column("id").to_pylist(), encoder.ids(utf8_values(part.column("text")))):
                    packed = ids.tobytes() + end_id.to_bytes(4, "little")
                    for piece, start in enumerate(range(0, len(ids) + 1, capacity)):
                        body = packed[4 * start:4 * (start + capacity)]
                        rows.append((key, piece, start, len(body) // 4, zlib.crc32(body), body if keep_ids else None))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    pieces = id_and_text(docs, id_col, text_col).mapInArrow(
        work, "id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if keep_ids else pieces.drop("ids")


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 in ``rank``.

    Pieces of a length are dealt over many groups, numbered within their group
    and moved on by the sizes of the groups before, so a length shared by a
    third of all pieces is no single task's work.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = dealt.groupBy("length", "deal").agg(F.count("*").alias("size"))
    before = sizes.withColumn("before", F.sum("size").over(
        Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)))
    own = F.row_number().over(Window.partitionBy("length", "deal").orderBy("id", "piece")) - 1
    return dealt.withColumn("own", own).join(before, ["length", "deal"]).withColumn(
        "rank", F.col("own") + F.coalesce("before", F.lit(0))).drop("deal", "own", "size", "before")


def pack(pieces: DataFrame, capacity: int = 4096, rounds: tuple[int, ...] = PRICE_ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (column ``length``).

    Only the histogram, at most ``capacity`` rows, reaches the driver, and the
    plan sent back has a few rows per length.  ``pieces`` should be stored
    rows: they are read three times.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    plan = plan_sequences(counts, rounds)
    columns = np.array([plan.length, plan.first, plan.per, plan.sequence, plan.offset], np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast(columns[:, np.lexsort((columns[1], columns[0]))])

    with_ids = "ids" in pieces.columns

    @runs_in_tasks
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if with_ids:
            # Rows with ids are large; the words remembered for encoding, which is done, make room for them.
            word_encoder.cache_clear()
        length, first, per, sequence, offset = shared.value
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            # Complex numbers sort by length first, then by rank.
            at = np.searchsorted(length + 1j * first, size + 1j * rank, side="right") - 1
            turn, spot = np.divmod(rank - first[at], per[at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence[at] + turn), pa.array(offset[at] + spot * size)],
                [*batch.schema.names, "sequence_id", "offset"])

    ranked = ranked_by_length(pieces)
    return ranked.mapInArrow(place, widened(ranked, sequence_id="long", offset="long")).drop("rank")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and pack every token into sequences of at most ``capacity``.

    A null or empty text is its end token alone; repeated rows and rows with a
    null id are packed like any other.  Returns one row per piece with the
    columns of :func:`token_pieces`, ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id, keep_ids)
    return pack(stored(pieces, "token-pieces"), capacity)
