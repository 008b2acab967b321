"""Near-duplicate embeddings by spherical-cap filters.

Filter directions form a product code: the rotated vector is cut into blocks,
every block has its own random codewords, and each combination of codewords is
one direction.  A vector belongs to all directions it is close enough to,
which are listed from the block scores without looking at every combination.
Similar vectors share directions.  Those that do are first compared by rounded
copies of one byte per number, whose error is known; only vectors that may
have a partner in a direction are sent there whole and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.llm.common import runs_in_tasks, stored
from thermoflow.operators.components import connected_components

CODEWORDS = 1024
BLOCKS = 2
# Directions that a vector is expected to belong to.
CAPS = 24
# Fewer than this would make a missed pair likely: such a vector's threshold is lowered.
LEAST_CAPS, STEP = 16, 0.03
# Vectors of one direction compared in one piece; larger groups are cut and paired piece by piece.
GROUP = 2048
ROWS_AT_ONCE = 256


class ProductCode:
    """Random filter directions for vectors of one dimension."""

    def __init__(self, size: int, codewords: int = CODEWORDS, caps: float = CAPS, seed: int = 7):
        random = np.random.default_rng([seed, size])
        self.rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
        self.cuts = np.linspace(0, size, BLOCKS + 1).astype(int)
        self.words = []
        for a, b in zip(self.cuts, self.cuts[1:]):
            # In few dimensions many random codewords would be nearly the same.
            words = random.standard_normal((min(codewords, 4 ** int(b - a)), b - a))
            self.words.append(words / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-12) / BLOCKS ** 0.5)
        share = min(0.5, caps / np.prod([len(w) for w in self.words]))
        self.least = NormalDist().inv_cdf(1 - share) / size ** 0.5

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every direction each unit vector exceeds the threshold for, as row and direction numbers.

        The threshold is the same for all vectors, but sinks in steps for those
        that exceed it for too few directions.
        """
        least = np.full(len(vectors), self.least)
        turned = vectors @ self.rotation
        scores = [turned[:, a:b] @ w.T for a, b, w in zip(self.cuts, self.cuts[1:], self.words)]
        while True:
            row, cap = self._exceeded(*scores, least)
            few = np.bincount(row, minlength=len(vectors)) < min(LEAST_CAPS, len(self.words[0]))
            if not few.any():
                return row, cap
            least[few] -= STEP

    def _exceeded(self, left: np.ndarray, right: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(-right, axis=1)
        ranked = np.take_along_axis(right, order, axis=1)
        row, word = np.nonzero(left >= least[:, None] - ranked[:, :1])
        need = least[row] - left[row, word]
        fits = np.empty(len(row), np.int64)
        for at in range(0, len(row), 4096):
            part = slice(at, at + 4096)
            fits[part] = (ranked[row[part]] >= need[part, None]).sum(axis=1)
        nth = np.arange(fits.sum()) - np.repeat(np.cumsum(fits) - fits, fits)
        row, word = np.repeat(row, fits), np.repeat(word, fits)
        return row, word * len(self.words[1]) + order[row, nth]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rounded_form(size: int) -> np.dtype:
    """A rounded unit vector: whole ``steps`` of length ``step``, and the length ``lost`` by rounding."""
    return np.dtype([("step", "<f4"), ("lost", "<f4"), ("steps", "i1", (size,))])


def rounded(vectors: np.ndarray) -> np.ndarray:
    out = np.empty(len(vectors), rounded_form(vectors.shape[1]))
    out["step"] = np.abs(vectors).max(axis=1) / 127
    step = out["step"].astype("f8")[:, None]
    out["steps"] = np.rint(vectors / step)
    out["lost"] = np.linalg.norm(vectors - out["steps"] * step, axis=1) * (1 + 1e-6)
    return out


def may_link(short: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of rounded vectors can have a cosine of ``least``; no pair that has it is left out."""
    near, lost = short["steps"] * short["step"][:, None], short["lost"]
    error = lost[:, None] + (1 + lost[:, None]) * lost + (near.shape[1] + 8) * 1.2e-7  # the last for single precision
    possible = near @ near.T + error >= least
    np.fill_diagonal(possible, False)
    return possible


def in_directions(classes: DataFrame) -> DataFrame:
    """One row per vector and direction: ``place`` (the direction among vectors of one label and size), ``id``, ``short``."""
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            vectors = batch.column("vector")
            values, sizes = vectors.flatten().to_numpy(zero_copy_only=False).astype("<f8"), vectors.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                code = codes.setdefault(size, ProductCode(size))
                own = np.flatnonzero(sizes == size)
                for at in range(0, len(own), ROWS_AT_ONCE):
                    rows = own[at:at + ROWS_AT_ONCE]
                    units = unit_vectors(values[starts[rows][:, None] + np.arange(size)])
                    row, cap = code.directions(units)
                    short = pa.array([r.tobytes() for r in rounded(units)], pa.binary())
                    picked = batch.take(pa.array(rows[row]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cap), pa.array(np.full(len(row), size)), picked.column("label"), picked.column("id"),
                         short.take(pa.array(row))], ["cap", "size", "label", "id", "short"])

    members = classes.select("id", "label", "vector").mapInArrow(
        work, "cap long, size long, label string, id long, short binary")
    return members.select(F.xxhash64("label", "cap", "size").alias("place"), "id", "short")


def in_groups(members: DataFrame) -> DataFrame:
    """Give each row its ``group`` and ``piece``; places with many vectors are cut into pieces that meet pair by pair.

    The table of large places is stored, so Spark knows its size and copies it
    to all executors only if it is small.
    """
    large = stored(members.groupBy("place").count().where(F.col("count") > GROUP).select(
        "place", F.ceil(F.col("count") / GROUP).alias("pieces")), "large-directions")
    members = members.join(large, "place", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1))).withColumn(
        "piece", F.pmod(F.xxhash64("id"), F.col("pieces")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
    return members.withColumn("other", other).withColumn(
        "group", F.xxhash64("place", F.least("piece", "other"), F.greatest("piece", "other"))).drop("pieces", "other")


def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The groups of two rows and more, from rows sorted by ``group``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        groups = rest.column("group").to_numpy()
        bounds = np.flatnonzero(np.diff(groups)) + 1
        if len(bounds):
            yield from _tables(rest.slice(0, bounds[-1]).combine_chunks(), [0, *bounds.tolist()])
            rest = rest.slice(bounds[-1])
    if rest is not None:
        yield from _tables(rest.combine_chunks(), [0, rest.num_rows])


def _tables(rows: pa.Table, bounds: list[int]) -> Iterator[pa.Table]:
    for start, end in zip(bounds, bounds[1:]):
        if end - start > 1:
            yield rows.slice(start, end - start)


def across_pieces(pairs: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Leave out pairs of one piece where two pieces meet: each is compared with itself elsewhere."""
    return pairs & (piece[:, None] != piece) if (piece != piece[0]).any() else pairs


def possible_partners(members: DataFrame, least: float) -> DataFrame:
    """The ``id`` and ``place`` of vectors that may link with another one there."""
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            short = group.column("short").to_pylist()
            pairs = may_link(np.frombuffer(b"".join(short), rounded_form(len(short[0]) - 8)), least)
            found = across_pieces(pairs, group.column("piece").to_numpy()).any(axis=1)
            if found.any():
                yield from group.select(["id", "place"]).filter(pa.array(found)).to_batches()

    return members.repartition("group").sortWithinPartitions("group").mapInArrow(work, "id long, place long").distinct()


def links_within(vectors: np.ndarray, earlier: list[np.ndarray], least: float) -> np.ndarray:
    """Which vectors of one place link and have no earlier place in common, where they also met."""
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    if linked.any():
        row = np.repeat(np.arange(len(earlier)), [len(x) for x in earlier])
        names, column = np.unique(np.concatenate(earlier), return_inverse=True)
        for at in range(0, len(names), 4096):
            own = (column >= at) & (column < at + 4096)
            member = np.zeros((len(earlier), min(4096, len(names) - at)), np.float32)
            member[row[own], column[own] - at] = 1
            linked &= member @ member.T == 0
    return linked


def linked_groups(members: DataFrame, least: float) -> DataFrame:
    """Per vector and place: ``links`` counted there, and ``low``, the smallest id it is joined to."""
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            ids, copies, piece = (group.column(c).to_numpy() for c in ("id", "copies", "piece"))
            vectors = np.array(group.column("vector").to_pylist(), "f8")
            earlier = [np.array(x, np.int64) for x in group.column("earlier").to_pylist()]
            linked = across_pieces(links_within(unit_vectors(vectors), earlier, least), piece)
            found = np.flatnonzero(linked.any(axis=1))
            if not len(found):
                continue
            linked, low = linked[np.ix_(found, found)], ids[found]
            links = linked @ copies[found]
            while True:
                lower = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1))
                if np.array_equal(lower, low):
                    break
                low = lower
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links), pa.array(low)], ["id", "links", "low"])

    return members.repartition("group").sortWithinPartitions("group").mapInArrow(work, "id long, links long, low long")


def near_duplicate_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Returns one row per input row: ``id``, ``n_links`` (other vectors linked
    directly), ``component`` (smallest id reachable by links) and ``kept``.
    Equal vectors count as one until the end.  A row whose id or label is null,
    or whose vector is null, empty, zero or holds a null or non-finite number,
    links with nothing; vectors of different dimension never link.  No pair
    below ``least`` is linked; a pair above it is missed if it shares no
    direction, which is rarer the more similar the vectors are.
    """
    single = embeddings.schema[vector_col].dataType == T.ArrayType(T.FloatType())
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                             F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
              & finite & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = stored(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "different-vectors")
    met = stored(possible_partners(in_groups(in_directions(classes)), least), "vector-directions")
    places = met.groupBy("id").agg(F.array_sort(F.collect_set("place")).alias("places"))
    whole = classes.join(places, "id").select("id", "copies", "vector", "places", F.posexplode("places").alias("nth", "place"))
    whole = whole.withColumn("earlier", F.slice("places", 1, F.col("nth"))).drop("places", "nth")
    found = stored(linked_groups(in_groups(whole), least), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("u"), F.col("low").alias("v")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    return rows.join(classes, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"),
    ).withColumn("kept", F.col("id").eqNullSafe(F.col("component")))
