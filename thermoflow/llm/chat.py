"""Roles and turns of plain-text transcripts, recovered by a hidden Markov model.

Transcripts mark speakers in many ways, or not at all.  Each line is seen as a
few features: the marker it begins with, whether a blank line precedes it, its
length and its last character.  Hidden states say whose line it is and whether
it opens a turn.  Viterbi's algorithm finds the likeliest states for the whole
transcript, and the turns are then written in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.common import runs_in_tasks, stored

ROLES = ("system", "user", "assistant")
# A state is a role's opening line (even) or a later line of the same turn (odd).
STATES = 2 * len(ROLES)
START = STATES
# Words, brackets and signs that may name a speaker at the start of a line.
MARKER = re.compile(r"\s*([#>*\[(<|]{0,4}\s?[A-Za-z]{1,16}\s?(?:[\])>|]{1,3}|:|\n|$)|[->*]{1,3}(?=\s))\s*")
# Markers that are counted one by one; the others are counted as one and tell nothing about a line.
MARKERS = 10_000
OTHER_MARKER = "marker ?"
TURN = "<|{role}|>\n{text}\n<|end|>\n"


def marker(line: str) -> tuple[str, int]:
    """The line's opening marker in lower case without blanks, and where the text after it begins."""
    found = MARKER.match(line)
    return (re.sub(r"\s", "", found[1]).lower(), found.end()) if found else ("", 0)


def features(lines: list[str]) -> list[tuple[str, ...]]:
    """What the model sees of each line that is not blank."""
    seen, blank = [], True
    for line in lines:
        if line.strip():
            seen.append((f"marker {marker(line)[0]}", f"after blank {blank}",
                         f"size {len(line).bit_length()}", f"ends {line.rstrip()[-1] if line.rstrip()[-1] in '?:.!' else ''}"))
        blank = not line.strip()
    return seen


@dataclass
class RoleModel:
    """Log probabilities of state changes and of each feature given the state."""

    moves: np.ndarray
    emits: dict[str, np.ndarray]
    other: dict[str, np.ndarray]

    @classmethod
    def from_counts(cls, counts: dict[tuple[int, str], int]) -> RoleModel:
        """``counts`` of (state, feature), where the feature ``from N`` is the previous state."""
        moves, features_seen = np.full((STATES + 1, STATES), 0.5), {}
        for (state, name), count in counts.items():
            if name.startswith("from "):
                moves[int(name[5:]), state] += count
            else:
                features_seen.setdefault(name, np.zeros(STATES))[state] += count
        kinds: dict[str, list[str]] = {}
        for name in features_seen:
            kinds.setdefault(name.partition(" ")[0], []).append(name)
        emits, other = {}, {}
        for kind, names in kinds.items():
            total = sum(features_seen[n] for n in names) + 0.5 * (len(names) + 1)
            emits |= {n: np.log((features_seen[n] + 0.5) / total) for n in names}
            other[kind] = np.log(0.5 / total)
        return cls(np.log(moves / moves.sum(axis=1, keepdims=True)), emits, other)

    def states(self, seen: list[tuple[str, ...]], before: int = START) -> list[int]:
        """The likeliest state of each line (Viterbi); after another part, whose last state is ``before``, a turn opens."""
        back, score = [], None
        for names in seen:
            fit = sum(self.emits.get(n, self.other.get(n.partition(" ")[0], 0.0)) for n in names)
            if score is None:
                score = self.moves[before] + fit
                if before != START:
                    score[1::2] = -np.inf
                continue
            steps = score[:, None] + self.moves[:STATES]
            back.append(steps.argmax(axis=0))
            score = steps.max(axis=0) + fit
        if score is None:
            return []
        path = [int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def passage(self, seen: list[tuple[str, ...]], before: int) -> tuple[int, int]:
        """The last state of a part that follows ``before``, and how many turns the part has."""
        states = self.states(seen, before)
        opened = sum(s % 2 == 0 or at == 0 or states[at - 1] // 2 != s // 2 for at, s in enumerate(states))
        return (states[-1] if states else before), opened

    def turns(self, transcript: str, before: int = START) -> list[tuple[str, str]]:
        """(role, text) of every turn, without speaker markers and outer blank lines."""
        lines = transcript.split("\n")
        states = iter(self.states(features(lines), before))
        turns: list[tuple[str, list[str]]] = []
        for line in lines:
            if not line.strip():
                if turns:
                    turns[-1][1].append("")
                continue
            state = next(states)
            role = ROLES[state // 2]
            if state % 2 == 0 or not turns or turns[-1][0] != role:
                name, end = marker(line)
                known = self.emits.get(f"marker {name}") if name else None
                # A marker is cut off only if turns begin with it more often than other lines do.
                speaks = known is not None and known[::2].max() > known[1::2].max()
                turns.append((role, [line[end:]] if speaks else [line]))
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(text).strip("\n")) for role, text in turns]


def with_few_markers(counts: DataFrame, markers: int) -> DataFrame:
    """``counts`` (``state``, ``feature``, ``n``) with all but ``markers`` markers counted as one.

    Those that open the most turns stay apart, then the most frequent ones.
    """
    opened = F.sum(F.when(F.col("state") % 2 == 0, F.col("n")).otherwise(0))
    apart = counts.where(F.col("feature").startswith("marker ")).groupBy("feature").agg(
        opened.alias("opened"), F.sum("n").alias("seen")).orderBy(F.desc("opened"), F.desc("seen"), "feature").limit(markers).select(
        F.col("feature").alias("apart"))
    name = F.when(F.col("apart").isNull() & F.col("feature").startswith("marker "), OTHER_MARKER).otherwise(F.col("feature"))
    return counts.join(apart, F.col("feature") == F.col("apart"), "left").groupBy("state", name.alias("feature")).agg(
        F.sum("n").alias("n"))


def learn_roles(examples: DataFrame, text_col: str = "text", roles_col: str = "line_roles", markers: int = MARKERS) -> RoleModel:
    """Count states and features over transcripts whose lines are labelled.

    ``roles_col`` has an entry per line: a role where a turn opens, null on its
    other lines and on blank ones.  Rows with a null text or roles, and lines
    before the first turn, are left out.  Only the counts reach the driver, at
    most six for each of ``markers`` markers and of some forty other features.
    """
    @runs_in_tasks
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[int, str], int] = {}
            for text, roles in zip(*(batch.column(c).to_pylist() for c in ("text", "roles"))):
                lines, last, role = text.split("\n"), START, None
                seen = iter(features(lines))
                for line, opened in zip(lines, roles):
                    if not line.strip():
                        continue
                    names = next(seen)
                    role = opened if opened in ROLES else role
                    if role is None:
                        continue
                    state = 2 * ROLES.index(role) + (opened not in ROLES)
                    for name in (*names, f"from {last}"):
                        counts[state, name] = counts.get((state, name), 0) + 1
                    last = state
            states, names = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(states, pa.int32()), pa.array(names, pa.string()), pa.array(counts.values(), pa.int64())],
                ["state", "feature", "n"])

    labelled = examples.select(F.col(text_col).alias("text"), F.col(roles_col).alias("roles")).dropna()
    counts = stored(labelled.mapInArrow(count, "state int, feature string, n long").groupBy("state", "feature").agg(
        F.sum("n").alias("n")), "role-counts")
    return RoleModel.from_counts({(r.state, r.feature): r.n for r in with_few_markers(counts, markers).collect()})


def part_starts(parts: DataFrame, model: Broadcast[RoleModel]) -> DataFrame:
    """For every part after a transcript's first: ``before``, the state it follows, and ``first``, its first turn's number.

    Parts are read side by side, each for every state that it could follow;
    only these few numbers per part are then put in order.
    """
    several = parts.groupBy("id").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select(
        F.col("id").alias("several"))
    long = parts.join(several, F.col("id").eqNullSafe(F.col("several")), "left_semi")
    kind = parts.schema["id"].dataType.simpleString()

    @runs_in_tasks
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, turns = [], []
            for text in batch.column("text").to_pylist():
                seen = features((text or "").split("\n"))
                end, count = zip(*(model.value.passage(seen, before) for before in range(STATES + 1)))
                ends.append(end)
                turns.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array(ends, pa.list_(pa.int32())), pa.array(turns, pa.list_(pa.int64()))],
                ["id", "part", "ends", "turns"])

    @runs_in_tasks
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, passages in enumerate(batch.column("passages").to_pylist()):
                before, first = START, 0
                for at, passage in enumerate(passages):
                    if at:
                        rows.append((row, passage["part"], before, first))
                    before, first = passage["ends"][before], first + passage["turns"][before]
            row, *columns = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())),
                 *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int64())))],
                ["id", "part", "before", "first"])

    passages = long.mapInArrow(read, f"id {kind}, part long, ends array<int>, turns array<long>").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("part", "ends", "turns"))).alias("passages"))
    return passages.mapInArrow(follow, f"id {kind}, part long, before int, first long")


def format_transcripts(transcripts: DataFrame, model: RoleModel, id_col: str = "id", text_col: str = "text",
                       part_col: str | None = None) -> DataFrame:
    """One row per turn: ``id``, ``turn`` (from 0), ``role``, ``text`` and ``rendered``, its canonical form.

    Transcripts that are null, empty or blank have no turns; rows that share an
    id are separate transcripts.  With ``part_col`` they are instead the parts
    of one, in that column's order and each beginning with a turn: roles follow
    from the part before, turns are numbered on, and ``part`` is returned too.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    part = F.lit(0) if part_col is None else F.col(part_col)
    chosen = transcripts.select(F.col(id_col).alias("id"), part.cast("long").alias("part"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    if part_col is None:
        placed = chosen.withColumns({"before": F.lit(START), "first": F.lit(0).cast("long")})
    else:
        starts = part_starts(chosen, shared).withColumnsRenamed({"id": "of", "part": "nth"})
        placed = chosen.join(starts, F.col("id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("nth")), "left").select(
            "id", "part", "text", F.coalesce("before", F.lit(START)).alias("before"), F.coalesce("first", F.lit(0)).alias("first"))

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = zip(*(batch.column(c).to_pylist() for c in ("text", "before", "first")))
            rows = [(row, turn, role, text, TURN.format(role=role, text=text))
                    for row, (transcript, before, first) in enumerate(given)
                    for turn, (role, text) in enumerate(shared.value.turns(transcript or "", before), first)]
            row, *columns = zip(*rows) if rows else ((),) * 5
            kinds = (pa.int32(), pa.string(), pa.string(), pa.string())
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("part").take(row), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["id", "part", "turn", "role", "text", "rendered"])

    turns = placed.mapInArrow(work, f"id {kind}, part long, turn int, role string, text string, rendered string")
    return turns.drop("part") if part_col is None else turns
