"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary text.

Both are models of byte n-grams, so they also know the stems of rare and
unseen expressions, and both back off to the same smoothed counts over all
training text: where neither class has evidence of its own, the ratio of the
two is neutral.  A text is judged by its most toxic stretch, with the log
likelihoods of the stretch divided by its length, so one insult in a long text
counts as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.common import ASCII_LOWER, runs_in_tasks, utf8_values, widened, without

DISCOUNT = 0.75
BYTES_AT_ONCE = 1 << 22
# The classifier is fitted on at most this many labelled rows of each class.
SAMPLE_PER_CLASS = 20_000
FOLDS = 5
CALIBRATION_FOLD = 4


def fold_of(id_col: str) -> F.Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS


def grams(text: bytes, order: int) -> np.ndarray:
    """The n-gram that ends at each byte, oldest byte highest, with blanks before the text."""
    padded = b" " * (order - 1) + text.translate(ASCII_LOWER).replace(b"\n", b" ") + b" "
    view = np.ndarray((len(padded) - order + 1,), ">u8", padded + bytes(8), 0, (1,))
    return view.astype(np.uint64) >> np.uint64(64 - 8 * order)


def _pooled(items: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Kneser-Ney probability of each n-gram's last byte from counts shared by both classes."""
    if order == 1:
        return counts / counts.sum()
    _, context = np.unique(items >> np.uint64(8), return_inverse=True)
    total, kinds = np.bincount(context, counts), np.bincount(context)
    shorter, to_shorter = np.unique(items & np.uint64((1 << 8 * (order - 1)) - 1), return_inverse=True)
    lower = _pooled(shorter, np.bincount(to_shorter).astype(float), order - 1)[to_shorter]
    return np.maximum(counts - DISCOUNT, 0) / total[context] + DISCOUNT * kinds[context] / total[context] * lower


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of n-grams and of bare contexts, and the score's logistic curve."""

    order: int
    stretch: int
    items: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray
    slope: float = 0.0
    shift: float = 0.0

    @classmethod
    def from_counts(cls, items: np.ndarray, counts: np.ndarray, order: int, stretch: int) -> ToxicityModel:
        """``items`` sorted n-grams, ``counts`` their numbers in ordinary and toxic text (two rows)."""
        contexts, context = np.unique(items >> np.uint64(8), return_inverse=True)
        shorter, to_shorter = np.unique(items & np.uint64((1 << 8 * (order - 1)) - 1), return_inverse=True)
        lower = _pooled(shorter, np.bincount(to_shorter).astype(float), order - 1)[to_shorter]
        likely, backed = [], []
        for own in counts.astype(float):
            total, kinds = np.bincount(context, own), np.bincount(context, own > 0)
            back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            likely.append(np.maximum(own - DISCOUNT, 0) / np.maximum(total, 1)[context] + back[context] * lower)
            backed.append(back)
        return cls(order, stretch, items, np.log(likely[1] / likely[0]), contexts, np.log(backed[1] / backed[0]))

    def ratios_of(self, found: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.items, found), len(self.items) - 1)
        ratios = self.ratios[at]
        unseen = np.flatnonzero(self.items[at] != found)
        context = found[unseen] >> np.uint64(8)
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        ratios[unseen] = np.where(self.contexts[at] == context, self.context_ratios[at], 0.0)
        return ratios

    def evidence(self, text: bytes) -> float:
        """The greatest mean log-likelihood ratio over any ``stretch`` bytes of the text."""
        if not len(self.items):
            return 0.0
        best, carry = -np.inf, np.zeros(0)
        found = grams(text, self.order)
        for at in range(0, len(found), BYTES_AT_ONCE):
            ratios = np.concatenate([carry, self.ratios_of(found[at:at + BYTES_AT_ONCE])])
            sums = np.concatenate([[0.0], np.cumsum(ratios)])
            if len(ratios) >= self.stretch:
                best = max(best, float((sums[self.stretch:] - sums[:-self.stretch]).max()))
            elif at == 0:
                best = float(sums[-1])
            carry = ratios[-(self.stretch - 1):]
        return best / self.stretch

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve by Newton steps, with targets kept off 0 and 1."""
        positive = toxic.sum()
        target = np.where(toxic, (positive + 1) / (positive + 2), 1 / (len(toxic) - positive + 2))
        # Both classes weigh the same, however rare one is.
        weight = np.where(toxic, 0.5 / max(positive, 1), 0.5 / max(len(toxic) - positive, 1)) * len(toxic)
        x = np.column_stack([evidence, np.ones(len(evidence))])
        beta = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            beta += np.clip(np.linalg.solve(hessian, x.T @ (weight * (target - p)) - 1e-3 * beta), -5, 5)
        self.slope, self.shift = map(float, beta)

    def score(self, text: bytes) -> float:
        if not len(self.items):
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(text) + self.shift, -700, 700))))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", order: int = 4, stretch: int = 10,
          sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit the models on labelled texts outside fold 0, the fold kept for evaluation.

    One more fold only sets the score's curve; if few labels leave it without
    one of the classes, all training texts set it.  ``sample_per_class`` bounds the
    labelled rows used, chosen by a hash of their id; their ids are the only
    rows broadcast.  Rows without a label or text are left out.  Without
    examples of both classes the model scores every text 0.
    """
    usable = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).dropna() \
        .where(fold_of("id") != 0)
    sample = None
    for toxic in (True, False):
        part = usable.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(sample_per_class)
        sample = part if sample is None else sample.union(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(
        F.broadcast(sample), "id").withColumn("fold", fold_of("id"))

    @runs_in_tasks
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for label in (False, True):
                held, size = [], 0
                own = [t for t, y in zip(utf8_values(batch.column("text")), toxic) if y == label]
                for at, text in enumerate(own):
                    held.append(grams(text, order))
                    size += len(text)
                    if size >= BYTES_AT_ONCE or at == len(own) - 1:
                        found, n = np.unique(np.concatenate(held), return_counts=True)
                        held, size = [], 0
                        none = np.zeros(len(n), np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(found.view(np.int64)), *map(pa.array, (none, n) if label else (n, none))],
                            ["gram", "ordinary", "toxic"])

    counted = (texts.where(F.col("fold") != CALIBRATION_FOLD).select("text", "toxic")
               .mapInArrow(count, "gram long, ordinary long, toxic long")
               .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
               .toArrow().sort_by("gram"))
    counts = np.stack([counted["ordinary"].to_numpy(), counted["toxic"].to_numpy()])
    items = counted["gram"].to_numpy().view(np.uint64)
    if not (len(items) and counts.any(axis=1).all()):
        none = np.zeros(0)
        return ToxicityModel(order, stretch, items[:0], none, items[:0], none)
    model = ToxicityModel.from_counts(items, counts, order, stretch)

    @runs_in_tasks
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(t) for t in utf8_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column("toxic")],
                                             ["evidence", "toxic"])

    def weighed(part: DataFrame) -> pd.DataFrame:
        return part.select("text", "toxic").mapInArrow(weigh, "evidence double, toxic boolean").toPandas()

    known = weighed(texts.where(F.col("fold") == CALIBRATION_FOLD))
    if known["toxic"].nunique() < 2:
        known = weighed(texts)
    model.calibrate(known["evidence"].to_numpy(float), known["toxic"].to_numpy(bool))
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; null texts score like empty ones.

    A column named ``score_col`` is replaced.  Rows are neither moved nor dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = without(docs, {score_col.lower()})

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = shared.value
        for batch in batches:
            scores = [judge.score(t) for t in utf8_values(batch.column(text_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, score_col])

    return kept.mapInArrow(work, widened(kept, **{score_col: "double"}))
