"""Text quality by a regularised quadratic discriminant over document statistics.

Good and poor texts each get a Gaussian over a few transformed statistics of a
text. Each covariance is shrunk towards the diagonal of the pooled one, so it can be
factored however few texts a class has. The inverse of each Cholesky factor is kept;
a score is then the difference of two Mahalanobis distances and log determinants.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import held_out
from .tables import read, stored

STATISTICS = ("words", "symbols", "capitals", "digits", "stops", "shouts", "bars", "word_length", "variety", "new_lines", "same_lines", "repeats")
_GROUPS = {"symbols": b"#*$%&<>", "capitals": bytes(range(65, 91)), "digits": b"0123456789", "stops": b".,;:?", "shouts": b"!", "bars": b"|"}
_MASKS = np.array([[b in g for b in range(256)] for g in _GROUPS.values()], float)


def describe(text: str | None) -> np.ndarray:
    """The statistics of one whole text, as shares on a log scale; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n, m = max(1, len(words)), max(1, len(lines))
    shares = _MASKS @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / n
    pairs = len(set(zip(words, words[1:]))) if len(words) > 1 else 1
    rest = [len(raw) / n, len(set(words)) / n, m / n, 1 - len(set(lines)) / m, 1 - pairs / max(1, n - 1)]
    return np.concatenate(([np.log1p(len(words))], np.log(np.concatenate((shares, rest)) + 0.02)))


@dataclass(frozen=True)
class Discriminant:
    """Per class (poor, good): mean, inverse Cholesky factor and log density at the mean, prior included."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    heights: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``x``."""
        logs = [h - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, h in zip(self.means, self.factors, self.heights)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float = 0.1) -> Discriminant | None:
    """From (count, sums, sums of products) of each class; None when a class has no rows."""
    if not all(moments.get(c, (0,))[0] for c in (0, 1)):
        return None
    total = sum(moments[c][0] for c in (0, 1))
    means = [moments[c][1] / moments[c][0] for c in (0, 1)]
    covariances = [moments[c][2] / moments[c][0] - np.outer(m, m) for c, m in enumerate(means)]
    pooled = np.diag(sum(moments[c][0] / total * np.diag(covariances[c]) for c in (0, 1))) + 1e-4 * np.eye(len(means[0]))
    factors = [np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * s + shrinkage * pooled)) for s in covariances]
    heights = [float(np.log(np.diag(f)).sum() + np.log(moments[c][0] / total)) for c, f in enumerate(factors)]
    return Discriminant(means, factors, heights)


def class_moments(rows: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Count, sums and sums of products of ``statistics`` for each ``label``, over all rows in one aggregate."""
    size = len(STATISTICS)
    at = [(i, j) for i in range(size) for j in range(i, size)]
    x = [F.col("statistics")[i] for i in range(size)]
    sums = rows.groupBy("label").agg(F.count("*"), F.array(*[F.sum(v) for v in x]), F.array(*[F.sum(x[i] * x[j]) for i, j in at])).collect()
    out = {}
    for label, n, one, two in sums:
        square = np.zeros((size, size))
        for (i, j), v in zip(at, two):
            square[i, j] = square[j, i] = v
        out[int(label)] = (n, np.array(one), square)
    return out


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, shrinkage: float = 0.1) -> DataFrame:
    """doc_id, ``held_out``, ``score`` and ``predicted`` for each row of ``docs`` (doc_id, text, others ignored).

    ``labels`` (doc_id, quality) are used where quality is 0 or 1 and the id is not held
    out. Without labels of both classes every score is 0.5. Null texts score as empty ones.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches):
        for batch in batches:
            found = [describe(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    rows = stored(docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, statistics array<double>"), "text-shape")
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").alias("label")).distinct()
    model = fit_discriminant(class_moments(rows.join(known, "doc_id")), shrinkage)

    def judge(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            score = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    scored = rows.mapInArrow(judge, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    return score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
