"""Mixing documents to target domain weights when domains are not given but guessed.

A classifier learned from a labelled table gives each document its probabilities of
belonging to each domain. Projected-gradient least squares then finds a rate for each
document, between 0 and an upper bound, such that the expected tokens of every domain
meet a target. A document that may belong to two domains counts for both in part.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .tables import read, stored

_MARKS = bytes(65 if 65 <= b <= 90 else b for b in range(256))
_PLAIN = bytes([*range(97, 123), *range(128, 256)])
_BLANKED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def evidence(text: str | None) -> set[bytes]:
    """Words without case and marks, and what marks and capitals stay of each word without its letters (with a leading byte 0)."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return {*raw.lower().translate(_BLANKED).split(), *(b"\0" + x for x in set(raw.translate(_MARKS, _PLAIN).split()))}


class DomainClassifier:
    """Naive Bayes over evidence that is at least eight times as frequent in one domain as in the rest.

    Weaker evidence is left out: a passage that many texts share would count once for
    each of its words.
    """

    def __init__(self, texts: dict[str, list[str]], shares: dict[str, float], features: int = 500):
        self.domains = sorted(texts)
        seen = [Counter(e for t in texts[d] for e in evidence(t)) for d in self.domains]
        sizes = [len(texts[d]) for d in self.domains]
        self.prior = np.log([max(shares[d], 1e-6) for d in self.domains])
        gain = {}
        for e in set().union(*seen):
            total = sum(c[e] for c in seen)
            for c, n in zip(seen, sizes):
                rest = (total - c[e] + 0.5) / (sum(sizes) - n)
                if c[e] >= 3 and c[e] / n > 8 * rest:
                    gain[e] = (c[e] / n - rest) * math.sqrt(n / (total / sum(sizes)))
        kept = sorted((e for e in gain if gain[e] > 5), key=lambda e: (-gain[e], e))[:features]
        self.weight = {e: np.log([(c[e] + 0.1) / (n + 0.2) for c, n in zip(seen, sizes)]) for e in kept}
        self.absent = sum((np.log1p(-np.exp(w)) for w in self.weight.values()), np.zeros(len(sizes)))
        self.weight = {e: w - np.log1p(-np.exp(w)) for e, w in self.weight.items()}

    def posterior(self, text: str | None) -> np.ndarray:
        logs = self.prior + self.absent
        for e in evidence(text).intersection(self.weight):
            logs = logs + self.weight[e]
        p = np.exp(logs - logs.max())
        return p / p.sum()


def _rates(posteriors: np.ndarray, steps: list[np.ndarray], most: float) -> np.ndarray:
    """Rates after these gradient steps from a rate of 1 each, held within 0 and ``most``."""
    rates = np.full(len(posteriors), min(1.0, most))
    for step in steps:
        rates = np.clip(rates - posteriors @ step, 0, most)
    return rates


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(rows: DataFrame, targets: np.ndarray, most: float = 1.0, rounds: int = 25, close: float = 0.01) -> list[np.ndarray]:
    """Gradient steps that bring the expected tokens of each domain to ``targets``.

    ``rows`` hold ``n_tokens`` and ``posteriors``. Each round sums rate * tokens *
    posterior over all rows on the executors; one number per domain comes back. Errors are
    taken relative to the domain's tokens at rate 1, for which a step of 1 cannot diverge.
    It ends when no domain is off by more than ``close`` of its own target, however rare it
    is, or when a round lowers the squared error by less than a hundredth.
    """
    width, steps, whole, before = len(targets), [], None, math.inf
    for _ in range(rounds + 1):

        def total(batches, steps=tuple(steps)):
            for batch in batches:
                p = _matrix(batch.column(1), width)
                sums = (_rates(p, list(steps), most) * batch.column(0).to_numpy(zero_copy_only=False)) @ p
                yield pa.RecordBatch.from_arrays([pa.array([k for k in range(width)], pa.int32()), pa.array(sums, pa.float64())], ["domain", "tokens"])

        sums = rows.select("n_tokens", "posteriors").mapInArrow(total, "domain int, tokens double").groupBy("domain").agg(F.sum("tokens"))
        got = np.zeros(width)
        for k, tokens in sums.collect():
            got[k] = tokens
        whole = np.maximum(got, 1.0) if whole is None else whole
        error = float(((got - targets) ** 2 / whole).sum())
        if (np.abs(got - targets) <= close * np.maximum(targets, 1.0)).all() or error > 0.99 * before or len(steps) == rounds:
            break
        before = error
        steps.append((got - targets) / whole)
    return steps


def domain_targets(available: np.ndarray, share: np.ndarray, whole: int | None = None) -> np.ndarray:
    """Tokens of each domain in the largest mix with these shares.

    If domain ``whole`` is given, all of it is in the mix, and the shares of the others
    are upper limits: a scarce domain is then taken whole and shrinks no other.
    """
    if whole is None:
        return share * min((a / s for a, s in zip(available, share) if s > 0), default=0.0)
    targets = available
    for _ in range(1000):
        limits = share * targets.sum()
        limits[whole] = available[whole]
        targets, before = np.minimum(available, limits), targets
        if np.allclose(targets, before, rtol=1e-9, atol=0):
            break
    return targets


def mix_to_targets(
    docs: DataFrame,
    labels: DataFrame,
    domain: Column,
    weights: dict[str, float],
    most: float = 1.0,
    per_class: int = 3000,
    whole: str | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """One row per row of ``docs``: ``id_column``, ``n_tokens`` (words), ``posteriors`` by domain name, and its ``rate``.

    ``domain`` names the domain of a labelled row from the columns of ``labels``, which
    belong to the documents with the same doc_id;
    ``weights`` gives each domain's share of the mixed tokens and is scaled to sum to 1. The
    size of the mix is the largest that no domain's tokens at rate ``most`` fall short of.
    If ``whole`` names a domain, that one stays whole and the other shares are upper limits.
    The classifier is fitted on at most ``per_class`` labelled texts a domain. With fewer
    than two labelled domains, or none for ``whole``, nothing can be told apart: posteriors
    are null and rates 1.
    Null and empty texts have no tokens and the domains' prior. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = {d: t for d, t in labelled_sample(docs, labels, domain, per_class).items() if d in weights}
    kind = docs.schema[id_column].dataType.simpleString()
    if len(texts) < 2 or whole is not None and whole not in texts:
        size = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")
        return docs.select(id_column, size.alias("n_tokens"), F.lit(None).cast("map<string,double>").alias("posteriors"), F.lit(1.0).alias("rate"))
    counts = dict(labels.select(domain.alias("domain")).filter("domain is not null").groupBy("domain").count().collect())
    classifier = DomainClassifier(texts, {d: counts[d] / sum(counts[x] for x in texts) for d in texts})
    width, shared = len(texts), spark.sparkContext.broadcast(classifier)

    def judge(batches):
        for batch in batches:
            whole = batch.column(1).to_pylist()
            found = [shared.value.posterior(t) for t in whole]
            sizes = pa.array([len((t or "").encode("utf-8", "surrogatepass").split()) for t in whole], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(found, pa.list_(pa.float64()))], [id_column, "n_tokens", "posteriors"])

    rows = stored(docs.select(id_column, "text").mapInArrow(judge, f"{id_column} {kind}, n_tokens bigint, posteriors array<double>"), "domain-posteriors")
    held = rows.agg(*[F.coalesce(F.sum(F.col("n_tokens") * F.col("posteriors")[k]), F.lit(0.0)) for k in range(width)]).first()
    share = np.array([weights[d] for d in classifier.domains]) / sum(weights[d] for d in classifier.domains)
    targets = domain_targets(most * np.array(held), share, None if whole is None else classifier.domains.index(whole))
    steps = fit_rates(rows, targets, most)

    def rate(batches):
        for batch in batches:
            found = _rates(_matrix(batch.column(2), width), steps, most)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [id_column, "n_tokens", "posteriors", "rate"])

    rated = rows.mapInArrow(rate, f"{id_column} {kind}, n_tokens bigint, posteriors array<double>, rate double")
    names = F.array(*[F.lit(d) for d in classifier.domains])
    return rated.select(id_column, "n_tokens", F.map_from_arrays(names, "posteriors").alias("posteriors"), "rate")


# Share of each domain of the labels table in the tokens of a training mix.
TRAINING_MIX = {"clean": 0.985, "poor": 0.01, "toxic": 0.005}


def label_domain() -> Column:
    """toxic, poor or clean, from the columns of the labels table."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate of each document of ``documents`` for ``TRAINING_MIX``."""
    return mix_to_targets(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), label_domain(), TRAINING_MIX)
