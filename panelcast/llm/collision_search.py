"""Nearest neighbours by counting collisions in sorted random projections.

Every vector is projected on many random lines, and each line keeps its values
sorted. A query opens a window around its own value on every line and widens all of
them step by step, which is the same as hashing anew with wider buckets. A vector
that lies in enough windows is a candidate; candidates are checked exactly. The search
ends once enough of them are found.

Vectors are dealt into blocks by a hash of their id, queries likewise, and each pair
of blocks is one task with its own sorted lines. Equal vectors spread over all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read

BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 1_024


class ProjectionLines:
    """Sorted projections of the rows of ``vectors`` on ``lines`` random lines."""

    def __init__(self, vectors: np.ndarray, lines: int = 128, seed: int = 7):
        self.vectors, self.norms = vectors, np.sqrt((vectors * vectors).sum(axis=1))
        self.lines = np.random.default_rng(seed).standard_normal((lines, vectors.shape[1]))
        values = self.lines @ (vectors / self.norms[:, None]).T
        self.order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, self.order, axis=1)

    def candidates(self, query: np.ndarray, enough: int, threshold: float = 0.6, first: float = 0.5, growth: float = 1.12) -> np.ndarray:
        """Rows within the windows of ``threshold`` of all lines, for the narrowest windows that give ``enough`` of them."""
        n = len(self.vectors)
        if n <= enough:
            return np.arange(n)
        centre = self.lines @ (query / np.sqrt((query * query).sum()))
        counts, width = np.zeros(n, np.int64), first
        low = high = None
        while True:
            a = [np.searchsorted(v, c - width) for v, c in zip(self.values, centre)]
            b = [np.searchsorted(v, c + width, "right") for v, c in zip(self.values, centre)]
            if low is None:
                fresh = [o[i:j] for o, i, j in zip(self.order, a, b)]
            else:
                fresh = [part for o, i, j, x, y in zip(self.order, a, b, low, high) for part in (o[i:x], o[y:j])]
            counts += np.bincount(np.concatenate(fresh), minlength=n)
            found = np.flatnonzero(counts >= threshold * len(self.lines))
            if len(found) >= enough:
                return found
            low, high, width = a, b, width * growth

    def nearest(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Cosine of ``query`` with each of ``rows``, in double precision."""
        return (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * np.sqrt((query * query).sum()))


def usable(column: str) -> Column:
    """Whether a vector can be compared: not null or empty, all components finite, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(column, bad) & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, checked_share: float = 0.12, checked_least: int = 300) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query: query_id, rank, vec_id, score; ties go to the smaller vec_id.

    ``vectors`` and ``queries`` hold vec_id and embedding; other columns are not read. A
    query never finds its own id. Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do rows without an id; a repeated id counts
    once, with its nearest vector. In each block at least ``checked_share`` of the vectors, and ``checked_least``,
    are compared exactly.
    """
    clean = lambda df: df.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    vectors, queries = clean(vectors), clean(queries)
    n_blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    n_asking = max(1, -(-queries.count() // BLOCK_QUERIES))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select(dealt(n_blocks).alias("block"), every(n_asking).alias("asking"), "vec_id", "embedding")
    right = queries.select(every(n_blocks).alias("block"), dealt(n_asking).alias("asking"), "vec_id", "embedding")

    def search(stored, asked):
        names = ["query_id", "vec_id", "score"]
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        if not stored.num_rows or not asked.num_rows:
            return pa.table([pa.array([], t) for t in kinds], names)
        ids, out = stored["vec_id"].to_numpy(), []
        table = ProjectionLines(np.array(stored["embedding"].to_pylist()))
        for query_id, query in zip(asked["vec_id"].to_pylist(), np.array(asked["embedding"].to_pylist())):
            rows = table.candidates(query, max(checked_least, int(checked_share * len(ids))))
            rows = rows[ids[rows] != query_id]
            score = table.nearest(query, rows)
            best = np.lexsort((ids[rows], -score))
            _, first = np.unique(ids[rows][best], return_index=True)
            chosen = best[np.sort(first)[:k]]
            out += zip([query_id] * len(chosen), ids[rows][chosen].tolist(), score[chosen].tolist())
        return pa.table([pa.array([r[c] for r in out], t) for c, t in enumerate(kinds)], names)

    pairs = left.groupBy("block", "asking").cogroup(right.groupBy("block", "asking"))
    found = pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth of them."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
