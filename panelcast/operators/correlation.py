"""Correlation of every pair of columns, each over the rows where both have a value."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTED = ("n", "mean_a", "mean_b", "aa", "bb", "ab")
LOWS, HIGHS = ("low_a", "low_b"), ("high_a", "high_b")


def _moments(values: np.ndarray) -> list[np.ndarray]:
    """Column-by-column tables over the rows where both have a value: count, mean, squares and products around the means, lowest, highest.

    Row i and column j of a table describe column i of ``values`` beside column j.
    """
    known = ~np.isnan(values)
    mask = known.astype(float)
    centre = np.where(known, values, 0.0).sum(axis=0) / np.maximum(mask.sum(axis=0), 1)
    x = np.where(known, values - centre, 0.0)
    low, high = np.where(known, values, np.inf), np.where(known, values, -np.inf)
    lowest = np.stack([low[k].min(axis=0, initial=np.inf) for k in known.T], axis=1)
    highest = np.stack([high[k].max(axis=0, initial=-np.inf) for k in known.T], axis=1)
    n = mask.T @ mask
    off = x.T @ mask / np.maximum(n, 1)
    return [n, centre[:, None] + off, (x * x).T @ mask - n * off * off, x.T @ x - n * off * off.T, lowest, highest]


def _merged(one: list[np.ndarray], other: list[np.ndarray]) -> list[np.ndarray]:
    """The moments of two sets of rows together."""
    n = one[0] + other[0]
    share = other[0] / np.maximum(n, 1)
    apart = np.where(one[0] * other[0] > 0, other[1] - one[1], 0.0)
    mean = np.where(one[0] > 0, one[1] + apart * share, other[1])
    between = one[0] * share
    squares, products = one[2] + other[2] + apart * apart * between, one[3] + other[3] + apart * apart.T * between
    return [n, mean, squares, products, np.minimum(one[4], other[4]), np.maximum(one[5], other[5])]


def pairwise_correlation(df: DataFrame) -> DataFrame:
    """One row per pair of the numeric columns of ``df``: ``feature_a``, ``feature_b``, ``n_rows``, ``correlation``.

    ``feature_a`` comes first by code point. ``n_rows`` counts the rows where both columns
    have a value (neither NULL nor NaN), whatever the others hold. The correlation is NULL
    with fewer than two such rows, or if a column is constant over them.

    Every task reads its rows once and turns them into one small table of moments around
    its own means, by matrix products, so the shuffle grows with the pairs, not with the
    rows, and ``df`` needs no copy.
    """
    names = sorted(df.columns)
    values = df.select(*[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)).alias(f"c{i}") for i, c in enumerate(names)])
    i, j = np.array(list(combinations(range(len(names)), 2))).T

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = _moments(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1).astype(float))
            total = found if total is None else _merged(total, found)
        if total is not None:
            n, mean, squares, products, low, high = total
            columns = [n[i, j], mean[i, j], mean[j, i], squares[i, j], squares[j, i], products[i, j], low[i, j], low[j, i], high[i, j], high[j, i]]
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *map(pa.array, columns)], ["i", "j", *COUNTED, *LOWS, *HIGHS])

    parts = values.mapInArrow(moments, "i int, j int, " + ", ".join(f"{c} double" for c in (*COUNTED, *LOWS, *HIGHS)))
    pair = Window.partitionBy("i", "j")
    off = {c: F.col(c) - F.try_divide(F.sum(F.col("n") * F.col(c)).over(pair), F.sum("n").over(pair)) for c in ("mean_a", "mean_b")}
    around = {"aa": ("mean_a", "mean_a"), "bb": ("mean_b", "mean_b"), "ab": ("mean_a", "mean_b")}
    total = parts.filter("n > 0").withColumns(off).groupBy("i", "j").agg(
        F.sum("n").alias("n"),
        *[F.sum(F.col(c) + F.col("n") * F.col(a) * F.col(b)).alias(c) for c, (a, b) in around.items()],
        *[F.min(c).alias(c) for c in LOWS],
        *[F.max(c).alias(c) for c in HIGHS],
    )
    pairs = df.sparkSession.createDataFrame([(int(a), int(b), names[a], names[b]) for a, b in zip(i, j)], "i int, j int, feature_a string, feature_b string")
    r = F.try_divide(F.col("ab"), F.sqrt(F.col("aa") * F.col("bb")))
    varied = (F.col("n") >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    bounded = F.when(varied & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return pairs.join(total, ["i", "j"], "left").select(
        "feature_a", "feature_b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows"), bounded.alias("correlation")
    )
