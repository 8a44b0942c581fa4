"""Statistics of many overlapping frames of one sorted column, computed in batches.

Rows arrive sorted by group and order, so a frame is a run of neighbouring values.
A batch computes all its frames at once in numpy; only the rows that later frames
can still reach are kept for the next batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

# Values held at once while frames are computed.
FRAME_VALUES = 1 << 16


def _statistic(stat: str, frame: np.ndarray, inside: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One statistic of each row of ``frame``; NaN counts as the largest value, as in Spark."""
    if stat == "mean":
        return np.where(inside, frame, 0).sum(axis=1) / size
    if stat == "median":
        ordered, row = np.sort(np.where(inside, frame, np.nan), axis=1), np.arange(len(frame))
        return (ordered[row, (size - 1) // 2] + ordered[row, size // 2]) / 2
    if stat == "std":
        mean = np.where(inside, frame, 0).sum(axis=1) / size
        apart = frame - mean[:, None]
        np.copyto(apart, 0, where=~inside)
        spread = np.sqrt(np.einsum("ij,ij->i", apart, apart) / np.maximum(size - 1, 1))
        return np.where(spread <= 1e-15 * np.abs(mean), 0, spread)  # equal values have no spread, whatever rounding leaves
    if stat == "min":
        return np.fmin.reduce(np.where(inside, frame, np.nan), axis=1)
    if stat == "max":
        return np.where(inside, frame, -np.inf).max(axis=1)
    raise ValueError(f"unknown statistic {stat!r}")


def run_statistics(values: np.ndarray, start: np.ndarray, end: np.ndarray, stats: Sequence[str]) -> list[pa.Array]:
    """The statistics of ``values[start:end]`` for every pair of bounds; NULL where too few values are inside. -0.0 becomes 0.0."""
    size = end - start
    found = {s: np.zeros(len(size)) for s in stats}
    by_size = np.argsort(size, kind="stable")
    by_size = by_size[np.searchsorted(size[by_size], 1) :]
    while len(by_size):
        some = by_size[: max(1, FRAME_VALUES // size[by_size[0]])]
        some = some[: max(1, FRAME_VALUES // size[some[-1]])]
        by_size = by_size[len(some) :]
        n, place = size[some], np.arange(size[some[-1]])
        inside = place < n[:, None]
        frame = values[np.minimum(start[some, None] + place, len(values) - 1)]
        for s in stats:
            found[s][some] = _statistic(s, frame, inside, n)
    return [pa.array(found[s] + 0.0, mask=size < (2 if s == "std" else 1)) for s in stats]


def _column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column and which of them are not NULL."""
    column = batch.column(name)
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False), column.is_valid().to_numpy(zero_copy_only=False)


def row_frames(tables: Sequence[tuple[str, Sequence[int], Sequence[str]]], place: str) -> Callable:
    """Adds to each row the statistics of the ``w`` rows before it in its group.

    ``tables`` lists (value, windows, stats); ``place`` numbers the rows of a group from 1.
    """
    reach = max(max(windows) for _, windows, _ in tables)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [(np.empty(0), np.empty(0, dtype=bool))] * len(tables)
        for batch in batches:
            earlier = batch.column(place).to_numpy().astype(np.int64) - 1
            added = []
            for k, (value, windows, stats) in enumerate(tables):
                x, known = map(np.concatenate, zip(kept[k], _column(batch, value)))
                at = np.arange(len(x) - len(earlier), len(x))
                before = np.concatenate([[0], known.cumsum()])
                for w in windows:
                    added += run_statistics(x[known], before[at - np.minimum(earlier, w)], before[at], stats)
                kept[k] = x[-reach:], known[-reach:]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *[f"_{i}" for i in range(len(added))]])

    return add


def period_frames(keys: Sequence[str], time: str, value: str, windows: Sequence[int], stats: Sequence[str], place: str) -> Callable:
    """One row per group and period with the statistics of the group's ``w`` periods before it."""
    reach = max(windows)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, known, first, t = np.empty(0), np.empty(0, dtype=bool), np.empty(0, dtype=bool), np.empty(0, dtype=np.int64)
        for batch in batches:
            old = len(x)
            x, known = map(np.concatenate, zip((x, known), _column(batch, value)))
            first = np.concatenate([first, batch.column(place).to_numpy() == 1])
            t = np.concatenate([t, batch.column(time).to_numpy().astype(np.int64)])
            moment = (first.cumsum() << 33) + t  # ascending over groups and periods
            new = np.flatnonzero(np.diff(moment, prepend=moment[0] - 1))
            new = new[new >= old]
            before = np.concatenate([[0], known.cumsum()])
            columns = [batch.column(k).take(pa.array(new - old)) for k in [*keys, time]]
            for w in windows:
                columns += run_statistics(x[known], before[np.searchsorted(moment, moment[new] - w)], before[new], stats)
            yield pa.RecordBatch.from_arrays(columns, [*keys, time, *[f"_{i}" for i in range(len(columns) - len(keys) - 1)]])
            still = np.searchsorted(moment, moment[-1] - reach)
            x, known, first, t = x[still:], known[still:], first[still:], t[still:]

    return reduce


def _row_codes(batch: pa.RecordBatch, base: np.ndarray, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """A number per row that rows of the same ``base`` and keys share, and whether all keys are known. NULL is a key of its own."""
    codes, known = base, np.ones(len(base), dtype=bool)
    for k in keys:
        column = batch.column(k)
        known &= column.is_valid().to_numpy(zero_copy_only=False)
        codes = codes * (len(base) + 1) + column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        codes = np.unique(codes, return_inverse=True)[1]
    return codes, known


def whole_group_frames(tables: Sequence[tuple[Sequence[str], bool, str, int, Sequence[str]]], apart: Sequence[str], time: str, place: str) -> Callable:
    """Adds to each row statistics over earlier rows of several parts of its group.

    ``tables`` lists (keys, by_period, value, window, stats): the keys divide a group into parts, and a frame
    holds the ``window`` periods before the row's, or the ``window`` rows before it. Rows that differ in
    the columns ``apart`` share no frame. ``place`` numbers the rows of a group, ordered by time, from 1.
    """

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        base = (batch.column(place).to_numpy() == 1).cumsum()
        t = batch.column(time).to_numpy().astype(np.int64)
        base, _ = _row_codes(batch, base, apart)
        parts, added = {}, []
        for keys, by_period, value, window, stats in tables:
            if tuple(keys) not in parts:
                codes, complete = _row_codes(batch, base, keys)
                at = np.argsort(codes, kind="stable")
                parts[tuple(keys)] = codes[at], complete, at
            codes, complete, at = parts[tuple(keys)]
            x, known = (c[at] for c in _column(batch, value))
            before = np.concatenate([[0], known.cumsum()])
            target = np.empty(len(at), dtype=np.int64)
            if by_period:
                moment = (codes.astype(np.int64) << 33) + t[at]
                ends = np.flatnonzero(np.diff(moment, prepend=moment[0] - 1))
                starts = np.searchsorted(moment, moment[ends] - window)
                target[at] = np.searchsorted(ends, np.arange(len(at)), side="right") - 1
            else:
                ends = np.arange(len(at))
                starts = np.maximum(np.searchsorted(codes, codes), ends - window)
                target[at] = ends
            rows = pa.array(target, mask=~complete if by_period else None)
            added += [found.take(rows) for found in run_statistics(x[known], before[starts], before[ends], stats)]
        return pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *[f"_{i}" for i in range(len(added))]])

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            begins = np.flatnonzero(batch.column(place).to_numpy() == 1)
            if len(begins):
                held.append(batch.slice(0, begins[-1]))
                if any(map(len, held)):
                    yield add(pa.concat_batches(held))
                held = []
                batch = batch.slice(begins[-1])
            held.append(batch)
        if any(map(len, held)):
            yield add(pa.concat_batches(held))

    return whole_groups


def with_doubles(fields: Sequence[T.StructField], names: Sequence[str]) -> T.StructType:
    return T.StructType([*fields, *[T.StructField(n, T.DoubleType()) for n in names]])
