"""Statistics frozen at a cutoff, handed to every horizon row of a group.

A snapshot at cutoff ``c`` looks at history rows (``time < c``) whose period
is in the last ``w`` periods before the latest history period ``m``
(``time > m - w``, strict). All windows and statistics of one key set are
computed in a single ``groupBy`` with conditional aggregates, so a key set
costs one exchange however many features it yields. The anchor ``m`` is a
scalar subquery evaluated once.

For several cutoffs at once, history rows are copied only to the cutoffs
whose windows can reach them and grouped by (cutoff, keys).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_STATS = ("mean", "median", "std", "min", "max")

NameFn = Callable[[str, int], str]


def _default_name(stat: str, window: int) -> str:
    return f"{stat}{window}"


def group_stat(stat: str, x: Column) -> Column:
    if stat == "mean":
        return F.avg(x)
    if stat == "median":
        return F.percentile(x, F.lit(0.5))
    if stat == "std":
        return F.stddev_samp(x)
    if stat == "min":
        return F.min(x)
    if stat == "max":
        return F.max(x)
    raise ValueError(f"unknown statistic {stat!r}; expected one of {SNAPSHOT_STATS}")


def latest_period(history: DataFrame, time: str = "week") -> Column:
    """``max(time)`` of the history as a scalar subquery column."""
    return history.agg(F.max(time)).scalar()


def snapshot_table(
    history: DataFrame,
    value: str,
    keys: Sequence[str],
    windows: Sequence[int],
    stats: Sequence[str],
    time: str = "week",
    name: NameFn = _default_name,
    anchor: Column | None = None,
) -> DataFrame:
    """One row per group with every (stat, window) statistic frozen at the history's end.

    NULL values are ignored; a group with no value inside a window gets NULL
    (a group idle for ``w`` periods, for instance).
    """
    keys = list(keys)
    m = latest_period(history, time) if anchor is None else anchor
    reach = int(max(windows))
    recent = history.filter(F.col(time) > m - F.lit(reach))
    aggs = []
    for w in windows:
        inside = F.when(F.col(time) > m - F.lit(int(w)), F.col(value))
        for s in stats:
            aggs.append(group_stat(s, inside).alias(name(s, w)))
    return recent.groupBy(*keys).agg(*aggs)


def cutoff_anchors(history: DataFrame, cutoffs: Sequence[int], time: str = "week", cutoff_col: str = "cutoff") -> DataFrame:
    """``(cutoff, _anchor)``: the latest history period before each cutoff.

    One pass reduces the history to its distinct periods (combined map-side),
    and the result has at most one row per cutoff, so it is broadcast.
    """
    cs = F.array(*[F.lit(int(c)) for c in cutoffs])
    periods = history.select(time).distinct()
    pairs = periods.withColumn(cutoff_col, F.explode(cs)).filter(F.col(time) < F.col(cutoff_col))
    return F.broadcast(pairs.groupBy(cutoff_col).agg(F.max(time).alias("_anchor")))


def snapshot_table_by_cutoff(
    history: DataFrame,
    tables,
    keys: Sequence[str],
    cutoffs: Sequence[int],
    time: str = "week",
) -> DataFrame:
    """One row per (cutoff, group): the snapshot each fold's horizon sees.

    ``tables`` lists ``(value, stats, windows, name, columns)`` for every
    value column, so all of them share one grouped aggregate. Each history
    row is copied to the cutoffs after it whose widest window still reaches
    it, then all folds are reduced together.
    """
    keys = list(keys)
    reach = max(int(max(t[2])) for t in tables)
    cs = sorted(int(c) for c in cutoffs)
    copies = history.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cs])))
    copies = copies.filter(F.col(time) < F.col("cutoff"))
    copies = copies.join(cutoff_anchors(history, cs, time), "cutoff").filter(F.col(time) > F.col("_anchor") - F.lit(reach))
    aggs, cols = [], []
    for value, stats, windows, name, wanted in tables:
        for w in windows:
            inside = F.when(F.col(time) > F.col("_anchor") - F.lit(int(w)), F.col(value))
            for s in stats:
                if name(s, w) in wanted:
                    aggs.append(group_stat(s, inside).alias(name(s, w)))
    return copies.groupBy("cutoff", *keys).agg(*aggs)


def last_value_table(
    history: DataFrame,
    value: str,
    keys: Sequence[str],
    order: Sequence[str] = ("week", "id"),
    time: str = "week",
    value_alias: str = "last_value",
    time_alias: str = "last_week",
) -> DataFrame:
    """Per group: the latest row (by ``order``) whose ``value`` is not NULL, with its period.

    Both are NULL for a group without any value. ``max`` over a struct whose
    leading fields are the order keys picks the latest row, and combines
    map-side.
    """
    keys = list(keys)
    pick = F.max(F.when(F.col(value).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(value).alias("_val"))))
    out = history.groupBy(*keys).agg(pick.alias("_last"))
    return out.select(*keys, F.col(f"_last.{time}").alias(time_alias), F.col("_last._val").alias(value_alias))


def last_value_asof(
    horizon: DataFrame,
    history: DataFrame,
    value: str,
    keys: Sequence[str],
    out: str = "last_value",
) -> DataFrame:
    """Give each horizon row its group's last non-null history value, however old (as-of at a fixed time)."""
    last = last_value_table(history, value, keys, value_alias=out).drop("last_week")
    return horizon.join(last, list(keys), "left")
