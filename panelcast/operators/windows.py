"""Backward-looking window statistics over a panel of time series.

Two kinds of frame are supported, both strictly before the current row:

* **Series rows** (``rolling_rows``): the ``w`` rows just before a row in its
  own series ordered by (time, id), whatever periods are missing. One
  exchange on the series keys and one sort serve every statistic of every
  window, which are computed for a batch of rows at a time.
* **Pooled periods** (``pooled_rolling``): every row of a group that pools
  several series, with time in ``[t - w, t - 1]``. The value set depends only
  on (group, period), so rows are first reduced to one row per (group,
  period) or per (group, period, value) and the frame runs on that summary.
  A group holding a third of all rows therefore never lands in one task
  as raw rows.

Exact medians over the pooled frames of crowded groups are found by rank: counts per cell of the value
range tell which few values can be the median of a frame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import period_frames, row_frames, with_doubles

ROLLING_STATS = ("mean", "median", "std", "min", "max")

NameFn = Callable[[str, int], str]


def _default_name(stat: str, window: int) -> str:
    return f"{stat}{window}"


def series_window(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def rolling_values(
    df: DataFrame,
    tables: Sequence[tuple[str, Sequence[int], Sequence[str], NameFn]],
    keys: Sequence[str],
    order: Sequence[str] = ("week", "id"),
) -> DataFrame:
    """Like ``rolling_rows`` for several value columns: ``tables`` lists (value, windows, stats, name)."""
    for stat in (s for _, _, stats, _ in tables for s in stats):
        if stat not in ROLLING_STATS:
            raise ValueError(f"unknown statistic {stat!r}; expected one of {ROLLING_STATS}")
    tables = [(value, [int(w) for w in windows], list(stats), name) for value, windows, stats, name in tables]
    names = [name(s, w) for _, windows, stats, name in tables for w in windows for s in stats]
    # the window brings each series together in order, and its row numbers tell where a series begins
    placed = df.withColumn("_place", F.row_number().over(series_window(keys, order)))
    add = row_frames([t[:3] for t in tables], "_place")
    return placed.mapInArrow(add, with_doubles(placed.schema.fields, names)).drop("_place")


def rolling_rows(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    windows: Sequence[int],
    stats: Sequence[str],
    order: Sequence[str] = ("week", "id"),
    name: NameFn = _default_name,
) -> DataFrame:
    """Add lagged statistics over the ``w`` previous rows of each series (current row excluded).

    NULL values are ignored; a frame with no value gives NULL, so each series'
    first row is NULL. ``std`` is the sample deviation (NULL below two values).
    """
    return rolling_values(df, [(value, windows, stats, name)], keys, order)


def _period_summary(df: DataFrame, value: str, keys: Sequence[str], time: str) -> DataFrame:
    x = F.col(value)
    return df.groupBy(*keys, time).agg(
        F.sum(x).alias("_sum"), F.count(x).alias("_n"), F.sum(x * x).alias("_squares"), F.min(x).alias("_min"), F.max(x).alias("_max")
    )


def _pooled_stat(stat: str, frame: Window) -> Column:
    """A statistic of all values in a frame of period summaries."""
    n, total = F.sum("_n").over(frame).cast("double"), F.sum("_sum").over(frame)
    low, high = F.min("_min").over(frame), F.max("_max").over(frame)
    if stat == "mean":
        return F.try_divide(total, n)
    if stat == "min":
        return low
    if stat == "max":
        return high
    if stat == "std":
        variance = F.try_divide(F.sum("_squares").over(frame) - F.try_divide(total * total, n), n - 1)
        # equal values have no spread, whatever rounding leaves of the difference
        return F.when(variance.isNotNull(), F.when((low == high) | (variance < 0), 0.0).otherwise(F.sqrt(variance)))
    raise ValueError(f"unknown statistic {stat!r}; expected one of {ROLLING_STATS}")


def pooled_period_table(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    windows: Sequence[int],
    stats: Sequence[str],
    time: str = "week",
    until: int | None = None,
    name: NameFn = _default_name,
) -> DataFrame:
    """One row per (group, period) holding the lagged pooled statistics of that period.

    ``until`` bounds the target periods (the last period that needs a value).
    Rows with a NULL group key form no group.
    """
    keys = list(keys)
    keyed = df.select(*keys, time, value).dropna(subset=keys)
    if "median" not in stats:
        return _summary_table(keyed, value, keys, windows, stats, time, name)
    crowded = crowded_groups(keyed, keys)
    some = keyed if crowded is None else keyed.join(crowded, keys, "left_anti")
    # these groups are small enough to look at every value of a frame
    placed = some.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(time)))
    widths, names = [int(w) for w in windows], [name(s, w) for w in windows for s in stats]
    reduce = period_frames(keys, time, value, widths, stats, "_place")
    table = placed.mapInArrow(reduce, with_doubles([placed.schema[c] for c in [*keys, time]], names))
    if crowded is None:
        return table
    large = keyed.join(crowded, keys, "left_semi")
    simple = [s for s in stats if s != "median"]
    medians = pooled_median_table(large.filter(F.col(value).isNotNull()), value, keys, windows, time, until, name)
    if simple:
        medians = _summary_table(large, value, keys, windows, simple, time, name).join(medians, [*keys, time], "full")
    return table.unionByName(medians)


def _summary_table(df: DataFrame, value: str, keys: list[str], windows: Sequence[int], stats: Sequence[str], time: str, name: NameFn) -> DataFrame:
    summary = _period_summary(df, value, keys, time)
    base = Window.partitionBy(*keys).orderBy(F.col(time).cast("long"))
    frames = {w: base.rangeBetween(-int(w), -1) for w in windows}
    return summary.select(*keys, time, *[_pooled_stat(s, frame).alias(name(s, w)) for w, frame in frames.items() for s in stats])


# Groups with more rows are not sorted whole in one task.
CROWDED_ROWS = 50_000


def crowded_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """The groups of more than ``CROWDED_ROWS`` rows, for a broadcast join; None if there are none.

    They are counted at once, as the way to their medians depends on them, and number one
    in ``CROWDED_ROWS`` rows at most. A group is only as large as its first key lets it
    be, so whole keys are counted under crowded first keys only.
    """
    groups = None
    for some in dict.fromkeys([(keys[0],), tuple(keys)]):
        sizes = df.groupBy(*some).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > CROWDED_ROWS).drop("_n")
        found = sizes.collect()
        if not found:
            return None
        groups = F.broadcast(df.sparkSession.createDataFrame(found, sizes.schema))
        df = df.join(groups, list(some), "left_semi")
    return groups


# Cells between the lowest and highest period median of a group, in which its values are counted.
MEDIAN_CELLS = 256


def _median_places(periods: np.ndarray, cells: np.ndarray, counts: np.ndarray, windows: Sequence[int], until: int | None) -> pd.DataFrame:
    """Where one group's lagged medians lie: per target period and window, the cell and the rank inside it.

    An even count has two middle values and gives two rows. Running counts over
    periods, subtracted, count the cells of any frame, so the table held here has
    one row per period and one column per cell, however many rows the group has.
    """
    first, span = int(periods.min()), int(periods.max() - periods.min()) + 1
    used, at = np.unique(cells, return_inverse=True)
    table = np.zeros((span + 1, len(used)), dtype=np.int64)
    np.add.at(table, (periods - first + 1, at), counts)
    before = table.cumsum(axis=0)
    last = first + span - 1 + max(windows)
    targets = np.arange(first + 1, (last if until is None else min(last, until)) + 1)
    found = []
    for w in windows:
        inside = before[np.minimum(targets - first, span)] - before[np.clip(targets - w - first, 0, span)]
        running = np.pad(inside.cumsum(axis=1), ((0, 0), (1, 0)))
        n = running[:, -1]
        for rank, needed in (((n + 1) // 2, n > 0), (n // 2 + 1, (n > 0) & (n % 2 == 0))):
            rows = np.flatnonzero(needed)
            cell = (running[rows, 1:] < rank[rows, None]).sum(axis=1)
            found.append((targets[rows], np.full(len(rows), w), used[cell], rank[rows] - running[rows, cell]))
    return pd.DataFrame(dict(zip(("_t", "_w", "_cell", "_rank"), map(np.concatenate, zip(*found)))))


def pooled_median_table(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    windows: Sequence[int],
    time: str = "week",
    until: int | None = None,
    name: NameFn = _default_name,
) -> DataFrame:
    """Exact lagged medians per (group, target period) over periods ``[t - w, t - 1]``.

    The median of several periods lies between their lowest and highest median.
    That range of each group is cut into ``MEDIAN_CELLS`` cells, and values are
    counted per (group, period, cell). These counts tell which cell holds the
    middle of each frame, and at which rank; only the values of that cell are then
    looked at. A value is so read for few target periods, not for all that it can
    reach. Values outside the range share one cell on either side.
    """
    keys = list(keys)
    windows = [int(w) for w in windows]
    source = df if until is None else df.filter(F.col(time) < F.lit(int(until)))
    counts = source.groupBy(*keys, time, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    middles = counts.groupBy(*keys, time).agg(F.percentile("_v", F.lit(0.5), F.col("_c")).alias("_m"))
    ranges = middles.groupBy(*keys).agg(F.min("_m").alias("_low"), F.max("_m").alias("_high"))
    step = F.coalesce(F.floor(F.try_divide(F.col("_v") - F.col("_low"), F.col("_high") - F.col("_low")) * MEDIAN_CELLS), F.lit(0))
    cell = F.when(F.col("_v") < F.col("_low"), 0).when(F.col("_v") > F.col("_high"), MEDIAN_CELLS + 1).otherwise(1 + F.least(step, F.lit(MEDIAN_CELLS - 1)))
    placed = counts.join(ranges, keys).select(*keys, time, "_v", "_c", cell.cast("int").alias("_cell"))
    histogram = placed.groupBy(*keys, time, "_cell").agg(F.sum("_c").alias("_c"))

    def places(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        found = _median_places(part[time].to_numpy(), part["_cell"].to_numpy(), part["_c"].to_numpy(), windows, until)
        for k, v in zip(keys, key):
            found[k] = v
        return found

    kinds = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    wanted = histogram.groupBy(*keys).applyInPandas(places, f"{kinds}, _t int, _w int, _cell int, _rank bigint")
    reached = placed.join(wanted, [*keys, "_cell"]).filter((F.col(time) < F.col("_t")) & (F.col(time) >= F.col("_t") - F.col("_w")))
    ascending = Window.partitionBy(*keys, "_cell", "_t", "_w", "_rank").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = reached.withColumn("_upto", F.sum("_c").over(ascending)).filter(F.col("_rank").between(F.col("_upto") - F.col("_c") + 1, F.col("_upto")))
    medians = [F.avg(F.when(F.col("_w") == w, F.col("_v"))).alias(name("median", w)) for w in windows]
    return picked.groupBy(*keys, F.col("_t").alias(time)).agg(*medians)


def attach_period_table(df: DataFrame, table: DataFrame, keys: Sequence[str], time: str = "week") -> DataFrame:
    """Left-join a (group, period) table back to the rows; NULL keys match nothing.

    The table is computed from the rows themselves, so its size is only known
    at run time: AQE measures the shuffled table and turns the join into a
    broadcast when it is small, and keeps a shuffle join when it is not.
    """
    return df.join(table, [*keys, time], "left")


def pooled_rolling(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    windows: Sequence[int],
    stats: Sequence[str],
    time: str = "week",
    until: int | None = None,
    name: NameFn = _default_name,
) -> DataFrame:
    """Add lagged pooled statistics for each row's group and period."""
    table = pooled_period_table(df, value, keys, windows, stats, time, until, name)
    return attach_period_table(df, table, keys, time)


def lag_value(value: str, keys: Sequence[str], order: Sequence[str] = ("week", "id")) -> Column:
    """The previous row's ``value`` in the series (NULL for the first row)."""
    return F.lag(value).over(series_window(keys, order))


def series_diff(value: str, keys: Sequence[str], order: Sequence[str] = ("week", "id")) -> Column:
    """``value`` minus that of the previous row of the series."""
    return F.col(value) - lag_value(value, keys, order)


def period_gap(keys: Sequence[str], time: str = "week", order: Sequence[str] = ("week", "id")) -> Column:
    """Periods since the series' previous row (0 when two rows share a period)."""
    return (F.col(time) - lag_value(time, keys, order)).cast("int")


def carryover_mean(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    window: int,
    order: Sequence[str] = ("week", "id"),
    out: str = "carry_mean",
) -> DataFrame:
    """Compatibility statistic: a trailing mean shifted over the whole key-ordered table.

    ``s`` is the mean over a row and the ``window - 1`` rows before it in its
    series; each row takes ``s`` of the row before it in the global order
    (keys, then order), so a series' first row carries the previous series'
    final value. Instead of one unpartitioned window over all rows, the
    carry is resolved in two levels: the last ``s`` of every series, then
    the previous series of the same leading key, then (one row per leading
    key) the previous leading key. Only the last level is unpartitioned, and
    it has one row per leading key.
    """
    keys = list(keys)
    lead, rest = keys[0], keys[1:]
    sw = series_window(keys, order)
    s = F.avg(value).over(sw.rowsBetween(-(int(window) - 1), 0))
    staged = df.withColumn("_s", s).withColumn("_pos", F.row_number().over(series_window(keys, [F.col(o).desc() for o in order])))
    within = F.lag("_s").over(sw)
    staged = staged.withColumn("_within", within)
    last = staged.filter("_pos = 1").select(*keys, F.col("_s").alias("_last_s"))
    if rest:
        per_lead = Window.partitionBy(lead).orderBy(*rest)
        last = last.withColumn("_prev_same_lead", F.lag("_last_s").over(per_lead))
        last = last.withColumn("_lead_rank", F.row_number().over(per_lead))
        lead_last = last.withColumn("_lead_pos", F.row_number().over(Window.partitionBy(lead).orderBy(*[F.col(r).desc() for r in rest])))
        lead_last = lead_last.filter("_lead_pos = 1").select(lead, F.col("_last_s").alias("_lead_last_s"))
        lead_last = lead_last.withColumn("_prev_lead", F.lag("_lead_last_s").over(Window.orderBy(lead))).select(lead, "_prev_lead")
        last = last.join(lead_last, lead, "left")
        last = last.withColumn("_carry_in", F.when(F.col("_lead_rank") == 1, F.col("_prev_lead")).otherwise(F.col("_prev_same_lead")))
    else:
        last = last.withColumn("_carry_in", F.lag("_last_s").over(Window.orderBy(lead)))
    firsts = last.select(*keys, "_carry_in")
    staged = staged.join(firsts, keys, "left")
    first_row = F.row_number().over(sw) == 1
    staged = staged.withColumn(out, F.when(first_row, F.col("_carry_in")).otherwise(F.col("_within")))
    return staged.drop("_s", "_pos", "_within", "_carry_in")
