"""No-look-ahead feature grids over several key sets, for history and horizon rows.

A feature is (key set, statistic, window) of a value column. History rows get
the lagged rolling statistic; horizon rows of a fold get the statistic frozen
at the fold's cutoff. History features do not depend on the cutoff (every
frame looks backwards only), so they are computed once over all history and
copied into each fold; only the frozen horizon statistics are computed per
fold, grouped by (cutoff, keys) in one aggregate per key set.

The series key set uses a rows frame (previous ``w`` rows of the series); a
key set pooling several series uses a period range frame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .frames import whole_group_frames, with_doubles
from .snapshots import snapshot_table_by_cutoff
from .windows import crowded_groups, pooled_period_table, rolling_values, series_window

SERIES_KEYS = ("center_id", "meal_id")
DEMAND_KEY_SETS = (("center_id", "meal_id"), ("center_id",), ("center_id", "category"))
PRICE_KEY_SETS = DEMAND_KEY_SETS + (("meal_id",), ("city_code", "meal_id"))
GRID_STATS = ("mean", "median")
GRID_WINDOWS = (5, 60, 120)


@dataclass(frozen=True)
class Feature:
    keys: tuple[str, ...]
    stat: str
    window: int
    suffix: str = ""
    value: str = "_x"

    @property
    def name(self) -> str:
        return f"{'_'.join(self.keys)}_{self.stat}{self.window}{self.suffix}"


def full_grid(key_sets=DEMAND_KEY_SETS, stats=GRID_STATS, windows=GRID_WINDOWS, suffix: str = "", value: str = "_x") -> list[Feature]:
    return [Feature(tuple(k), s, int(w), suffix, value) for k in key_sets for s in stats for w in windows]


def _by_keys(features: Sequence[Feature]) -> dict[tuple[str, ...], list[Feature]]:
    groups: dict[tuple[str, ...], list[Feature]] = {}
    for f in features:
        groups.setdefault(f.keys, []).append(f)
    return groups


def _by_value(features: Sequence[Feature]) -> dict[str, list[Feature]]:
    groups: dict[str, list[Feature]] = {}
    for f in features:
        groups.setdefault(f.value, []).append(f)
    return groups


def _namer(fs: Sequence[Feature]):
    names = {(f.stat, f.window): f.name for f in fs}
    return lambda stat, w: names.get((stat, w), f"_unused_{stat}{w}")


def history_features(
    rows: DataFrame,
    features: Sequence[Feature],
    time: str = "week",
    until: int | None = None,
    series_keys: Sequence[str] = SERIES_KEYS,
    pooled_rows: DataFrame | None = None,
    apart: Sequence[str] = (),
    steps: dict[str, Column] | None = None,
) -> DataFrame:
    """Add every requested rolling feature to history rows (id, time, keys and value columns).

    Key sets without the first series key are reduced to (group, period) tables and joined back while the
    rows are still narrow. All others divide the rows of one first key, so a single exchange and
    sort on that key serves them together; only first keys with too many rows for one task take a way of
    their own. ``pooled_rows`` are the rows to pool, if not all of ``rows``;
    rows that differ in the columns ``apart`` count as different series. ``steps`` are further columns over
    windows of a series, added from the same exchange.
    """
    steps = steps or {}
    source = rows if pooled_rows is None else pooled_rows
    lead = series_keys[0]
    inner = [f for f in features if f.keys[0] == lead]
    out = _join_pooled(rows, source, [f for f in features if f.keys[0] != lead], time, until)
    if not inner:
        return out.withColumns(steps)
    crowded = crowded_groups(rows, [lead])
    if crowded is None:
        return _by_lead(out, inner, time, series_keys, apart, steps)
    some = _by_lead(out.join(crowded, lead, "left_anti"), inner, time, series_keys, apart, steps)
    pooled = [f for f in inner if f.keys != tuple(series_keys)]
    large = _join_pooled(out.join(crowded, lead, "left_semi").withColumns(steps), source.join(crowded, lead, "left_semi"), pooled, time, until)
    series = [(value, sorted({f.window for f in fs}), sorted({f.stat for f in fs}), _namer(fs)) for value, fs in _by_value([f for f in inner if f not in pooled]).items()]
    if series:
        large = rolling_values(large, series, [*series_keys, *apart], order=(time, "id"))
    return some.unionByName(large.select(*some.columns))


def _join_pooled(rows: DataFrame, source: DataFrame, features: Sequence[Feature], time: str, until: int | None) -> DataFrame:
    """Add pooled features of ``source`` by joining one table per key set and value.

    Each table is written first: Spark then knows its size, and shuffles the rows only for tables
    too large to broadcast. Long key sets have the larger tables and come first, while the rows are narrow.
    """
    for keys, fs in sorted(_by_keys(features).items(), key=lambda group: -len(group[0])):
        for value, vfs in _by_value(fs).items():
            stats, windows = sorted({f.stat for f in vfs}), sorted({f.window for f in vfs})
            table = pooled_period_table(source, value, keys, windows, stats, time=time, until=until, name=_namer(vfs))
            table = table.select(*keys, time, *[f.name for f in vfs])
            path = f"{new_work_dir(rows.sparkSession, 'pooled_periods')}/rows"
            table.write.parquet(path)
            rows = rows.join(rows.sparkSession.read.schema(table.schema).parquet(path), [*keys, time], "left")
    return rows


def _by_lead(rows: DataFrame, features: Sequence[Feature], time: str, series_keys: Sequence[str], apart: Sequence[str], steps: dict[str, Column]) -> DataFrame:
    """Add features whose keys all begin with the first series key, from one pass over the rows of each such key."""
    dealt = rows.repartition(series_keys[0]).withColumns(steps)
    placed = dealt.withColumn("_place", F.row_number().over(series_window([series_keys[0]], (time, "id"))))
    placed = placed.sortWithinPartitions(series_keys[0], time, "id")  # Spark may run the windows of ``steps`` last, which order rows by series
    frames: dict[tuple, list[Feature]] = {}
    for f in features:
        frames.setdefault((f.keys[1:], f.keys != tuple(series_keys), f.value, f.window), []).append(f)
    add = whole_group_frames([(*frame, [f.stat for f in fs]) for frame, fs in frames.items()], apart, time, "_place")
    names = [f.name for fs in frames.values() for f in fs]
    return placed.mapInArrow(add, with_doubles(placed.schema.fields, names)).drop("_place")


def horizon_features(
    history_rows: DataFrame,
    horizon_rows: DataFrame,
    features: Sequence[Feature],
    cutoffs: Sequence[int],
    time: str = "week",
) -> DataFrame:
    """Add frozen snapshot features to horizon rows tagged with ``cutoff``.

    ``history_rows`` are all labelled rows; each fold sees those before its
    cutoff. One grouped aggregate per key set covers every value column.
    """
    out = horizon_rows
    for keys, fs in _by_keys(features).items():
        tables = []
        for value, vfs in _by_value(fs).items():
            stats = sorted({f.stat for f in vfs})
            windows = sorted({f.window for f in vfs})
            tables.append((value, stats, windows, _namer(vfs), [f.name for f in vfs]))
        snap = snapshot_table_by_cutoff(history_rows, tables, keys, cutoffs, time=time)
        out = out.join(snap, ["cutoff", *keys], "left")
    return out


def fold_grid(
    history_rows: DataFrame,
    horizon_rows: DataFrame,
    features: Sequence[Feature],
    cutoffs: Sequence[int],
    time: str = "week",
) -> DataFrame:
    """One row per (cutoff, id): history rows with rolling features, horizon rows with frozen ones.

    ``history_rows`` hold every labelled row; ``horizon_rows`` carry a
    ``cutoff`` column naming the fold each belongs to. Returns cutoff, id,
    split and the feature columns.
    """
    names = [f.name for f in features]
    cs = sorted(int(c) for c in cutoffs)
    used = dict.fromkeys(["id", time, *SERIES_KEYS, *[c for f in features for c in (*f.keys, f.value)]])
    hist = history_features(history_rows.select(*used), features, time=time, until=max(cs) - 1)
    hist = hist.select("id", time, *names).withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cs])))
    hist = hist.filter(F.col(time) < F.col("cutoff")).select("cutoff", "id", F.lit("history").alias("split"), *names)
    hor = horizon_features(history_rows, horizon_rows, features, cs, time=time)
    hor = hor.select("cutoff", "id", F.lit("horizon").alias("split"), *names)
    return hist.unionByName(hor)
