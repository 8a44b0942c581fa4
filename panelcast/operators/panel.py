"""Panel-shaped operators: stacking, splitting in time, folds and export order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINAL_CUTOFF = 146
BACKTEST_CUTOFFS = (110, 120, 130)
SERIES_KEYS = ("center_id", "meal_id")


def union_panels(history: DataFrame, horizon: DataFrame, label: str = "source") -> DataFrame:
    """UNION ALL by column name; columns missing on one side become NULL."""
    h = history.withColumn(label, F.lit("history"))
    z = horizon.withColumn(label, F.lit("horizon"))
    return h.unionByName(z, allowMissingColumns=True)


def split_label(cutoff: int, time: str = "week") -> F.Column:
    """'history' for rows before the cutoff week, 'horizon' from it on."""
    return F.when(F.col(time) < F.lit(cutoff), F.lit("history")).otherwise(F.lit("horizon"))


def time_split(panel: DataFrame, cutoff: int = FINAL_CUTOFF, time: str = "week") -> DataFrame:
    return panel.withColumn("split", split_label(cutoff, time))


def backtest_folds(
    history: DataFrame,
    horizon: DataFrame,
    cutoffs: Sequence[int] = BACKTEST_CUTOFFS,
    final_cutoff: int = FINAL_CUTOFF,
    time: str = "week",
) -> DataFrame:
    """Expanding-origin folds: one copy of every row per fold, tagged with ``cutoff`` and ``split``.

    Backtest folds cut the labelled history only; their horizons run to the
    end of the history and overlap. The final fold stacks history and the
    unlabelled horizon. The copy is an ``explode`` of a literal array, so it
    stays a narrow, shuffle-free projection.
    """
    past = history.withColumn("cutoff", F.explode(F.array(*[F.lit(int(c)) for c in cutoffs])))
    final = history.unionByName(horizon, allowMissingColumns=True).withColumn("cutoff", F.lit(int(final_cutoff)))
    folds = past.unionByName(final, allowMissingColumns=True)
    return folds.withColumn("split", F.when(F.col(time) < F.col("cutoff"), "history").otherwise("horizon"))


def fold_rows(history: DataFrame, horizon: DataFrame, cutoff: int, final_cutoff: int = FINAL_CUTOFF, time: str = "week"):
    """(history rows, horizon rows) of one fold.

    For the final cutoff the horizon is the request table; for a backtest
    cutoff it is the labelled history from the cutoff on.
    """
    past = history.filter(F.col(time) < cutoff)
    if cutoff >= final_cutoff:
        return past, horizon
    return past, history.filter(F.col(time) >= cutoff)


def trailing_filter(df: DataFrame, window: int, time: str = "week") -> DataFrame:
    """Rows of the last ``window`` periods: ``time > max(time) - window`` (strict).

    The anchor is a scalar subquery, evaluated once, not a join.
    """
    latest = df.agg(F.max(time)).scalar()
    return df.filter(F.col(time) > latest - F.lit(window))


def sort_panel(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time: str = "week", tie: str = "id") -> DataFrame:
    """Series order for export: range-partitioned global sort by keys, time, then id."""
    return df.orderBy(*keys, time, tie)
