"""Feature jobs: rolling and frozen statistics, lags, gaps and price features.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; optional
arguments (cutoff, windows) have the defaults of the forecasting setup:
windows of 5, 60 and 120, the final cutoff at week 146 and backtest cutoffs
at 110, 120 and 130. ``x`` is always ``ln(1 + value)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import log_value, relative_discount, safe_ratio, seasonal_index
from ..operators.correlation import pairwise_correlation
from ..operators.grids import DEMAND_KEY_SETS, GRID_STATS, GRID_WINDOWS, PRICE_KEY_SETS, SERIES_KEYS, Feature, fold_grid, full_grid, history_features
from ..operators.joins import enrich_dimensions
from ..operators.panel import BACKTEST_CUTOFFS, FINAL_CUTOFF
from ..operators.snapshots import last_value_table, snapshot_table
from ..operators.windows import carryover_mean, lag_value, period_gap, pooled_rolling, rolling_rows, series_diff
from .inputs import FACTS_CTE_SQL, PanelInputs, load_inputs

WINDOWS = GRID_WINDOWS
SPREAD_STATS = ("std", "min", "max")
SERIES = list(SERIES_KEYS)


def with_keys(inputs: PanelInputs, df: DataFrame) -> DataFrame:
    """Attach the pooled-key attributes: category (meal) and city_code (center)."""
    return enrich_dimensions(df, inputs.meals.select("meal_id", "category"), inputs.centers.select("center_id", "city_code"))


def history_before(inputs: PanelInputs, cutoff: int) -> DataFrame:
    return inputs.history.filter(F.col("week") < cutoff)


def fold_horizon(inputs: PanelInputs, cutoffs: Sequence[int], final_cutoff: int = FINAL_CUTOFF) -> DataFrame:
    """Horizon rows of every fold, tagged with ``cutoff``: labelled rows from a backtest
    cutoff on, and the request rows for the final cutoff."""
    past = [int(c) for c in cutoffs if int(c) < final_cutoff]
    parts = []
    if past:
        h = inputs.history.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in past])))
        parts.append(h.filter(F.col("week") >= F.col("cutoff")))
    if any(int(c) >= final_cutoff for c in cutoffs):
        parts.append(inputs.horizon.withColumn("num_orders", F.lit(None).cast("double")).withColumn("cutoff", F.lit(int(final_cutoff))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_history(inputs: PanelInputs, cutoffs: Sequence[int]) -> DataFrame:
    h = inputs.history.withColumn("cutoff", F.explode(F.array(*[F.lit(int(c)) for c in cutoffs])))
    return h.filter(F.col("week") < F.col("cutoff"))


def horizon_for(inputs: PanelInputs, cutoff: int) -> DataFrame:
    return fold_horizon(inputs, [cutoff]).drop("cutoff")


# ---------------------------------------------------------------- series rolling statistics


def _series_rolling(spark: SparkSession, data_dir: str, stat: str, cutoff: int, windows: Sequence[int]) -> DataFrame:
    history = history_before(load_inputs(spark, data_dir, materialize=False), cutoff).withColumn("_x", log_value("num_orders"))
    out = rolling_rows(history.select("id", "week", *SERIES, "_x"), "_x", SERIES, windows, [stat])
    return out.select("id", *[f"{stat}{w}" for w in windows])


def rolling_mean(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Lagged mean of log orders over the previous 5, 60 and 120 rows of each series."""
    return _series_rolling(spark, data_dir, "mean", cutoff, windows)


def rolling_median(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Lagged exact median of log orders over the previous 5, 60 and 120 rows of each series."""
    return _series_rolling(spark, data_dir, "median", cutoff, windows)


def rolling_std(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Lagged sample deviation of log orders over the previous 5, 60 and 120 rows of each series."""
    return _series_rolling(spark, data_dir, "std", cutoff, windows)


def rolling_min(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Lagged minimum of log orders over the previous 5, 60 and 120 rows of each series."""
    return _series_rolling(spark, data_dir, "min", cutoff, windows)


def rolling_max(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Lagged maximum of log orders over the previous 5, 60 and 120 rows of each series."""
    return _series_rolling(spark, data_dir, "max", cutoff, windows)


def rolling_pooled(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS, stats=GRID_STATS):
    """Lagged mean and median of log orders pooled over a center, and over a center and category."""
    inputs = load_inputs(spark, data_dir)
    rows = with_keys(inputs, history_before(inputs, cutoff)).withColumn("_x", log_value("num_orders"))
    out = rows
    cols = []
    for keys, label in ((["center_id"], "center"), (["center_id", "category"], "center_category")):
        name = lambda s, w, label=label: f"{label}_{s}{w}"
        out = pooled_rolling(out, "_x", keys, windows, stats, until=cutoff - 1, name=name)
        cols += [name(s, w) for s in stats for w in windows]
    return out.select("id", *cols)


def rolling_pooled_spread(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Lagged sample deviation, minimum and maximum of log orders pooled like ``rolling_pooled``."""
    return rolling_pooled(spark, data_dir, cutoff, windows, SPREAD_STATS)


def rolling_carryover(spark, data_dir, cutoff: int = FINAL_CUTOFF, window: int = 5):
    """Compatibility: the series' trailing mean shifted over the whole sorted table."""
    history = history_before(load_inputs(spark, data_dir), cutoff).withColumn("_x", log_value("num_orders"))
    out = carryover_mean(history, "_x", SERIES, window, out=f"carry_mean{window}")
    return out.select("id", f"carry_mean{window}")


def lag_target(spark, data_dir, cutoff: int = FINAL_CUTOFF):
    """The previous row's raw order count in each series, for history rows."""
    history = history_before(load_inputs(spark, data_dir, materialize=False), cutoff)
    return history.select("id", lag_value("num_orders", SERIES).alias("last_order"))


def _all_facts(inputs: PanelInputs) -> DataFrame:
    return inputs.history.drop("num_orders").unionByName(inputs.horizon)


def base_price_change(spark, data_dir):
    """Base price change since the series' previous row, across history and horizon."""
    facts = _all_facts(load_inputs(spark, data_dir, materialize=False))
    return facts.select("id", series_diff("base_price", SERIES).alias("base_price_diff"))


def week_gap(spark, data_dir):
    """Weeks since the series' previous row, over history and horizon."""
    facts = _all_facts(load_inputs(spark, data_dir, materialize=False))
    return facts.select("id", period_gap(SERIES).alias("week_gap"))


# ---------------------------------------------------------------- frozen snapshots


def _snapshot(spark, data_dir, stat: str, cutoff: int, windows: Sequence[int]) -> DataFrame:
    inputs = load_inputs(spark, data_dir)
    history = history_before(inputs, cutoff).withColumn("_x", log_value("num_orders"))
    snap = snapshot_table(history, "_x", SERIES, windows, [stat])
    horizon = horizon_for(inputs, cutoff).select("id", *SERIES)
    return horizon.join(snap, SERIES, "left").select("id", *[f"{stat}{w}" for w in windows])


def snapshot_mean(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Series mean of log orders over the last 5, 60 and 120 history weeks, for every horizon row."""
    return _snapshot(spark, data_dir, "mean", cutoff, windows)


def snapshot_median(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Series exact median of log orders over the last 5, 60 and 120 history weeks."""
    return _snapshot(spark, data_dir, "median", cutoff, windows)


def snapshot_std(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Series sample deviation of log orders over the last 5, 60 and 120 history weeks."""
    return _snapshot(spark, data_dir, "std", cutoff, windows)


def snapshot_min(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Series minimum of log orders over the last 5, 60 and 120 history weeks."""
    return _snapshot(spark, data_dir, "min", cutoff, windows)


def snapshot_max(spark, data_dir, cutoff: int = FINAL_CUTOFF, windows=WINDOWS):
    """Series maximum of log orders over the last 5, 60 and 120 history weeks."""
    return _snapshot(spark, data_dir, "max", cutoff, windows)


def series_last_value(spark, data_dir, cutoff: int = FINAL_CUTOFF):
    """Each series' latest non-null order count before the cutoff, with its week."""
    history = history_before(load_inputs(spark, data_dir), cutoff)
    return last_value_table(history, "num_orders", SERIES, value_alias="last_orders", time_alias="last_week")


def horizon_last_order(spark, data_dir, cutoff: int = FINAL_CUTOFF):
    """Each horizon row's series' last known order count before the cutoff (as-of join)."""
    inputs = load_inputs(spark, data_dir)
    last = last_value_table(history_before(inputs, cutoff), "num_orders", SERIES, value_alias="last_order").drop("last_week")
    return horizon_for(inputs, cutoff).select("id", *SERIES).join(last, SERIES, "left").select("id", "last_order")


def center_first_week_table(inputs: PanelInputs) -> DataFrame:
    facts = inputs.history.select("center_id", "week").unionByName(inputs.horizon.select("center_id", "week"))
    return facts.groupBy("center_id").agg(F.min("week").cast("int").alias("week_start"))


def center_first_week(spark, data_dir):
    """First week in which each center appears, over history and horizon."""
    return center_first_week_table(load_inputs(spark, data_dir))


def center_first_week_compat(spark, data_dir):
    """Compatibility: the first week of the center's lowest meal id, history rows first."""
    inputs = load_inputs(spark, data_dir)
    h = inputs.history.select("center_id", "meal_id", "week", F.lit(0).alias("_side"))
    z = inputs.horizon.select("center_id", "meal_id", "week", F.lit(1).alias("_side"))
    first = F.min(F.struct("_side", "meal_id", "week"))
    return h.unionByName(z).groupBy("center_id").agg(first.alias("_f")).select("center_id", F.col("_f.week").cast("int").alias("week_start"))


# ---------------------------------------------------------------- row-level transforms


def week_of_year(spark, data_dir):
    """Week-of-year slot (week mod 52) of every panel row."""
    return _all_facts(load_inputs(spark, data_dir, materialize=False)).select("id", seasonal_index("week").alias("week_year"))


def discount(spark, data_dir):
    """(checkout - base) / base for every panel row; negative for a markdown."""
    return _all_facts(load_inputs(spark, data_dir, materialize=False)).select("id", relative_discount().alias("discount"))


def log_scale(spark, data_dir):
    """ln(1 + orders) and ln(1 + checkout price) of history rows."""
    h = load_inputs(spark, data_dir, materialize=False).history
    return h.select("id", log_value("num_orders").alias("log_orders"), log_value("checkout_price").alias("log_checkout"))


def last_known_orders(inputs: PanelInputs, cutoffs: Sequence[int]) -> DataFrame:
    """``last_order`` per (cutoff, series): the series' latest non-null order count before the cutoff."""
    pick = F.max(F.when(F.col("num_orders").isNotNull(), F.struct("week", "id", "num_orders")))
    last = fold_history(inputs, cutoffs).groupBy("cutoff", *SERIES).agg(pick.alias("_l"))
    return last.select("cutoff", *SERIES, F.col("_l.num_orders").alias("last_order"))


def last_order_table(inputs: PanelInputs, cutoffs: Sequence[int]) -> DataFrame:
    """``last_order`` per (cutoff, id): the previous row's orders for history rows,
    the series' last known orders before the cutoff for horizon rows."""
    hist = inputs.history.select("id", *SERIES, "week", lag_value("num_orders", SERIES).alias("last_order"))
    hist = hist.withColumn("cutoff", F.explode(F.array(*[F.lit(int(c)) for c in cutoffs]))).filter(F.col("week") < F.col("cutoff"))
    hist = hist.select("cutoff", "id", "last_order")
    hor = fold_horizon(inputs, cutoffs).select("cutoff", "id", *SERIES).join(last_known_orders(inputs, cutoffs), ["cutoff", *SERIES], "left")
    return hist.unionByName(hor.select("cutoff", "id", "last_order"))


def demand_price_ratio(spark, data_dir, cutoff: int = FINAL_CUTOFF):
    """Previous known orders per unit of base price, for history and horizon rows."""
    inputs = load_inputs(spark, data_dir)
    last = last_order_table(inputs, [cutoff]).drop("cutoff")
    prices = inputs.history.filter(F.col("week") < cutoff).select("id", "base_price").unionByName(horizon_for(inputs, cutoff).select("id", "base_price"))
    out = prices.join(last, "id", "left")
    return out.select("id", "last_order", safe_ratio("last_order", "base_price").alias("disc_rat"))


def price_change_table(inputs: PanelInputs, cutoffs: Sequence[int]) -> DataFrame:
    """``price_diff`` per (cutoff, id): base price change over the series' mean log checkout price.

    The change runs over all facts, whatever the cutoff; the mean is the
    120-row lagged mean for history rows and the frozen 120-week mean for
    horizon rows.
    """
    diff = _all_facts(inputs).select("id", series_diff("base_price", SERIES).alias("_diff"))
    feature = [Feature(SERIES_KEYS, "mean", 120, "_p", "_xp")]
    rows = inputs.history.withColumn("_xp", log_value("checkout_price"))
    horizon = fold_horizon(inputs, cutoffs)
    grid = fold_grid(rows, horizon, feature, cutoffs)
    out = grid.join(diff, "id", "left")
    return out.select("cutoff", "id", safe_ratio("_diff", feature[0].name).alias("price_diff"))


def scaled_price_change(spark, data_dir, cutoff: int = FINAL_CUTOFF):
    """Base price change since the series' previous row over its mean log checkout price."""
    inputs = load_inputs(spark, data_dir)
    return price_change_table(inputs, [cutoff]).select("id", "price_diff")


# ---------------------------------------------------------------- feature grids

DEMAND_FEATURES = full_grid(DEMAND_KEY_SETS, GRID_STATS, GRID_WINDOWS, value="_x_orders")
PRICE_FEATURES = full_grid(PRICE_KEY_SETS, GRID_STATS, GRID_WINDOWS, suffix="_price", value="_x_price")
SPREAD_KEY_SETS = (("center_id",), ("center_id", "category"))
SPREAD_FEATURES = full_grid(SPREAD_KEY_SETS, SPREAD_STATS, GRID_WINDOWS, value="_x_orders")


def with_logs(rows: DataFrame) -> DataFrame:
    """Add the log-scale orders and checkout price that features are made of."""
    return rows.withColumns({"_x_orders": log_value("num_orders"), "_x_price": log_value("checkout_price")})


def keyed_history(inputs: PanelInputs) -> DataFrame:
    """Labelled rows with the pooled keys and both log-scale values."""
    return with_logs(with_keys(inputs, inputs.history))


def feature_grid(inputs: PanelInputs, cutoffs: Sequence[int], features) -> DataFrame:
    """Any mix of demand and price features for the folds at ``cutoffs``."""
    horizon = with_keys(inputs, fold_horizon(inputs, cutoffs))
    return fold_grid(keyed_history(inputs), horizon, features, cutoffs)


def demand_grid(inputs: PanelInputs, cutoffs: Sequence[int], features=DEMAND_FEATURES) -> DataFrame:
    return feature_grid(inputs, cutoffs, features)


def price_grid(inputs: PanelInputs, cutoffs: Sequence[int], features=PRICE_FEATURES) -> DataFrame:
    return feature_grid(inputs, cutoffs, features)


def demand_feature_grid(spark, data_dir, cutoff: int = FINAL_CUTOFF):
    """Eighteen features of log orders: rolling for history rows, frozen at the cutoff for horizon rows."""
    grid = demand_grid(load_inputs(spark, data_dir), [cutoff])
    return grid.select("id", "split", *[f.name for f in DEMAND_FEATURES])


def price_feature_grid(spark, data_dir, cutoff: int = FINAL_CUTOFF):
    """Thirty features of log checkout price over five key sets."""
    grid = price_grid(load_inputs(spark, data_dir), [cutoff])
    return grid.select("id", "split", *[f.name for f in PRICE_FEATURES])


def pooled_spread_grid(spark, data_dir, cutoff: int = FINAL_CUTOFF):
    """Deviation, minimum and maximum of log orders over a center, and over a center and category."""
    grid = feature_grid(load_inputs(spark, data_dir), [cutoff], SPREAD_FEATURES)
    return grid.select("id", "split", *[f.name for f in SPREAD_FEATURES])


def feature_correlation(spark, data_dir, cutoff: int = 130):
    """Correlation of every pair of the rolling features and log orders, over the history before ``cutoff``.

    Strongly correlated features say the same twice; this names them.
    """
    inputs = load_inputs(spark, data_dir)
    features = DEMAND_FEATURES + PRICE_FEATURES
    rows = history_features(keyed_history(inputs).filter(F.col("week") < cutoff), features, until=cutoff - 1)
    return pairwise_correlation(rows.select(*[f.name for f in features], F.col("_x_orders").alias("log_orders")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states its job's result over views named after the input
# tables; ``ln(1 + v)`` stands for log1p, which DuckDB lacks.

_SERIES_WINDOW = "PARTITION BY center_id, meal_id ORDER BY week, id"
_SQL_AGG = {"mean": "avg", "median": "median", "std": "stddev_samp", "min": "min", "max": "max"}


def _rolling_sql(stat: str) -> str:
    cols = ",\n       ".join(
        f"{_SQL_AGG[stat]}(x) OVER ({_SERIES_WINDOW} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) AS {stat}{w}" for w in WINDOWS
    )
    return f"""
WITH {FACTS_CTE_SQL}, h AS (SELECT *, ln(1 + num_orders) AS x FROM history WHERE week < 146)
SELECT id,
       {cols}
FROM h
"""


def _pooled_spread_sql() -> str:
    cols = []
    for keys, label, known in (("center_id", "center", "TRUE"), ("center_id, category", "center_category", "category IS NOT NULL")):
        for s in SPREAD_STATS:
            for w in WINDOWS:
                frame = f"PARTITION BY {keys} ORDER BY week RANGE BETWEEN {w} PRECEDING AND 1 PRECEDING"
                cols.append(f"CASE WHEN {known} THEN {_SQL_AGG[s]}(x) OVER ({frame}) END AS {label}_{s}{w}")
    return f"""
WITH {FACTS_CTE_SQL},
h AS (SELECT history.*, category, ln(1 + num_orders) AS x FROM history LEFT JOIN meal_info USING (meal_id) WHERE week < 146)
SELECT id, {", ".join(cols)}
FROM h
"""


ROLLING_POOLED_SPREAD_SQL = _pooled_spread_sql()
ROLLING_MEAN_SQL = _rolling_sql("mean")
ROLLING_MEDIAN_SQL = _rolling_sql("median")
ROLLING_STD_SQL = _rolling_sql("std")
ROLLING_MIN_SQL = _rolling_sql("min")
ROLLING_MAX_SQL = _rolling_sql("max")


def _pooled_expr(keys: Sequence[str], stat: str, w: int, alias: str) -> str:
    guard = " OR ".join(f"{k} IS NULL" for k in keys)
    part = ", ".join(keys)
    return (
        f"CASE WHEN {guard} THEN NULL ELSE {_SQL_AGG[stat]}(x) OVER (PARTITION BY {part} ORDER BY week "
        f"RANGE BETWEEN {w} PRECEDING AND 1 PRECEDING) END AS {alias}"
    )


ROLLING_POOLED_SQL = f"""
WITH {FACTS_CTE_SQL},
h AS (SELECT h.*, m.category, ln(1 + num_orders) AS x FROM history h LEFT JOIN meal_info m USING (meal_id) WHERE week < 146)
SELECT id,
       {", ".join(_pooled_expr(k, s, w, f"{label}_{s}{w}") for k, label in ((["center_id"], "center"), (["center_id", "category"], "center_category")) for s in GRID_STATS for w in WINDOWS)}
FROM h
"""

ROLLING_CARRYOVER_SQL = f"""
WITH {FACTS_CTE_SQL},
h AS (SELECT *, ln(1 + num_orders) AS x FROM history WHERE week < 146),
s AS (SELECT id, center_id, meal_id, week, avg(x) OVER ({_SERIES_WINDOW} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s FROM h)
SELECT id, lag(s) OVER (ORDER BY center_id, meal_id, week, id) AS carry_mean5 FROM s
"""

LAG_TARGET_SQL = f"""
WITH {FACTS_CTE_SQL}
SELECT id, lag(num_orders) OVER ({_SERIES_WINDOW}) AS last_order FROM history WHERE week < 146
"""

_ALL_FACTS_SQL = "SELECT id, week, center_id, meal_id, checkout_price, base_price FROM history UNION ALL SELECT id, week, center_id, meal_id, checkout_price, base_price FROM horizon"

SERIES_DIFF_SQL = f"""
WITH {FACTS_CTE_SQL}, f AS ({_ALL_FACTS_SQL})
SELECT id, base_price - lag(base_price) OVER ({_SERIES_WINDOW}) AS base_price_diff FROM f
"""

PERIOD_GAP_SQL = f"""
WITH {FACTS_CTE_SQL}, f AS ({_ALL_FACTS_SQL})
SELECT id, CAST(week - lag(week) OVER ({_SERIES_WINDOW}) AS INTEGER) AS week_gap FROM f
"""


def _snapshot_sql(stat: str) -> str:
    aggs = ", ".join(f"{_SQL_AGG[stat]}(x) FILTER (WHERE week > m - {w}) AS {stat}{w}" for w in WINDOWS)
    cols = ", ".join(f"s.{stat}{w}" for w in WINDOWS)
    return f"""
WITH {FACTS_CTE_SQL},
h AS (SELECT *, ln(1 + num_orders) AS x FROM history WHERE week < 146),
a AS (SELECT max(week) AS m FROM h),
s AS (SELECT center_id, meal_id, {aggs} FROM h, a WHERE week > m - 120 GROUP BY center_id, meal_id)
SELECT z.id, {cols} FROM horizon z LEFT JOIN s USING (center_id, meal_id)
"""


SNAPSHOT_MEAN_SQL = _snapshot_sql("mean")
SNAPSHOT_MEDIAN_SQL = _snapshot_sql("median")
SNAPSHOT_STD_SQL = _snapshot_sql("std")
SNAPSHOT_MIN_SQL = _snapshot_sql("min")
SNAPSHOT_MAX_SQL = _snapshot_sql("max")

_LAST_ORDERS_SQL = """
SELECT center_id, meal_id, week AS last_week, num_orders AS last_orders FROM h
WHERE num_orders IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY center_id, meal_id ORDER BY week DESC, id DESC) = 1
"""

LAST_VALUE_SQL = f"""
WITH {FACTS_CTE_SQL}, h AS (SELECT * FROM history WHERE week < 146),
l AS ({_LAST_ORDERS_SQL})
SELECT s.center_id, s.meal_id, l.last_week, l.last_orders
FROM (SELECT DISTINCT center_id, meal_id FROM h) s LEFT JOIN l USING (center_id, meal_id)
"""

LAST_VALUE_ASOF_SQL = f"""
WITH {FACTS_CTE_SQL}, h AS (SELECT * FROM history WHERE week < 146),
l AS ({_LAST_ORDERS_SQL})
SELECT z.id, l.last_orders AS last_order FROM horizon z LEFT JOIN l USING (center_id, meal_id)
"""

FIRST_PERIOD_SQL = f"""
WITH {FACTS_CTE_SQL}
SELECT center_id, CAST(min(week) AS INTEGER) AS week_start
FROM (SELECT center_id, week FROM history UNION ALL SELECT center_id, week FROM horizon) GROUP BY center_id
"""

FIRST_PERIOD_COMPAT_SQL = f"""
WITH {FACTS_CTE_SQL},
u AS (SELECT center_id, meal_id, week, 0 AS side FROM history UNION ALL SELECT center_id, meal_id, week, 1 FROM horizon)
SELECT center_id, CAST(week AS INTEGER) AS week_start FROM u
QUALIFY row_number() OVER (PARTITION BY center_id ORDER BY side, meal_id, week) = 1
"""

SEASONAL_INDEX_SQL = f"""
WITH {FACTS_CTE_SQL}, f AS ({_ALL_FACTS_SQL})
SELECT id, CAST(((week % 52) + 52) % 52 AS INTEGER) AS week_year FROM f
"""

RELATIVE_DISCOUNT_SQL = f"""
WITH {FACTS_CTE_SQL}, f AS ({_ALL_FACTS_SQL})
SELECT id, CASE WHEN base_price = 0 THEN NULL ELSE (checkout_price - base_price) / base_price END AS discount FROM f
"""

LOG_TRANSFORM_SQL = f"""
WITH {FACTS_CTE_SQL}
SELECT id, ln(1 + num_orders) AS log_orders, ln(1 + checkout_price) AS log_checkout FROM history
"""

def _horizon_rows_sql(cutoff: int) -> str:
    if cutoff >= FINAL_CUTOFF:
        return "SELECT * FROM horizon"
    return f"SELECT * EXCLUDE (num_orders) FROM history WHERE week >= {cutoff}"


def demand_price_ratio_sql(cutoff: int = FINAL_CUTOFF) -> str:
    return f"""
WITH {FACTS_CTE_SQL}, h AS (SELECT * FROM history WHERE week < {cutoff}),
l AS ({_LAST_ORDERS_SQL}),
u AS (SELECT id, base_price, lag(num_orders) OVER ({_SERIES_WINDOW}) AS last_order FROM h
      UNION ALL
      SELECT z.id, z.base_price, l.last_orders FROM ({_horizon_rows_sql(cutoff)}) z LEFT JOIN l USING (center_id, meal_id))
SELECT id, last_order, CASE WHEN base_price = 0 THEN NULL ELSE last_order / base_price END AS disc_rat FROM u
"""


DEMAND_PRICE_RATIO_SQL = demand_price_ratio_sql()


def scaled_price_change_sql(cutoff: int = FINAL_CUTOFF) -> str:
    return f"""
WITH {FACTS_CTE_SQL},
f AS ({_ALL_FACTS_SQL}),
d AS (SELECT id, base_price - lag(base_price) OVER ({_SERIES_WINDOW}) AS diff FROM f),
h AS (SELECT *, ln(1 + checkout_price) AS xp FROM history WHERE week < {cutoff}),
a AS (SELECT max(week) AS m FROM h),
sp AS (SELECT center_id, meal_id, avg(xp) AS p FROM h, a WHERE week > m - 120 GROUP BY center_id, meal_id),
u AS (SELECT id, avg(xp) OVER ({_SERIES_WINDOW} ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS p FROM h
      UNION ALL
      SELECT z.id, sp.p FROM ({_horizon_rows_sql(cutoff)}) z LEFT JOIN sp USING (center_id, meal_id))
SELECT u.id, CASE WHEN u.p = 0 THEN NULL ELSE d.diff / u.p END AS price_diff FROM u JOIN d USING (id)
"""


SCALED_PRICE_CHANGE_SQL = scaled_price_change_sql()


def grid_sql(value_expr: str, key_sets, suffix: str, cutoff: int = FINAL_CUTOFF, stats=GRID_STATS) -> str:
    """DuckDB SQL of a feature grid at one cutoff: rolling for history rows, frozen for horizon rows."""
    hist_cols, snaps, hor_cols = [], [], []
    for keys in key_sets:
        keys = list(keys)
        label = "_".join(keys)
        sname = f"s_{label}"
        aggs = []
        for s in stats:
            for w in WINDOWS:
                name = f"{label}_{s}{w}{suffix}"
                if keys == SERIES:
                    hist_cols.append(f"{_SQL_AGG[s]}(x) OVER ({_SERIES_WINDOW} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) AS {name}")
                else:
                    hist_cols.append(_pooled_expr(keys, s, w, name))
                aggs.append(f"{_SQL_AGG[s]}(x) FILTER (WHERE week > m - {w}) AS {name}")
                hor_cols.append(f"{sname}.{name}")
        snaps.append(
            f"{sname} AS (SELECT {', '.join(keys)}, {', '.join(aggs)} FROM h, a WHERE week > m - 120 AND "
            + " AND ".join(f"{k} IS NOT NULL" for k in keys)
            + f" GROUP BY {', '.join(keys)})"
        )
    joins = " ".join(f"LEFT JOIN s_{'_'.join(k)} USING ({', '.join(k)})" for k in key_sets)
    horizon_rows = _horizon_rows_sql(cutoff)
    return f"""
WITH {FACTS_CTE_SQL},
keyed AS (SELECT f.*, m.category, c.city_code FROM history f LEFT JOIN meal_info m USING (meal_id) LEFT JOIN center_info c USING (center_id)),
h AS (SELECT *, {value_expr} AS x FROM keyed WHERE week < {cutoff}),
a AS (SELECT max(week) AS m FROM h),
z AS (SELECT f.*, m.category, c.city_code FROM ({horizon_rows}) f LEFT JOIN meal_info m USING (meal_id) LEFT JOIN center_info c USING (center_id)),
{", ".join(snaps)}
SELECT id, 'history' AS split, {", ".join(hist_cols)} FROM h
UNION ALL
SELECT z.id, 'horizon' AS split, {", ".join(hor_cols)} FROM z {joins}
"""


DEMAND_FEATURE_GRID_SQL = grid_sql("ln(1 + num_orders)", DEMAND_KEY_SETS, "")
PRICE_FEATURE_GRID_SQL = grid_sql("ln(1 + checkout_price)", PRICE_KEY_SETS, "_price")
POOLED_SPREAD_GRID_SQL = grid_sql("ln(1 + num_orders)", SPREAD_KEY_SETS, "", stats=SPREAD_STATS)
