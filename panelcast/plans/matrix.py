"""Fold feature tables and model inputs.

``backtest_features`` writes the demand and price grids of every fold;
``model_matrix`` assembles the 26 model columns for the validation fold (130)
and the final fold (146); the forest, scaler and network inputs derive from
it. Everything is keyed by (cutoff, id), so the joins below all hash on the
same key and reuse one partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import relative_discount, safe_ratio, seasonal_index
from ..operators.encoding import dense_rank_codes
from ..operators.grids import DEMAND_KEY_SETS, PRICE_KEY_SETS, SERIES_KEYS, Feature, history_features, horizon_features
from ..operators.panel import BACKTEST_CUTOFFS, FINAL_CUTOFF
from ..operators.scaling import minmax_scale, standard_scale
from ..operators.windows import lag_value, period_gap, series_diff
from ..session import new_work_dir
from .features import (
    DEMAND_FEATURES,
    FIRST_PERIOD_SQL,
    PERIOD_GAP_SQL,
    demand_price_ratio_sql,
    grid_sql,
    scaled_price_change_sql,
    PRICE_FEATURES,
    _all_facts,
    center_first_week_table,
    feature_grid,
    fold_history,
    fold_horizon,
    keyed_history,
    last_known_orders,
    with_keys,
    with_logs,
)
from .inputs import FACTS_CTE_SQL, PanelInputs, load_inputs, written
from .prep import PREPARE_PANEL_SQL, with_codes

MODEL_CUTOFFS = (130, FINAL_CUTOFF)
ALL_CUTOFFS = (*BACKTEST_CUTOFFS, FINAL_CUTOFF)

# The 21 inputs of the base forest, in model order.
BASE_COLUMNS = [
    "center_id",
    "meal_id",
    "checkout_price",
    "base_price",
    "emailer_for_promotion",
    "homepage_featured",
    "category",
    "cuisine",
    "region_code",
    "center_type",
    "week_year",
    "discount",
    "op_area",
    "center_id_meal_id_mean120",
    "center_id_meal_id_mean5",
    "center_id_category_mean120",
    "center_id_meal_id_median120",
    "center_id_meal_id_mean5_price",
    "center_id_meal_id_mean120_price",
    "city_code_meal_id_mean5_price",
    "city_code_meal_id_mean120_price",
]
# The five derived inputs added for boosting and the extended forest.
EXTRA_COLUMNS = ["week_start", "week_gap", "last_order", "price_diff", "disc_rat"]
MODEL_COLUMNS = BASE_COLUMNS + EXTRA_COLUMNS
ROW_COLUMNS = ["cutoff", "id", "split", "week", "num_orders"]

# Network inputs: categorical codes, scaled continuous values and flags.
NETWORK_CATEGORICAL = ["week_year", "center_id", "meal_id", "category", "cuisine", "center_type", "city_code", "region_code"]
NETWORK_CONTINUOUS = [
    "discount",
    "checkout_price",
    "base_price",
    "center_id_meal_id_mean5",
    "center_id_meal_id_mean60",
    "center_id_meal_id_mean120",
    "center_id_category_mean120",
    "center_id_meal_id_mean5_price",
    "center_id_meal_id_mean120_price",
    "city_code_meal_id_mean5_price",
    "city_code_meal_id_mean120_price",
]
NETWORK_BINARY = ["emailer_for_promotion", "homepage_featured"]

_MATRIX_FEATURES = [
    Feature(SERIES_KEYS, "mean", 120, "", "_x_orders"),
    Feature(SERIES_KEYS, "mean", 60, "", "_x_orders"),
    Feature(SERIES_KEYS, "mean", 5, "", "_x_orders"),
    Feature(SERIES_KEYS, "median", 120, "", "_x_orders"),
    Feature(("center_id", "category"), "mean", 120, "", "_x_orders"),
    Feature(SERIES_KEYS, "mean", 5, "_price", "_x_price"),
    Feature(SERIES_KEYS, "mean", 120, "_price", "_x_price"),
    Feature(("city_code", "meal_id"), "mean", 5, "_price", "_x_price"),
    Feature(("city_code", "meal_id"), "mean", 120, "_price", "_x_price"),
]


# ---------------------------------------------------------------- fold feature tables


def backtest_features(spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = ALL_CUTOFFS) -> DataFrame:
    """Write the demand and the price grid of every fold, partitioned by cutoff and split.

    Both grids come from one plan over the same keyed rows. The result is the
    two tables read back and joined on (cutoff, id).
    """
    inputs = load_inputs(spark, data_dir)
    grid = feature_grid(inputs, cutoffs, DEMAND_FEATURES + PRICE_FEATURES).persist()
    demand_names = [f.name for f in DEMAND_FEATURES]
    price_names = [f.name for f in PRICE_FEATURES]
    root = new_work_dir(spark, "fold_features")
    grid.select("cutoff", "split", "id", *demand_names).write.mode("overwrite").partitionBy("cutoff", "split").parquet(f"{root}/orders")
    grid.select("cutoff", "split", "id", *price_names).write.mode("overwrite").partitionBy("cutoff", "split").parquet(f"{root}/price")
    grid.unpersist()
    demand = spark.read.parquet(f"{root}/orders")
    price = spark.read.parquet(f"{root}/price")
    out = demand.join(price, ["cutoff", "split", "id"], "inner")
    return out.select(F.col("cutoff").cast("int").alias("cutoff"), "id", "split", *demand_names, *price_names)


# ---------------------------------------------------------------- model matrix


def matrix_rows(inputs: PanelInputs, cutoffs: Sequence[int]) -> DataFrame:
    """Fold rows (cutoff, id, split) with the raw fact columns."""
    hist = fold_history(inputs, cutoffs).withColumn("split", F.lit("history"))
    hor = fold_horizon(inputs, cutoffs).withColumn("split", F.lit("horizon"))
    return hist.unionByName(hor)


def _stepped_facts(inputs: PanelInputs, cutoffs: Sequence[int], features: Sequence[Feature]) -> DataFrame:
    """Every labelled and requested row once, with its rolling features and its steps from the series' previous row.

    No column depends on a fold, so all folds copy these rows instead of joining them by id.
    """
    requests = inputs.horizon.withColumn("num_orders", F.lit(None).cast("double"))
    facts = inputs.history.withColumn("labelled", F.lit(True)).unionByName(requests.withColumn("labelled", F.lit(False)))
    series = list(SERIES_KEYS)
    steps = {"week_gap": period_gap(series), "_base_change": series_diff("base_price", series), "last_order": lag_value("num_orders", [*series, "labelled"])}
    rows = with_logs(with_keys(inputs, facts))
    rows = history_features(rows, features, until=max(cutoffs) - 1, pooled_rows=keyed_history(inputs), apart=["labelled"], steps=steps)
    return rows.drop("_x_orders", "_x_price")


def build_model_matrix(inputs: PanelInputs, cutoffs: Sequence[int] = MODEL_CUTOFFS, extra_features=()) -> DataFrame:
    """The model matrix: raw columns, codes, calendar and price ratios, grids and derived inputs.

    History rows are copied to their folds as they are. Only horizon rows, whose
    statistics are frozen at the cutoff, are joined with tables of their fold.
    """
    features = list(_MATRIX_FEATURES) + list(extra_features)
    names = [f.name for f in features]
    facts = with_logs(written(_stepped_facts(inputs, cutoffs, features), "stepped_facts"))
    labelled = facts.filter("labelled")
    source = PanelInputs(labelled, facts.filter("not labelled").drop("num_orders"), inputs.meals, inputs.centers)
    past = fold_history(source, cutoffs).withColumn("split", F.lit("history"))
    ahead = fold_horizon(source, cutoffs).withColumn("split", F.lit("horizon")).drop("last_order", *names)
    ahead = horizon_features(labelled, ahead, features, cutoffs)
    ahead = ahead.join(last_known_orders(source, cutoffs), ["cutoff", *SERIES_KEYS], "left")
    rows = with_codes(inputs, past.unionByName(ahead).drop("category", "city_code"))
    out = rows.join(written(center_first_week_table(inputs), "first_weeks"), "center_id", "left")
    out = out.withColumns(
        {
            "week_year": seasonal_index("week"),
            "discount": relative_discount(),
            "disc_rat": F.try_divide(F.col("last_order"), F.col("base_price")),
            "price_diff": safe_ratio("_base_change", "center_id_meal_id_mean120_price"),
        }
    )
    return out.select(*ROW_COLUMNS, *MODEL_COLUMNS, *[n for n in names if n not in MODEL_COLUMNS], "city_code")


def written_matrix(inputs: PanelInputs, cutoffs: Sequence[int] = MODEL_CUTOFFS) -> DataFrame:
    """The model matrix written once and read back, for steps that read it several times."""
    matrix = build_model_matrix(inputs, cutoffs)
    path = new_work_dir(matrix.sparkSession, "model_matrix")
    matrix.write.mode("overwrite").partitionBy("cutoff").parquet(path)
    return matrix.sparkSession.read.schema(matrix.schema).parquet(path)


def model_matrix(spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = MODEL_CUTOFFS) -> DataFrame:
    """The 26-column model matrix with label for the validation and final folds."""
    m = build_model_matrix(load_inputs(spark, data_dir), cutoffs)
    return m.select(*ROW_COLUMNS, *MODEL_COLUMNS)


def forest_inputs(matrix: DataFrame, columns: Sequence[str] = BASE_COLUMNS, sentinel: float = -99) -> DataFrame:
    """Replace every missing model input by a sentinel the trees can split off."""
    return matrix.fillna(sentinel, subset=list(columns))


def forest_input_matrix(spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = MODEL_CUTOFFS) -> DataFrame:
    """The 21 base columns with every missing value replaced by -99."""
    m = model_matrix(spark, data_dir, cutoffs).select(*ROW_COLUMNS, *BASE_COLUMNS)
    return forest_inputs(m)


# ---------------------------------------------------------------- scaled network inputs


def scaled_inputs(matrix: DataFrame) -> DataFrame:
    """Standard-scale the continuous inputs and min-max-scale the flags with each fold's history."""
    fit = F.col("split") == "history"
    out = standard_scale(matrix, NETWORK_CONTINUOUS, fold=["cutoff"], fit_filter=fit)
    return minmax_scale(out, NETWORK_BINARY, fold=["cutoff"], fit_filter=fit)


def standard_scaled(spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = MODEL_CUTOFFS) -> DataFrame:
    """Z-scores of the 11 continuous network inputs with each fold history's mean and population deviation."""
    m = build_model_matrix(load_inputs(spark, data_dir), cutoffs)
    out = standard_scale(m, NETWORK_CONTINUOUS, fold=["cutoff"], fit_filter=F.col("split") == "history")
    return out.select("cutoff", "id", *NETWORK_CONTINUOUS)


def minmax_scaled(spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = MODEL_CUTOFFS) -> DataFrame:
    """The two promotion flags scaled to each fold history's range."""
    m = matrix_rows(load_inputs(spark, data_dir), cutoffs).select("cutoff", "id", "split", *NETWORK_BINARY)
    out = minmax_scale(m, NETWORK_BINARY, fold=["cutoff"], fit_filter=F.col("split") == "history")
    return out.select("cutoff", "id", *[F.col(c).cast("double").alias(c) for c in NETWORK_BINARY])


def scaler_params(spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = MODEL_CUTOFFS) -> DataFrame:
    """What each fold's scalers fit on its history: mean, population deviation, minimum and maximum of every scaled column.

    All columns are reduced in one aggregate with a row per fold, which is then listed by column.
    """
    history = build_model_matrix(load_inputs(spark, data_dir), cutoffs).filter("split = 'history'")
    fits = {"mean": F.avg, "deviation": F.stddev_pop, "minimum": F.min, "maximum": F.max}
    params = [
        F.struct(F.lit(c).alias("column_name"), *[fit(F.col(c).cast("double")).alias(name) for name, fit in fits.items()])
        for c in NETWORK_CONTINUOUS + NETWORK_BINARY
    ]
    return history.groupBy("cutoff").agg(F.array(*params).alias("params")).select("cutoff", F.inline("params"))


def network_matrix(inputs: PanelInputs, matrix: DataFrame) -> DataFrame:
    """The rows of a model matrix packed as (cat, cont, bin) arrays for the embedding model."""
    facts = _all_facts(inputs)
    centers = written(dense_rank_codes(facts, "center_id", "_center_code"), "center_codes")
    meals = written(dense_rank_codes(facts, "meal_id", "_meal_code"), "meal_codes")
    m = matrix.join(centers, "center_id", "left").join(meals, "meal_id", "left")
    m = scaled_inputs(m)
    cat = F.array(
        F.col("week_year"),
        F.col("_center_code"),
        F.col("_meal_code"),
        *[F.col(c) for c in ["category", "cuisine", "center_type", "city_code", "region_code"]],
    ).cast("array<int>")
    cont = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NETWORK_CONTINUOUS])
    binary = F.array(*[F.col(c).cast("double") for c in NETWORK_BINARY])
    return m.select("cutoff", "id", "split", "week", "num_orders", cat.alias("cat"), cont.alias("cont"), binary.alias("bin"))


def network_input_matrix(spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = MODEL_CUTOFFS) -> DataFrame:
    """Each row's eight categorical codes, eleven scaled inputs and two scaled flags."""
    inputs = load_inputs(spark, data_dir)
    return network_matrix(inputs, build_model_matrix(inputs, cutoffs)).drop("split")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _fold_rows_sql(cutoff: int) -> str:
    horizon = "SELECT *, NULL::DOUBLE AS num_orders FROM horizon" if cutoff >= FINAL_CUTOFF else f"SELECT * FROM history WHERE week >= {cutoff}"
    return f"""(WITH {FACTS_CTE_SQL}
  SELECT *, 'history' AS split FROM history WHERE week < {cutoff}
  UNION ALL BY NAME
  SELECT *, 'horizon' AS split FROM ({horizon}))"""


def backtest_features_sql(cutoffs: Sequence[int] = ALL_CUTOFFS) -> str:
    names = [f.name for f in DEMAND_FEATURES] + [f.name for f in PRICE_FEATURES]
    parts = []
    for c in cutoffs:
        parts.append(
            f"SELECT {int(c)} AS cutoff, id, split, {', '.join(names)} FROM "
            f"({grid_sql('ln(1 + num_orders)', DEMAND_KEY_SETS, '', c)}) d "
            f"JOIN ({grid_sql('ln(1 + checkout_price)', PRICE_KEY_SETS, '_price', c)}) p USING (id, split)"
        )
    return "\nUNION ALL\n".join(parts)


def model_matrix_sql(cutoffs: Sequence[int] = MODEL_CUTOFFS, extended: bool = False) -> str:
    """Model matrix rows; ``extended`` adds the 60-week series mean and the city code."""
    extra = ", dg.center_id_meal_id_mean60, p.city_code" if extended else ""
    parts = []
    for c in cutoffs:
        parts.append(f"""
SELECT CAST({int(c)} AS INTEGER) AS cutoff, r.id, r.split, r.week, r.num_orders, r.center_id, r.meal_id,
       r.checkout_price, r.base_price, r.emailer_for_promotion, r.homepage_featured,
       p.category, p.cuisine, p.region_code, p.center_type,
       CAST(r.week % 52 AS INTEGER) AS week_year,
       CASE WHEN r.base_price = 0 THEN NULL ELSE (r.checkout_price - r.base_price) / r.base_price END AS discount,
       p.op_area,
       dg.center_id_meal_id_mean120, dg.center_id_meal_id_mean5, dg.center_id_category_mean120, dg.center_id_meal_id_median120,
       pg.center_id_meal_id_mean5_price, pg.center_id_meal_id_mean120_price,
       pg.city_code_meal_id_mean5_price, pg.city_code_meal_id_mean120_price,
       fp.week_start, g.week_gap, dr.last_order, ps.price_diff, dr.disc_rat{extra}
FROM {_fold_rows_sql(c)} r
JOIN ({PREPARE_PANEL_SQL}) p USING (id)
JOIN ({grid_sql('ln(1 + num_orders)', DEMAND_KEY_SETS, '', c)}) dg USING (id)
JOIN ({grid_sql('ln(1 + checkout_price)', PRICE_KEY_SETS, '_price', c)}) pg USING (id)
JOIN ({PERIOD_GAP_SQL}) g USING (id)
JOIN ({demand_price_ratio_sql(c)}) dr USING (id)
JOIN ({scaled_price_change_sql(c)}) ps USING (id)
LEFT JOIN ({FIRST_PERIOD_SQL}) fp ON fp.center_id = r.center_id""")
    return "\nUNION ALL\n".join(parts)


BACKTEST_FEATURES_SQL = backtest_features_sql()
MODEL_MATRIX_SQL = model_matrix_sql()

FOREST_INPUT_MATRIX_SQL = f"""
SELECT cutoff, id, split, week, num_orders,
       {", ".join(f"coalesce({c}, -99) AS {c}" for c in BASE_COLUMNS)}
FROM ({MODEL_MATRIX_SQL})
"""


def _standard_scale_sql() -> str:
    stats = ", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in NETWORK_CONTINUOUS)
    cols = ", ".join(f"({c} - mu_{c}) / CASE WHEN sd_{c} = 0 THEN 1 ELSE sd_{c} END AS {c}" for c in NETWORK_CONTINUOUS)
    return f"""
WITH mm AS ({model_matrix_sql(extended=True)}),
st AS (SELECT cutoff, {stats} FROM mm WHERE split = 'history' GROUP BY cutoff)
SELECT cutoff, id, {cols} FROM mm JOIN st USING (cutoff)
"""


def _minmax_scale_sql() -> str:
    stats = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in NETWORK_BINARY)
    cols = ", ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN CASE WHEN {c} IS NULL THEN NULL ELSE 0.0 END "
        f"ELSE ({c} - lo_{c})::DOUBLE / (hi_{c} - lo_{c}) END AS {c}"
        for c in NETWORK_BINARY
    )
    rows = " UNION ALL ".join(
        f"SELECT {int(c)} AS cutoff, id, split, {', '.join(NETWORK_BINARY)} FROM {_fold_rows_sql(c)}" for c in MODEL_CUTOFFS
    )
    return f"""
WITH mm AS ({rows}),
st AS (SELECT cutoff, {stats} FROM mm WHERE split = 'history' GROUP BY cutoff)
SELECT CAST(cutoff AS INTEGER) AS cutoff, id, {cols} FROM mm JOIN st USING (cutoff)
"""


STANDARD_SCALE_SQL = _standard_scale_sql()
SCALER_PARAMS_SQL = f"WITH mm AS ({model_matrix_sql(extended=True)})" + " UNION ALL ".join(
    f"""
SELECT cutoff, '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS deviation,
       CAST(min({c}) AS DOUBLE) AS minimum, CAST(max({c}) AS DOUBLE) AS maximum
FROM mm WHERE split = 'history' GROUP BY cutoff"""
    for c in NETWORK_CONTINUOUS + NETWORK_BINARY
)
MINMAX_SCALE_SQL = _minmax_scale_sql()


def _network_input_sql() -> str:
    zs = ", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in NETWORK_CONTINUOUS)
    mm_ = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in NETWORK_BINARY)
    cont = ", ".join(f"coalesce(({c} - mu_{c}) / CASE WHEN sd_{c} = 0 THEN 1 ELSE sd_{c} END, 0.0)" for c in NETWORK_CONTINUOUS)
    binary = ", ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c})::DOUBLE / (hi_{c} - lo_{c}) END" for c in NETWORK_BINARY
    )
    return f"""
WITH mm AS ({model_matrix_sql(extended=True)}),
facts AS (WITH {FACTS_CTE_SQL} SELECT center_id, meal_id FROM history UNION ALL SELECT center_id, meal_id FROM horizon),
cc AS (SELECT center_id, CAST(row_number() OVER (ORDER BY center_id) - 1 AS INTEGER) AS cc FROM (SELECT DISTINCT center_id FROM facts)),
mc AS (SELECT meal_id, CAST(row_number() OVER (ORDER BY meal_id) - 1 AS INTEGER) AS mc FROM (SELECT DISTINCT meal_id FROM facts)),
st AS (SELECT cutoff, {zs}, {mm_} FROM mm WHERE split = 'history' GROUP BY cutoff)
SELECT mm.cutoff, mm.id, mm.week, mm.num_orders,
       [week_year, cc, mc, category, cuisine, center_type, city_code, region_code]::INTEGER[] AS cat,
       [{cont}]::DOUBLE[] AS cont,
       [{binary}]::DOUBLE[] AS bin
FROM mm JOIN st USING (cutoff) LEFT JOIN cc USING (center_id) LEFT JOIN mc USING (meal_id)
"""


NETWORK_INPUT_MATRIX_SQL = _network_input_sql()
