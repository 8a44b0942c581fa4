"""Preparing the weekly panel: current state, stacking, enrichment, codes, splits and folds.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that must persist
a table write it under the session's checkpoint folder and return the table
read back. Each ``*_SQL`` constant states the same result in DuckDB SQL over
views named after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import log_value
from ..operators.encoding import CATEGORICAL_COLUMNS, CENTER_ATTRIBUTES, MEAL_ATTRIBUTES, apply_codes, fit_codes
from ..operators.joins import enrich_dimensions
from ..operators.panel import BACKTEST_CUTOFFS, FINAL_CUTOFF, backtest_folds, sort_panel, split_label, trailing_filter, union_panels
from ..operators.windows import rolling_rows
from ..session import new_work_dir, prepare_session
from ..sources.tables import FACT_COLUMNS, current_facts, read_table
from .inputs import FACTS_CTE_SQL, PanelInputs, load_inputs

# ---------------------------------------------------------------- current state


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current-state table: the latest delivered version of every id.

    Exact repeats collapse, NaN prices become NULL; everything else (NULL
    orders, zero prices, unknown keys, late rows) is kept as delivered.
    """
    prepare_session(spark)
    raw = read_table(spark, data_dir, "weekly_demand")
    state = current_facts(raw).select(*FACT_COLUMNS, "loaded_at")
    path = new_work_dir(spark, "current_state")
    state.write.mode("overwrite").parquet(path)
    return spark.read.schema(state.schema).parquet(path)


CURRENT_STATE_SQL = """
SELECT id, week, center_id, meal_id,
       CASE WHEN isnan(checkout_price) THEN NULL ELSE checkout_price END AS checkout_price,
       CASE WHEN isnan(base_price) THEN NULL ELSE base_price END AS base_price,
       emailer_for_promotion, homepage_featured, num_orders, loaded_at
FROM weekly_demand
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
"""

# ---------------------------------------------------------------- stacking


def stacked_panel(inputs: PanelInputs) -> DataFrame:
    return union_panels(inputs.history, inputs.horizon, label="source")


def union_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and horizon facts stacked by column name, tagged with their source."""
    return stacked_panel(load_inputs(spark, data_dir))


UNION_PANELS_SQL = f"""
WITH {FACTS_CTE_SQL}
SELECT *, 'history' AS source FROM history
UNION ALL BY NAME
SELECT *, NULL::DOUBLE AS num_orders, 'horizon' AS source FROM horizon
"""


def enriched_panel(inputs: PanelInputs) -> DataFrame:
    return enrich_dimensions(stacked_panel(inputs), inputs.meals, inputs.centers)


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with its meal and center attributes; facts without a dimension row keep NULLs."""
    out = enriched_panel(load_inputs(spark, data_dir))
    return out.select("id", "center_id", "meal_id", "category", "cuisine", "city_code", "region_code", "center_type", "op_area")


ENRICH_DIMENSIONS_SQL = f"""
WITH {FACTS_CTE_SQL},
facts AS (SELECT id, center_id, meal_id FROM history UNION ALL SELECT id, center_id, meal_id FROM horizon)
SELECT f.id, f.center_id, f.meal_id, m.category, m.cuisine, c.city_code, c.region_code, c.center_type, c.op_area
FROM facts f LEFT JOIN meal_info m USING (meal_id) LEFT JOIN center_info c USING (center_id)
"""

# ---------------------------------------------------------------- label codes


def attribute_codes(inputs: PanelInputs) -> DataFrame:
    """The code dictionary of the five categorical attributes, for values found on facts.

    The distinct keys of the facts tell which dimension rows count, so the values are
    numbered on the dimensions and no attribute is ever shuffled with the facts.
    """
    facts = stacked_panel(inputs)
    meals = inputs.meals.join(facts.select("meal_id").distinct(), "meal_id", "left_semi")
    centers = inputs.centers.join(facts.select("center_id").distinct(), "center_id", "left_semi")
    return fit_codes(meals, MEAL_ATTRIBUTES).unionByName(fit_codes(centers, CENTER_ATTRIBUTES))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code dictionary of the five categorical attributes, fitted on the values that facts use."""
    return attribute_codes(load_inputs(spark, data_dir))


def coded_dimensions(inputs: PanelInputs) -> tuple[DataFrame, DataFrame]:
    """The meal and the center dimension with codes for their attributes.

    Both are written once, so that Spark knows their size when it plans joins with facts.
    """
    spark = inputs.meals.sparkSession
    root = new_work_dir(spark, "coded_dimensions")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    codes = kept(attribute_codes(inputs), "codes")
    meals = kept(apply_codes(inputs.meals, codes, MEAL_ATTRIBUTES), "meals")
    return meals, kept(apply_codes(inputs.centers, codes, CENTER_ATTRIBUTES), "centers")


def with_codes(inputs: PanelInputs, facts: DataFrame) -> DataFrame:
    """Facts with the attribute codes and operating area of their dimensions; -1 where a value is missing."""
    return enrich_dimensions(facts, *coded_dimensions(inputs)).fillna(-1, subset=list(CATEGORICAL_COLUMNS))


LABEL_ENCODE_SQL = f"""
WITH {FACTS_CTE_SQL},
facts AS (SELECT center_id, meal_id FROM history UNION ALL SELECT center_id, meal_id FROM horizon),
e AS (SELECT m.category, m.cuisine, c.city_code, c.region_code, c.center_type
      FROM facts f LEFT JOIN meal_info m USING (meal_id) LEFT JOIN center_info c USING (center_id)),
t AS (SELECT DISTINCT 'category' AS column_name, category AS value, NULL::BIGINT AS k FROM e WHERE category IS NOT NULL
      UNION ALL SELECT DISTINCT 'cuisine', cuisine, NULL FROM e WHERE cuisine IS NOT NULL
      UNION ALL SELECT DISTINCT 'center_type', center_type, NULL FROM e WHERE center_type IS NOT NULL
      UNION ALL SELECT DISTINCT 'city_code', CAST(city_code AS VARCHAR), city_code FROM e WHERE city_code IS NOT NULL
      UNION ALL SELECT DISTINCT 'region_code', CAST(region_code AS VARCHAR), region_code FROM e WHERE region_code IS NOT NULL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY k NULLS LAST, value COLLATE "C") - 1 AS INTEGER) AS code
FROM t
"""


def encoded_panel(inputs: PanelInputs, cutoff: int = FINAL_CUTOFF) -> DataFrame:
    """The prepared panel: stacked, enriched, categoricals coded, split at the cutoff."""
    return with_codes(inputs, stacked_panel(inputs)).select(*FACT_COLUMNS, *CATEGORICAL_COLUMNS, "op_area", split_label(cutoff).alias("split"), "source")


PANEL_COLUMNS = [*FACT_COLUMNS, *CATEGORICAL_COLUMNS, "op_area", "split"]


def prepare_panel(spark: SparkSession, data_dir: str, cutoff: int = FINAL_CUTOFF) -> DataFrame:
    """Build the encoded panel, write its history and horizon tables, return both read back."""
    panel = encoded_panel(load_inputs(spark, data_dir), cutoff)
    path = new_work_dir(spark, "prepared_panel")
    panel.drop("source").write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*PANEL_COLUMNS)


def _prepare_panel_sql() -> str:
    codes = """
    codes AS (
      SELECT column_name, value,
             CAST(row_number() OVER (PARTITION BY column_name ORDER BY k NULLS LAST, value COLLATE "C") - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT 'category' AS column_name, category AS value, NULL::BIGINT AS k FROM e WHERE category IS NOT NULL
            UNION ALL SELECT DISTINCT 'cuisine', cuisine, NULL FROM e WHERE cuisine IS NOT NULL
            UNION ALL SELECT DISTINCT 'center_type', center_type, NULL FROM e WHERE center_type IS NOT NULL
            UNION ALL SELECT DISTINCT 'city_code', CAST(city_code AS VARCHAR), city_code FROM e WHERE city_code IS NOT NULL
            UNION ALL SELECT DISTINCT 'region_code', CAST(region_code AS VARCHAR), region_code FROM e WHERE region_code IS NOT NULL))
    """
    def code(c: str, text: str) -> str:
        return f"coalesce((SELECT code FROM codes WHERE column_name = '{c}' AND value = {text}), -1) AS {c}"

    return f"""
WITH {FACTS_CTE_SQL},
facts AS (SELECT * FROM history UNION ALL BY NAME SELECT *, NULL::DOUBLE AS num_orders FROM horizon),
e AS (SELECT f.*, m.category, m.cuisine, c.city_code, c.region_code, c.center_type, c.op_area
      FROM facts f LEFT JOIN meal_info m USING (meal_id) LEFT JOIN center_info c USING (center_id)),
{codes}
SELECT id, week, center_id, meal_id, checkout_price, base_price, emailer_for_promotion, homepage_featured, num_orders,
       {code('category', 'e.category')},
       {code('cuisine', 'e.cuisine')},
       {code('city_code', 'CAST(e.city_code AS VARCHAR)')},
       {code('region_code', 'CAST(e.region_code AS VARCHAR)')},
       {code('center_type', 'e.center_type')},
       op_area, CASE WHEN week < 146 THEN 'history' ELSE 'horizon' END AS split
FROM e
"""


PREPARE_PANEL_SQL = _prepare_panel_sql()

# ---------------------------------------------------------------- splits and folds


def time_split(spark: SparkSession, data_dir: str, cutoff: int = FINAL_CUTOFF) -> DataFrame:
    """Every panel row labelled history (before the cutoff) or horizon."""
    panel = stacked_panel(load_inputs(spark, data_dir))
    return panel.select("id", "week", split_label(cutoff).alias("split"))


TIME_SPLIT_SQL = f"""
WITH {FACTS_CTE_SQL}
SELECT id, week, CASE WHEN week < 146 THEN 'history' ELSE 'horizon' END AS split
FROM (SELECT id, week FROM history UNION ALL SELECT id, week FROM horizon)
"""


def fold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-origin folds at 110, 120, 130 over history, and the final fold at 146."""
    inputs = load_inputs(spark, data_dir)
    folds = backtest_folds(inputs.history.select("id", "week"), inputs.horizon.select("id", "week"), BACKTEST_CUTOFFS, FINAL_CUTOFF)
    return folds.select("cutoff", "id", "week", "split")


BACKTEST_FOLDS_SQL = f"""
WITH {FACTS_CTE_SQL},
cut AS (SELECT c AS cutoff, h.id, h.week FROM history h, (VALUES (110), (120), (130)) v(c)
        UNION ALL SELECT 146, id, week FROM history
        UNION ALL SELECT 146, id, week FROM horizon)
SELECT CAST(cutoff AS INTEGER) AS cutoff, id, week, CASE WHEN week < cutoff THEN 'history' ELSE 'horizon' END AS split FROM cut
"""


def panel_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest labelled week, delivered row count (repeats included) and distinct ids."""
    prepare_session(spark)
    raw = read_table(spark, data_dir, "weekly_demand")
    return raw.agg(
        F.max("week").alias("max_week"),
        F.count(F.lit(1)).alias("n_raw_rows"),
        F.count_distinct("id").alias("n_ids"),
    )


PANEL_EXTENT_SQL = """
SELECT max(week) AS max_week, CAST(count(*) AS BIGINT) AS n_raw_rows, CAST(count(DISTINCT id) AS BIGINT) AS n_ids
FROM weekly_demand
"""


def sorted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked panel in series order (center, meal, week, id); the order is part of the result."""
    panel = stacked_panel(load_inputs(spark, data_dir)).select("id", "center_id", "meal_id", "week")
    return sort_panel(panel)


SORT_PANEL_SQL = f"""
WITH {FACTS_CTE_SQL}
SELECT id, center_id, meal_id, week
FROM (SELECT id, center_id, meal_id, week FROM history UNION ALL SELECT id, center_id, meal_id, week FROM horizon)
ORDER BY center_id, meal_id, week, id
"""


def recent_history(spark: SparkSession, data_dir: str, cutoff: int = FINAL_CUTOFF, window: int = 120) -> DataFrame:
    """History rows of the last ``window`` weeks before the cutoff, anchored at the latest history week."""
    history = load_inputs(spark, data_dir).history.filter(F.col("week") < cutoff)
    return trailing_filter(history, window).select("id", "week")


TRAILING_FILTER_SQL = f"""
WITH {FACTS_CTE_SQL}, h AS (SELECT * FROM history WHERE week < 146)
SELECT id, week FROM h WHERE week > (SELECT max(week) FROM h) - 120
"""


def preview_rolling_mean(spark: SparkSession, data_dir: str, cutoff: int = FINAL_CUTOFF, rows: int = 5) -> DataFrame:
    """The first five rows, in series order, of the 5-row lagged rolling mean of log orders."""
    history = load_inputs(spark, data_dir).history.filter(F.col("week") < cutoff)
    x = history.select("id", "center_id", "meal_id", "week", log_value("num_orders").alias("_x"))
    feats = rolling_rows(x, "_x", ["center_id", "meal_id"], [5], ["mean"], name=lambda s, w: f"{s}{w}")
    return sort_panel(feats.select("id", "center_id", "meal_id", "week", "mean5")).limit(rows)


PREVIEW_ROWS_SQL = f"""
WITH {FACTS_CTE_SQL}
SELECT id, center_id, meal_id, week,
       avg(ln(1 + num_orders)) OVER (PARTITION BY center_id, meal_id ORDER BY week, id
                                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS mean5
FROM history WHERE week < 146
ORDER BY center_id, meal_id, week, id
LIMIT 5
"""

# ---------------------------------------------------------------- CSV sink

CSV_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("center_id", T.LongType()),
        T.StructField("meal_id", T.LongType()),
        T.StructField("checkout_price", T.DoubleType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("emailer_for_promotion", T.IntegerType()),
        T.StructField("homepage_featured", T.IntegerType()),
        T.StructField("num_orders", T.DoubleType()),
        T.StructField("category", T.IntegerType()),
        T.StructField("cuisine", T.IntegerType()),
        T.StructField("city_code", T.IntegerType()),
        T.StructField("region_code", T.IntegerType()),
        T.StructField("center_type", T.IntegerType()),
        T.StructField("op_area", T.DoubleType()),
        T.StructField("cutoff", T.IntegerType()),
        T.StructField("split", T.StringType()),
    ]
)


def fold_panels(inputs: PanelInputs) -> DataFrame:
    """The prepared panel copied into every fold, with the fold's split."""
    panel = encoded_panel(inputs).drop("split")
    labelled = panel.filter(F.col("source") == "history")
    past = labelled.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in BACKTEST_CUTOFFS])))
    final = panel.withColumn("cutoff", F.lit(FINAL_CUTOFF))
    folds = past.unionByName(final).drop("source")
    return folds.withColumn("split", F.when(F.col("week") < F.col("cutoff"), "history").otherwise("horizon"))


def csv_fold_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every fold's prepared panel as headed CSV partitioned by cutoff and split; read it back.

    NULL is written as an empty field and reads back as NULL; doubles are
    written in their shortest exact form, so they read back equal. Files are
    compressed with gzip, as plain text takes several times the room.
    """
    folds = fold_panels(load_inputs(spark, data_dir))
    path = new_work_dir(spark, "fold_csv")
    folds.write.mode("overwrite").partitionBy("cutoff", "split").option("header", True).option("compression", "gzip").csv(path)
    back = spark.read.option("header", True).option("enforceSchema", False).schema(CSV_PANEL_SCHEMA).csv(path)
    return back.select("cutoff", *[c for c in PANEL_COLUMNS if c != "split"], "split")


def _csv_sink_sql() -> str:
    columns = ", ".join(c for c in PANEL_COLUMNS if c != "split")
    return f"""
SELECT CAST(v.c AS INTEGER) AS cutoff, {columns},
       CASE WHEN p.week < v.c THEN 'history' ELSE 'horizon' END AS split
FROM ({PREPARE_PANEL_SQL}) p
JOIN (VALUES (110), (120), (130), (146)) v(c)
  ON v.c = 146 OR p.id IN (SELECT id FROM weekly_demand)
"""


# Every fold's prepared rows: past folds over labelled facts, the final fold over both.
CSV_SINK_SQL = _csv_sink_sql()
