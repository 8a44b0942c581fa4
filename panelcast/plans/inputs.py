"""Loading the four demand tables into the shapes every job starts from.

``history`` is the labelled fact table reduced to its current version per id;
``horizon`` is the request table without repeats. Both have the nine fact
columns. The SQL constants state the same inputs for DuckDB, over views named
after the tables, and are the common prefix of every reference query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir, prepare_session
from ..sources.tables import FACT_COLUMNS, load_history, load_horizon, read_table


@dataclass(frozen=True)
class PanelInputs:
    history: DataFrame
    horizon: DataFrame
    meals: DataFrame
    centers: DataFrame


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the checkpoint folder and read back, for steps that read it several times.

    Spark then also knows its size when it plans joins.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_inputs(spark: SparkSession, data_dir: str, materialize: bool = True) -> PanelInputs:
    """The four inputs of a job; history and horizon facts written once and read back.

    Reducing the delivered rows to one version per id is a shuffle on id.
    A job reads the facts in many branches (every key set, window and fold),
    so the reduced facts are written once under the checkpoint folder and
    every branch scans that table, with its filters and column pruning pushed
    into the scan, instead of repeating the shuffle.
    """
    prepare_session(spark)
    history = load_history(spark, data_dir).select(*FACT_COLUMNS)
    horizon = load_horizon(spark, data_dir).select(*FACT_COLUMNS[:-1])
    if materialize:
        root = new_work_dir(spark, "facts")
        history.write.mode("overwrite").parquet(f"{root}/history")
        horizon.write.mode("overwrite").parquet(f"{root}/horizon")
        history = spark.read.schema(history.schema).parquet(f"{root}/history")
        horizon = spark.read.schema(horizon.schema).parquet(f"{root}/horizon")
    return PanelInputs(
        history=history,
        horizon=horizon,
        meals=read_table(spark, data_dir, "meal_info"),
        centers=read_table(spark, data_dir, "center_info"),
    )


# Current version of every labelled id, NaN prices as NULL.
HISTORY_FACTS_SQL = """
SELECT id, week, center_id, meal_id,
       CASE WHEN isnan(checkout_price) THEN NULL ELSE checkout_price END AS checkout_price,
       CASE WHEN isnan(base_price) THEN NULL ELSE base_price END AS base_price,
       emailer_for_promotion, homepage_featured, num_orders
FROM weekly_demand
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
"""

# Request rows once per id.
HORIZON_FACTS_SQL = """
SELECT id, week, center_id, meal_id,
       CASE WHEN isnan(checkout_price) THEN NULL ELSE checkout_price END AS checkout_price,
       CASE WHEN isnan(base_price) THEN NULL ELSE base_price END AS base_price,
       emailer_for_promotion, homepage_featured
FROM demand_requests
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1
"""

FACTS_CTE_SQL = f"history AS ({HISTORY_FACTS_SQL}), horizon AS ({HORIZON_FACTS_SQL})"
