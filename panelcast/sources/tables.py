"""Declared schemas and readers for the demand tables.

Every input is read with an explicit schema so that a file whose types drift
fails loudly instead of being re-inferred. ``current_facts`` and
``horizon_facts`` turn the delivered tables into one row per id, which every
later operator assumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import nan_to_null

FACT_COLUMNS = [
    "id",
    "week",
    "center_id",
    "meal_id",
    "checkout_price",
    "base_price",
    "emailer_for_promotion",
    "homepage_featured",
    "num_orders",
]

_FACT_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("center_id", T.LongType()),
    T.StructField("meal_id", T.LongType()),
    T.StructField("checkout_price", T.DoubleType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("emailer_for_promotion", T.IntegerType()),
    T.StructField("homepage_featured", T.IntegerType()),
]

SCHEMAS = {
    "weekly_demand": T.StructType(
        _FACT_FIELDS + [T.StructField("num_orders", T.DoubleType()), T.StructField("loaded_at", T.TimestampType())]
    ),
    "demand_requests": T.StructType(_FACT_FIELDS + [T.StructField("loaded_at", T.TimestampType())]),
    "meal_info": T.StructType(
        [
            T.StructField("meal_id", T.LongType()),
            T.StructField("category", T.StringType()),
            T.StructField("cuisine", T.StringType()),
        ]
    ),
    "center_info": T.StructType(
        [
            T.StructField("center_id", T.LongType()),
            T.StructField("city_code", T.IntegerType()),
            T.StructField("region_code", T.IntegerType()),
            T.StructField("center_type", T.StringType()),
            T.StructField("op_area", T.DoubleType()),
        ]
    ),
    "demand_csv_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    ),
}

PRICE_COLUMNS = ["checkout_price", "base_price"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def clean_prices(df: DataFrame) -> DataFrame:
    """NaN prices become NULL: Spark's avg and max would otherwise return NaN."""
    present = [c for c in PRICE_COLUMNS if c in df.columns]
    return df.withColumns({c: nan_to_null(F.col(c)) for c in present})


def latest_version(df: DataFrame, key: str = "id", order: str = "loaded_at") -> DataFrame:
    """One row per key: the version with the latest ``order`` value.

    Versions equal in (key, order) are exact copies, so any of them is the
    answer. A ``row_number() = 1`` filter lets Spark insert a partial group
    limit before the exchange, so repeated versions are thinned map-side.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def current_facts(weekly_demand: DataFrame) -> DataFrame:
    """History facts: the latest delivered version of every id, NaN prices as NULL."""
    return clean_prices(latest_version(weekly_demand))


def horizon_facts(demand_requests: DataFrame) -> DataFrame:
    """Horizon facts: request rows with exact repeats removed (repeats share their id)."""
    return clean_prices(demand_requests.dropDuplicates(["id"]))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_facts(read_table(spark, data_dir, "weekly_demand")).drop("loaded_at")


def load_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_facts(read_table(spark, data_dir, "demand_requests")).drop("loaded_at")
