"""Dense label codes for categorical columns.

MLlib's StringIndexer orders by frequency or as text (so 100 sorts before 9),
which is not what a panel needs. Codes here are 0-based in ascending value
order of the distinct non-null values: integers numerically, text by Unicode
code point with case and white space significant. NULL maps to -1.

The dictionary is built from one ``stack`` + ``distinct`` pass with map-side
combine, so its size is the number of distinct values, not of rows. Each
dictionary is then applied with a join that AQE turns into a broadcast
once it has measured the dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


MEAL_ATTRIBUTES = ("category", "cuisine")
CENTER_ATTRIBUTES = ("city_code", "region_code", "center_type")
CATEGORICAL_COLUMNS = MEAL_ATTRIBUTES + CENTER_ATTRIBUTES

_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def fit_codes(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Dictionary ``(column_name, value, code)`` for every distinct non-null value.

    ``value`` is the value as text (integers in plain decimal); the order is
    numeric for integer columns and by code point for text columns.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = []
    for c in columns:
        numeric = isinstance(types[c], _NUMERIC)
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                (F.col(c).cast("long") if numeric else F.lit(None).cast("long")).alias("num_key"),
            )
        )
    long = df.select(F.explode(F.array(*parts)).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    distinct = long.distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("num_key").asc_nulls_last(), F.col("value"))
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int")).select("column_name", "value", "code")


def apply_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Replace each column by its code; NULL and unseen values become -1.

    The dictionary has one row per distinct value; AQE broadcasts it after
    measuring it, so no fact-sized side is ever broadcast.
    """
    small = codes
    out = df
    for c in columns:
        d = small.filter(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(d, out[c].cast("string") == d[f"_v_{c}"], "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(-1)).cast("int")).drop(f"_v_{c}", f"_code_{c}")
    return out


def dense_rank_codes(df: DataFrame, column: str, code_name: str | None = None) -> DataFrame:
    """Dictionary ``(column, code)`` numbering the distinct non-null values of one column in ascending order.

    The distinct set is reduced with a map-side combine before the single
    ordered window, which therefore only sees one row per value.
    """
    code_name = code_name or f"{column}_code"
    distinct = df.select(column).filter(F.col(column).isNotNull()).distinct()
    w = Window.orderBy(column)
    return distinct.withColumn(code_name, (F.row_number().over(w) - 1).cast("int"))
