"""Reading headed CSV files into a declared schema, whatever the order of their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field that holds only one of these, in either case, has no value.
NULL_TOKENS = ("", "na", "null")


def _value(text: Column, kind: T.DataType) -> Column:
    known = F.when(~F.lower(text).isin(*NULL_TOKENS), text)
    return known if isinstance(kind, T.StringType) else known.cast(kind)


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from the CSV file or folder at ``path``, found by header name.

    Outer white space and case of header names don't matter, and other columns are left
    out. A missing or repeated column is a ``ValueError``, and text in a number
    column stops the job that reads it. Quoted fields may hold commas, doubled
    quotes and line breaks; text keeps its outer white space. A file can be split
    among tasks only if no field holds a line break, so only schemas with
    text columns, which dimension tables have, are read file by file.
    """
    has_text = any(isinstance(f.dataType, T.StringType) for f in schema)
    raw = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=has_text)
    names = [c.lstrip("\ufeff").strip().lower() for c in raw.columns]
    wrong = [f.name for f in schema if names.count(f.name.lower()) != 1]
    if wrong:
        raise ValueError(f"{path} must have one column each of {wrong}; it has {names}")
    fields = raw.toDF(*[f"field{i}" for i in range(len(names))])
    return fields.select(*[_value(F.col(f"field{names.index(f.name.lower())}"), f.dataType).alias(f.name) for f in schema])
