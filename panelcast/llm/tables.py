"""Reading text tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it read back.

    Several later steps then scan one small table instead of repeating the pass
    over the texts, and an executor lost meanwhile costs no earlier work.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
