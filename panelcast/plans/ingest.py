"""Ingesting uploaded CSV files and upserting their records into the current demand table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import nan_to_null
from ..operators.joins import enrich_dimensions
from ..session import new_work_dir, prepare_session
from ..sources.csv_files import read_headed_csv
from ..sources.csv_lines import checked_records, quarantined, text_records, typed_records
from ..sources.tables import FACT_COLUMNS, SCHEMAS, read_table

SCAN_COLUMNS = ["id", "week", "center_id", "meal_id", "num_orders"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "demand_csv_lines")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded records with nine fields as named text columns, whatever each file's column order."""
    return text_records(_lines(spark, data_dir))


def csv_scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only id, week, series keys and orders of the uploaded records, chosen by header name."""
    return text_records(_lines(spark, data_dir), SCAN_COLUMNS)


def ingest_uploads(spark: SparkSession, lines: DataFrame, name: str = "csv_ingest"):
    """Validate uploaded lines; write valid typed records and the quarantine. Returns both read back."""
    checked = checked_records(lines).persist()
    root = new_work_dir(spark, name)
    typed_records(checked).write.mode("overwrite").parquet(f"{root}/records")
    quarantined(checked).write.mode("overwrite").parquet(f"{root}/quarantine")
    checked.unpersist()
    return spark.read.parquet(f"{root}/records"), spark.read.parquet(f"{root}/quarantine")


def ingest_demand_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid demand records of the uploaded files (invalid lines go to the quarantine table)."""
    records, _ = ingest_uploads(spark, _lines(spark, data_dir))
    return records


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded line that fails validation, with the first rule it breaks."""
    _, rejected = ingest_uploads(spark, _lines(spark, data_dir))
    return rejected


def panel_from_files(spark: SparkSession, history: str, horizon: str, meals: str, centers: str) -> DataFrame:
    """One typed panel from the paths of the four source CSV files.

    Facts of both files are stacked, with ``num_orders`` NULL on horizon rows, and get the
    attributes of their meal and center, NULL where a key is unknown. The order of
    columns and rows in the files doesn't matter.
    """
    prepare_session(spark)
    facts = T.StructType([f for f in SCHEMAS["weekly_demand"] if f.name in FACT_COLUMNS])
    requests = T.StructType([f for f in facts if f.name != "num_orders"])
    panel = read_headed_csv(spark, history, facts).unionByName(read_headed_csv(spark, horizon, requests), allowMissingColumns=True)
    meal_rows = read_headed_csv(spark, meals, SCHEMAS["meal_info"])
    center_rows = read_headed_csv(spark, centers, SCHEMAS["center_info"])
    attributes = [c for c in meal_rows.columns + center_rows.columns if c not in FACT_COLUMNS]
    return enrich_dimensions(panel, meal_rows, center_rows).select(*FACT_COLUMNS, *attributes)


MERGED_COLUMNS = [*FACT_COLUMNS, "arrived_at", "source"]


def table_candidates(table_rows: DataFrame) -> DataFrame:
    """Delivered table rows as upsert candidates: arrival time ``loaded_at``, lowest priority."""
    return table_rows.select(
        *FACT_COLUMNS,
        F.col("loaded_at").alias("arrived_at"),
        F.lit("table").alias("source"),
        F.lit(0).alias("_priority"),
        F.lit(None).cast("string").alias("_file"),
        F.lit(None).cast("int").alias("_line"),
    )


def csv_candidates(csv_records: DataFrame) -> DataFrame:
    """Valid uploaded records as upsert candidates: arrival time ``received_at``, file and line as tie-breaks."""
    return csv_records.select(
        *FACT_COLUMNS,
        F.col("received_at").alias("arrived_at"),
        F.lit("csv").alias("source"),
        F.lit(1).alias("_priority"),
        F.col("file_name").alias("_file"),
        F.col("line_no").alias("_line"),
    )


def upsert_latest(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert by id: the latest arrival wins; on equal times a CSV record beats a table row,
    then the larger file name, then the larger line number. Deterministic, hence idempotent."""
    return best_per_id(current.unionByName(candidates))


def best_per_id(candidates: DataFrame) -> DataFrame:
    """The winning candidate of every id under the upsert order of ``upsert_latest``."""
    order = [F.col("arrived_at").desc(), F.col("_priority").desc(), F.col("_file").desc_nulls_last(), F.col("_line").desc_nulls_last()]
    w = Window.partitionBy("id").orderBy(*order)
    best = candidates.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")
    return best.withColumns({c: nan_to_null(c) for c in ("checkout_price", "base_price")})


def merge_demand_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad upload lines, then upsert valid records into the current demand table by id."""
    lines = _lines(spark, data_dir)
    records, _ = ingest_uploads(spark, lines, "csv_merge_ingest")
    table = read_table(spark, data_dir, "weekly_demand")
    state = upsert_latest(table_candidates(table), csv_candidates(records))
    path = new_work_dir(spark, "demand_merged")
    state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*MERGED_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEAN = (
    "CASE WHEN lower(CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '\"') AND ends_with(trim(x), '\"') "
    "THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END) IN ('', 'na', 'null') THEN NULL "
    "ELSE CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '\"') AND ends_with(trim(x), '\"') "
    "THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END END"
)

_INT = "(regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS {t}) IS NOT NULL)"
_NUM = "({c} IS NULL OR regexp_full_match({c}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"

PARSED_LINES_SQL = f"""
WITH l AS (SELECT file_name, received_at, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM demand_csv_lines),
h AS (SELECT file_name, list_transform(string_split(t, ','), lambda x: lower(trim(x))) AS header FROM l WHERE line_no = 1),
r AS (SELECT l.*, h.header, string_split(t, ',') AS raw FROM l LEFT JOIN h USING (file_name) WHERE line_no <> 1 AND t <> ''),
f AS (SELECT *, len(raw) AS n_fields, list_transform(raw, lambda x: {_CLEAN}) AS fields FROM r)
SELECT file_name, received_at, line_no, line, n_fields,
       {", ".join(f"fields[list_position(header, '{c}')] AS {c}" for c in FACT_COLUMNS)}
FROM f
"""

_REASON_SQL = f"""
CASE WHEN n_fields <> 9 THEN 'field_count'
     WHEN id IS NULL OR week IS NULL OR center_id IS NULL OR meal_id IS NULL THEN 'missing_key'
     WHEN NOT ({" AND ".join(_INT.format(c=c, t=t) for c, t in [("id", "BIGINT"), ("week", "DOUBLE"), ("center_id", "BIGINT"), ("meal_id", "BIGINT"), ("emailer_for_promotion", "DOUBLE"), ("homepage_featured", "DOUBLE")])}) THEN 'bad_integer'
     WHEN TRY_CAST(week AS DOUBLE) NOT BETWEEN 1 AND 155
          OR TRY_CAST(emailer_for_promotion AS DOUBLE) NOT IN (0, 1)
          OR TRY_CAST(homepage_featured AS DOUBLE) NOT IN (0, 1) THEN 'out_of_range'
     WHEN NOT ({" AND ".join(_NUM.format(c=c) for c in ["checkout_price", "base_price", "num_orders"])})
          OR coalesce(TRY_CAST(num_orders AS DOUBLE) <> floor(TRY_CAST(num_orders AS DOUBLE)), false) THEN 'bad_number'
     WHEN coalesce(TRY_CAST(checkout_price AS DOUBLE) < 0, false) OR coalesce(TRY_CAST(base_price AS DOUBLE) < 0, false)
          OR coalesce(TRY_CAST(num_orders AS DOUBLE) < 0, false) THEN 'negative'
END"""

CHECKED_LINES_SQL = f"SELECT *, {_REASON_SQL} AS reason FROM ({PARSED_LINES_SQL})"

CSV_SCAN_SQL = f"SELECT file_name, line_no, {', '.join(FACT_COLUMNS)} FROM ({PARSED_LINES_SQL}) WHERE n_fields = 9"

CSV_SCAN_COLUMNS_SQL = f"SELECT file_name, line_no, {', '.join(SCAN_COLUMNS)} FROM ({PARSED_LINES_SQL}) WHERE n_fields = 9"

_TYPED = ", ".join(
    f"CAST({c} AS {t}) AS {c}"
    for c, t in [
        ("id", "BIGINT"), ("week", "INTEGER"), ("center_id", "BIGINT"), ("meal_id", "BIGINT"),
        ("checkout_price", "DOUBLE"), ("base_price", "DOUBLE"), ("emailer_for_promotion", "INTEGER"),
        ("homepage_featured", "INTEGER"), ("num_orders", "DOUBLE"),
    ]
)

INGEST_DEMAND_CSV_SQL = f"SELECT {_TYPED}, file_name, line_no, received_at FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL"

QUARANTINE_CSV_LINES_SQL = f"SELECT file_name, line_no, line, reason FROM ({CHECKED_LINES_SQL}) WHERE reason IS NOT NULL"

MERGE_DEMAND_CORRECTIONS_SQL = f"""
WITH c AS (
  SELECT id, week, center_id, meal_id, checkout_price, base_price, emailer_for_promotion, homepage_featured, num_orders,
         loaded_at AS arrived_at, 'table' AS source, 0 AS prio, NULL::VARCHAR AS f, NULL::INTEGER AS ln FROM weekly_demand
  UNION ALL
  SELECT id, week, center_id, meal_id, checkout_price, base_price, emailer_for_promotion, homepage_featured, num_orders,
         received_at, 'csv', 1, file_name, line_no FROM ({INGEST_DEMAND_CSV_SQL}))
SELECT id, week, center_id, meal_id,
       CASE WHEN isnan(checkout_price) THEN NULL ELSE checkout_price END AS checkout_price,
       CASE WHEN isnan(base_price) THEN NULL ELSE base_price END AS base_price,
       emailer_for_promotion, homepage_featured, num_orders, arrived_at, source
FROM c
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, prio DESC, f DESC NULLS LAST, ln DESC NULLS LAST) = 1
"""
