"""Data-quality reports and approximate summaries of the demand facts.

The approximate jobs use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``): their buffers are fixed-size and combine
map-side, so a meal holding a large share of all rows costs no more memory
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import log_value
from ..operators.joins import enrich_dimensions
from ..operators.panel import FINAL_CUTOFF
from ..operators.windows import series_window
from ..session import new_work_dir, prepare_session
from ..sources.tables import read_table
from .features import SERIES, _all_facts, history_before, horizon_for
from .inputs import FACTS_CTE_SQL, load_inputs

# Week 1 opens on Monday 2023-01-02 00:00 UTC; week w ends 7 * w days later.
WEEK_ONE_START = "2023-01-02 00:00:00"
LATE_AFTER_DAYS = 7
LAST_LABELLED_WEEK = 145
PERCENTILE_ACCURACY = 10000


def validate_rows(history: DataFrame, meals: DataFrame, centers: DataFrame, max_week: int = LAST_LABELLED_WEEK) -> DataFrame:
    """One row per (id, rule) for every rule a current demand row breaks."""
    meal_keys = meals.select("meal_id").distinct().withColumn("_meal_known", F.lit(True))
    center_keys = centers.select("center_id").distinct().withColumn("_center_known", F.lit(True))
    rows = enrich_dimensions(history, meal_keys, center_keys)
    flag_bad = ~F.col("emailer_for_promotion").isin(0, 1) | ~F.col("homepage_featured").isin(0, 1)
    rules = [
        ("orders_null", F.col("num_orders").isNull()),
        ("orders_negative", F.col("num_orders") < 0),
        ("checkout_missing", F.col("checkout_price").isNull()),
        ("base_invalid", F.col("base_price").isNull() | (F.col("base_price") <= 0)),
        ("flag_invalid", F.coalesce(flag_bad, F.lit(True))),
        ("week_range", (F.col("week") < 1) | (F.col("week") > max_week)),
        ("meal_unknown", F.col("_meal_known").isNull()),
        ("center_unknown", F.col("_center_known").isNull()),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    out = rows.select("id", F.explode(F.array_compact(broken)).alias("rule"))
    return out


def validate_demand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the violations table, one row per (id, rule) that a current demand row breaks; return it read back."""
    inputs = load_inputs(spark, data_dir, materialize=False)
    broken = validate_rows(inputs.history, inputs.meals, inputs.centers)
    path = new_work_dir(spark, "demand_violations")
    broken.write.mode("overwrite").parquet(path)
    return spark.read.schema(broken.schema).parquet(path)


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per center: all delivered rows, rows that arrived a week or more after their week ended, largest delay in days."""
    week_end_us = F.unix_micros(F.lit(WEEK_ONE_START).cast("timestamp")) + F.col("week").cast("long") * F.lit(7 * 86_400_000_000)
    delay_us = F.unix_micros(F.col("loaded_at")) - week_end_us
    day_us = 86_400_000_000
    return raw.groupBy("center_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay_us >= F.lit(LATE_AFTER_DAYS * day_us)).alias("n_late"),
        F.floor(F.max(delay_us) / F.lit(day_us)).cast("int").alias("max_delay_days"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand records per center that arrived a week or more after their week ended."""
    prepare_session(spark)
    return late_arrivals(read_table(spark, data_dir, "weekly_demand"))


def orphan_keys(history: DataFrame, horizon: DataFrame, meals: DataFrame, centers: DataFrame) -> DataFrame:
    """Center and meal ids used by facts but absent from their dimension, with row counts per side."""
    facts = history.select("center_id", "meal_id", F.lit(1).alias("_h")).unionByName(
        horizon.select("center_id", "meal_id", F.lit(0).alias("_h"))
    )
    parts = []
    for kind, key, dim in (("center", "center_id", centers), ("meal", "meal_id", meals)):
        missing = facts.select(F.col(key).alias("key_id"), "_h").join(
            dim.select(F.col(key).alias("key_id")).distinct(), "key_id", "left_anti"
        )
        parts.append(
            missing.groupBy("key_id").agg(
                F.lit(kind).alias("kind"),
                F.sum("_h").cast("long").alias("n_history"),
                F.sum(1 - F.col("_h")).cast("long").alias("n_horizon"),
            )
        )
    return parts[0].unionByName(parts[1]).select("kind", "key_id", "n_history", "n_horizon")


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys missing from the dimension tables, with history and horizon row counts."""
    i = load_inputs(spark, data_dir)
    return orphan_keys(i.history, i.horizon, i.meals, i.centers)


def series_profiles(history: DataFrame) -> DataFrame:
    """Per series: size, span, missing weeks inside the span, missing labels, mean log level and peak."""
    return history.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        (F.max("week") - F.min("week") + 1 - F.count_distinct("week")).cast("int").alias("missing_weeks"),
        F.count_if(F.col("num_orders").isNull()).alias("n_null_orders"),
        F.avg(log_value("num_orders")).alias("mean_log_orders"),
        F.max("num_orders").alias("max_orders"),
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' history: size, span, missing weeks, missing labels and level."""
    return series_profiles(load_inputs(spark, data_dir).history)


# ---------------------------------------------------------------- approximate summaries


def approx_snapshot_median(spark: SparkSession, data_dir: str, cutoff: int = FINAL_CUTOFF, window: int = 120) -> DataFrame:
    """Approximate frozen series median of log orders (last 120 history weeks) for each horizon row."""
    inputs = load_inputs(spark, data_dir)
    history = history_before(inputs, cutoff)
    m = history.agg(F.max("week")).scalar()
    recent = history.filter(F.col("week") > m - F.lit(window)).withColumn("_x", log_value("num_orders"))
    snap = recent.groupBy(*SERIES).agg(F.percentile_approx("_x", 0.5, PERCENTILE_ACCURACY).alias(f"median{window}"))
    return horizon_for(inputs, cutoff).select("id", *SERIES).join(snap, SERIES, "left").select("id", f"median{window}")


def approx_rolling_median(spark: SparkSession, data_dir: str, cutoff: int = FINAL_CUTOFF, window: int = 120) -> DataFrame:
    """Approximate lagged rolling median of log orders over the previous 120 rows of each series."""
    history = history_before(load_inputs(spark, data_dir), cutoff).withColumn("_x", log_value("num_orders"))
    frame = series_window(SERIES, ["week", "id"]).rowsBetween(-window, -1)
    return history.select("id", F.percentile_approx("_x", 0.5, PERCENTILE_ACCURACY).over(frame).alias(f"median{window}"))


def approx_series_count(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct meals per center over history and horizon (HyperLogLog++)."""
    facts = _all_facts(load_inputs(spark, data_dir))
    return facts.groupBy("center_id").agg(F.approx_count_distinct("meal_id", rsd).alias("n_series"))


def demand_quantiles_by_meal(spark: SparkSession, data_dir: str, cutoff: int = FINAL_CUTOFF) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of weekly orders per meal."""
    history = history_before(load_inputs(spark, data_dir), cutoff).filter(F.col("num_orders").isNotNull())
    q = F.percentile_approx("num_orders", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    out = history.groupBy("meal_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("meal_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q10", "q50", "q90"])])


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALIDATE_DEMAND_ROWS_SQL = f"""
WITH {FACTS_CTE_SQL},
r AS (SELECT h.*, m.meal_id IS NOT NULL AS meal_known, c.center_id IS NOT NULL AS center_known
      FROM history h
      LEFT JOIN (SELECT DISTINCT meal_id FROM meal_info) m USING (meal_id)
      LEFT JOIN (SELECT DISTINCT center_id FROM center_info) c ON c.center_id = h.center_id)
SELECT id, rule FROM (
  SELECT id, 'orders_null' AS rule FROM r WHERE num_orders IS NULL
  UNION ALL SELECT id, 'orders_negative' FROM r WHERE num_orders < 0
  UNION ALL SELECT id, 'checkout_missing' FROM r WHERE checkout_price IS NULL
  UNION ALL SELECT id, 'base_invalid' FROM r WHERE base_price IS NULL OR base_price <= 0
  UNION ALL SELECT id, 'flag_invalid' FROM r WHERE emailer_for_promotion NOT IN (0, 1) OR homepage_featured NOT IN (0, 1)
                                             OR emailer_for_promotion IS NULL OR homepage_featured IS NULL
  UNION ALL SELECT id, 'week_range' FROM r WHERE week < 1 OR week > {LAST_LABELLED_WEEK}
  UNION ALL SELECT id, 'meal_unknown' FROM r WHERE NOT meal_known
  UNION ALL SELECT id, 'center_unknown' FROM r WHERE NOT center_known)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT center_id,
                  epoch_us(loaded_at) - epoch_us(TIMESTAMPTZ '{WEEK_ONE_START}+00' + INTERVAL (7 * week) DAY) AS delay
           FROM weekly_demand)
SELECT center_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE delay >= {LATE_AFTER_DAYS} * 86400000000) AS BIGINT) AS n_late,
       CAST(floor(max(delay) / 86400000000) AS INTEGER) AS max_delay_days
FROM d GROUP BY center_id
"""

ORPHAN_KEY_REPORT_SQL = f"""
WITH {FACTS_CTE_SQL},
f AS (SELECT center_id, meal_id, 1 AS h FROM history UNION ALL SELECT center_id, meal_id, 0 FROM horizon)
SELECT 'center' AS kind, center_id AS key_id, CAST(sum(h) AS BIGINT) AS n_history, CAST(sum(1 - h) AS BIGINT) AS n_horizon
FROM f WHERE center_id NOT IN (SELECT center_id FROM center_info) GROUP BY center_id
UNION ALL
SELECT 'meal', meal_id, CAST(sum(h) AS BIGINT), CAST(sum(1 - h) AS BIGINT)
FROM f WHERE meal_id NOT IN (SELECT meal_id FROM meal_info) GROUP BY meal_id
"""

SERIES_PROFILE_SQL = f"""
WITH {FACTS_CTE_SQL}
SELECT center_id, meal_id, CAST(count(*) AS BIGINT) AS n_rows, min(week) AS first_week, max(week) AS last_week,
       CAST(max(week) - min(week) + 1 - count(DISTINCT week) AS INTEGER) AS missing_weeks,
       CAST(count(*) FILTER (WHERE num_orders IS NULL) AS BIGINT) AS n_null_orders,
       avg(ln(1 + num_orders)) AS mean_log_orders, max(num_orders) AS max_orders
FROM history GROUP BY center_id, meal_id
"""
