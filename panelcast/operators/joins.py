"""Joining facts to their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def enrich_dimensions(facts: DataFrame, meals: DataFrame, centers: DataFrame) -> DataFrame:
    """Left-join facts to the meal and center dimensions; facts without a dimension row stay.

    Dimension keys are unique, so every fact row appears exactly once. No broadcast is
    forced: Spark broadcasts a dimension only while its bytes are under the session's
    threshold, and shuffles otherwise.
    """
    return facts.join(meals, "meal_id", "left").join(centers, "center_id", "left")
