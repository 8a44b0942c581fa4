"""Parsing uploaded CSV files held as raw lines ``(file_name, received_at, line_no, line)``.

Files arrive with their columns in any order and header case, so fields are
mapped by each file's own header, never by position. Everything is built
from Spark SQL expressions: the header of each file is joined to its records
on ``file_name`` (files are small, so the join is balanced), and validation
is one CASE expression per line that names the first rule a line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import FACT_COLUMNS

KEY_FIELDS = ["id", "week", "center_id", "meal_id"]
FLAG_FIELDS = ["emailer_for_promotion", "homepage_featured"]
NUMBER_FIELDS = ["checkout_price", "base_price", "num_orders"]
MAX_WEEK = 155

# Quarantine reasons, in the order they are tested.
REASONS = ["field_count", "missing_key", "bad_integer", "out_of_range", "bad_number", "negative"]

_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_NULL_TOKENS = ["", "na", "null"]

TYPES = {
    "id": "bigint",
    "week": "int",
    "center_id": "bigint",
    "meal_id": "bigint",
    "checkout_price": "double",
    "base_price": "double",
    "emailer_for_promotion": "int",
    "homepage_featured": "int",
    "num_orders": "double",
}


def _clean_field(f: Column) -> Column:
    """Trim, drop one pair of surrounding double quotes, map empty / NA / null to NULL."""
    t = F.trim(f)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    unquoted = F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)
    return F.when(F.lower(unquoted).isin(_NULL_TOKENS), F.lit(None).cast("string")).otherwise(unquoted)


def split_lines(lines: DataFrame) -> DataFrame:
    """Strip a trailing carriage return, attach each file's header names, split records into fields.

    Returns one row per non-header, non-empty line with ``fields`` (cleaned
    text values, NULL for empty tokens), ``n_fields`` and ``header``.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    staged = lines.withColumn("_text", text)
    headers = staged.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(F.split(F.col("_text"), ","), lambda h: F.lower(F.trim(h))).alias("header")
    )
    records = staged.filter((F.col("line_no") != 1) & (F.col("_text") != ""))
    records = records.join(headers, "file_name", "left")
    raw = F.split(F.col("_text"), ",", -1)
    return records.withColumns({"fields": F.transform(raw, _clean_field), "n_fields": F.size(raw)})


def field(name: str) -> Column:
    """The text of a named column, located through the file's header."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(F.col("fields"), pos - 1))


def named_fields(records: DataFrame) -> DataFrame:
    """Add one text column per fact column, mapped by header name."""
    return records.withColumns({c: field(c) for c in FACT_COLUMNS})


def reason_column() -> Column:
    """The first validation rule a record breaks, or NULL for a valid record."""
    # a week or flag too large for its type is still an integer, and out of range
    is_int = lambda c: F.col(c).rlike(_INTEGER) & ((F.lit(TYPES[c]) == "int") | F.col(c).try_cast(TYPES[c]).isNotNull())
    is_num = lambda c: F.col(c).isNull() | F.col(c).rlike(_DECIMAL)
    missing_key = F.lit(False)
    for k in KEY_FIELDS:
        missing_key = missing_key | F.col(k).isNull()
    bad_int = F.lit(False)
    for k in KEY_FIELDS + FLAG_FIELDS:
        bad_int = bad_int | ~F.coalesce(is_int(k), F.lit(False))
    in_range = F.coalesce(F.col("week").try_cast("int").between(1, MAX_WEEK), F.lit(False))
    for k in FLAG_FIELDS:
        in_range = in_range & F.coalesce(F.col(k).try_cast("int").isin(0, 1), F.lit(False))
    bad_num = F.lit(False)
    for k in NUMBER_FIELDS:
        bad_num = bad_num | ~is_num(k)
    orders = F.col("num_orders").try_cast("double")
    bad_num = bad_num | (orders.isNotNull() & (orders != F.floor(orders)))
    negative = F.lit(False)
    for k in NUMBER_FIELDS:
        negative = negative | F.coalesce(F.col(k).try_cast("double") < 0, F.lit(False))
    return (
        F.when(F.col("n_fields") != 9, "field_count")
        .when(missing_key, "missing_key")
        .when(bad_int, "bad_integer")
        .when(~in_range, "out_of_range")
        .when(bad_num, "bad_number")
        .when(negative, "negative")
    )


def checked_records(lines: DataFrame) -> DataFrame:
    """Every non-header, non-empty line with its named text fields and ``reason`` (NULL when valid)."""
    return named_fields(split_lines(lines)).withColumn("reason", reason_column())


def typed_records(checked: DataFrame) -> DataFrame:
    """Valid records cast to the fact schema, with their file, line and arrival time."""
    valid = checked.filter(F.col("reason").isNull())
    return valid.select(
        *[F.col(c).try_cast(TYPES[c]).alias(c) for c in FACT_COLUMNS],
        "file_name",
        "line_no",
        "received_at",
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with the first rule each breaks."""
    return checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def text_records(lines: DataFrame, columns=FACT_COLUMNS) -> DataFrame:
    """Records with exactly nine fields as named text columns (no validation or typing)."""
    recs = named_fields(split_lines(lines)).filter(F.col("n_fields") == 9)
    return recs.select("file_name", "line_no", *columns)
