"""Labelled rows for fitting text classifiers, and the rows held back from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of all ids, fixed by a checksum, whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, domain: Column, per_class: int) -> dict[str, list[str]]:
    """Whole texts of at most ``per_class`` labelled documents of each class, chosen by a hash of their id.

    ``domain`` names the class from the columns of ``labels``; null means no class. Only
    this many texts reach the Spark driver, however large the tables are.
    """
    named = labels.filter(~held_out()).select("doc_id", domain.cast("string").alias("domain")).filter("domain is not null and doc_id is not null").distinct()
    classes = [row[0] for row in named.select("domain").distinct().limit(50).collect()]
    order = F.xxhash64("doc_id")
    chosen = [named.filter(F.col("domain") == c).orderBy(order, "doc_id").limit(per_class) for c in sorted(classes)]
    texts: dict[str, list[str]] = {}
    for rows in chosen:
        for row in docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("domain", "text").filter("text is not null").collect():
            texts.setdefault(row[0], []).append(row[1])
    return {c: sorted(set(t)) for c, t in texts.items()}
