"""From raw documents to token ids: quality, copies, secrets, mix, encoding.

``run`` applies the stages in order to the documents table. Each stage's result is
written to shared storage and read again by the next, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import stages
from panelcast.llm.tables import read, stored

STAGES = [
    ("quality rules", stages.keep_good_quality),
    ("n-gram Jaccard join", stages.keep_one_of_each_group),
    ("secret scans", stages.remove_secrets),
    ("mixing to target weights", stages.mix_domains),
    ("BPE encoding and decoding", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
