"""Steps that turn a table of documents into training text.

Each takes the documents that the one before it kept, applies one operator to all of
them, and returns documents with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from .bpe_automaton import encode_texts
from .jaccard_join import link_groups
from .mixing import TRAINING_MIX, label_domain, mix_to_targets
from .quality_rules import judge_quality
from .secret_ledger import redact_documents
from .tables import read, tokenizer_file


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, which tells rows apart that share an id or have none; it sorts by doc_id, nulls last."""
    return docs.withColumn("row_key", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("content")))


def _only(named: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``named`` whose ``row_key`` is in ``keys``."""
    return named.join(keys.select("row_key"), "row_key", "left_semi")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    named = _named(docs)
    return _only(named, judge_quality(named, "row_key").filter("kept")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the one with the smallest id; of rows with the same id and text, one."""
    named = _named(docs)
    groups = link_groups(named, "row_key", words=5, percent=80)
    kept = _only(named, groups.filter("row_key = component_id"))
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy(F.length("text")))
    rows = kept.select(F.struct("*").alias("row"), nth.alias("nth")).filter("nth = 1")
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passwords, access keys and long hexadecimal strings replaced."""
    return redact_documents(docs, f"{new_work_dir(spark, 'secret-ledger')}/ledger")


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn at rates that hold poor and toxic text to their shares of the training mix at most; clean text stays whole.

    Only labels of documents that are still there count, as earlier steps remove most poor text.
    """
    labels = read(spark, data_dir, "labels").join(docs.select("doc_id"), "doc_id", "left_semi")
    named = _named(docs)
    rates = mix_to_targets(named, labels, label_domain(), TRAINING_MIX, whole="clean", id_column="row_key")
    draw = F.pmod(F.xxhash64("row_key", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    return _only(named, rates.filter(draw < F.col("rate"))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, lang, source, ``n_tokens``, ``token_ids``, and whether decoding them gives the text again."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), path, decoded_column="decoded")
    same = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless")
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", same)
