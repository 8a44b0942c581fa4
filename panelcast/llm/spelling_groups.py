"""Spelling variants of words: pairs one edit apart, and the form that each word most likely stands for.

Words of one length or of neighbouring lengths lie in blocks that share a half of their
letters: one edit leaves the first or the second half of a word alone. In each block the words'
letter counts form a matrix, whose product with its transpose gives all squared distances at once.
One inserted or deleted letter changes one count by one, a replaced one changes two, so pairs at a
distance of two at most are kept and their edits verified.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

LETTER = "[A-Za-zÀ-ÿ]"
BLOCK_WORDS = 3000
_LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of the letter runs of all texts, A to Z lower-cased. Rare and short words are left out; null texts hold none."""

    def count(batches):
        run, found = re.compile(f"{LETTER}{{{least_length},}}"), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(run.findall((text or "").translate(_LOWER)))
                if len(found) > 300_000:
                    yield rows(found)
                    found = Counter()
        yield rows(found)

    rows = lambda found: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
    partial = docs.select("text").mapInArrow(count, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _blocks(words: DataFrame) -> DataFrame:
    """Each word once for every block it is compared in.

    Blocks are made for the longer word of a pair, so a word is in two for its own length and in two for
    the next. Several small ones share a number. A crowded one is cut into parts, and a
    word meets every part, so that no task holds it whole.
    """
    length = F.length("word")
    keys = []
    for more in (0, 1):
        head = F.floor((length + more - 1) / 2).cast("int")
        keys += [F.xxhash64(length + more, F.lit("head"), F.substring("word", F.lit(1), head))]
        keys += [F.xxhash64(length + more, F.lit("tail"), F.substring("word", head + 1 + (1 - more), length))]
    keyed = words.select("word", "n", F.explode(F.array(*keys)).alias("key"))
    numbers = max(1, 4 * words.count() // BLOCK_WORDS)
    crowded = keyed.groupBy("key").count().filter(F.col("count") > BLOCK_WORDS).select("key", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    split = keyed.join(crowded, "key", "left").withColumn("part", part)
    met = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))).alias("met")
    cell = F.xxhash64("key", F.least("part", "met"), F.greatest("part", "met"))
    return split.select("word", "n", "key", "part", "parts", met).select("word", "n", F.when(F.col("parts").isNull(), F.pmod("key", F.lit(numbers))).otherwise(cell).alias("block"))


def close_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words whose lengths differ by one at most and whose letter counts lie within a squared distance of two."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    lengths = lengths[order]
    points = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le"), "<u4")
    # letters that share five bits share a count, which never adds distance
    cells = np.repeat(np.arange(len(words)), lengths) * 32 + (points & 31)
    counts = np.bincount(cells, minlength=32 * len(words)).reshape(-1, 32).astype(np.float64)
    squares = (counts * counts).sum(axis=1)
    left, right = [], []
    for at in range(0, len(words), 500):
        rows = slice(at, at + 500)
        stop = np.searchsorted(lengths, lengths[rows][-1] + 1, "right")
        near = squares[rows, None] + squares[None, at:stop] - 2 * counts[rows] @ counts[at:stop].T <= 2
        i, j = np.nonzero(np.triu(near, 1))
        fits = lengths[at + j] - lengths[at + i] <= 1
        left.append(order[at + i[fits]])
        right.append(order[at + j[fits]])
    return np.concatenate(left), np.concatenate(right)


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) in both directions, for all pairs of ``words`` (word, n) that are exactly one edit apart."""

    def compare(table: pa.Table) -> pa.Table:
        left, right = close_counts(table.column("word").to_pylist())
        one, two = table.take(pa.array(left)), table.take(pa.array(right))
        return pa.table([one.column("word"), one.column("n"), two.column("word"), two.column("n")], names=["a", "a_n", "b", "b_n"])

    pairs = _blocks(words).groupBy("block").applyInArrow(compare, "a string, a_n bigint, b string, b_n bigint")
    pairs = pairs.filter(F.levenshtein("a", "b", 1) == 1)
    seen_from = lambda one, two: F.struct(F.col(one).alias("word"), F.col(two).alias("other"), F.col(f"{two}_n").alias("other_n"))
    return pairs.select(F.explode(F.array(seen_from("a", "b"), seen_from("b", "a"))).alias("pair")).select("pair.*").distinct()


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The likely intended form of each of ``words`` (word, n; words unique and not null).

    ``form`` is the most frequent word one edit away, ties to the first in code-point order, if it is at
    least ``times`` (2 or more) as frequent; ``root`` is where following forms ends. ``n_near`` counts the words one
    edit away. An empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    takes = -F.col("best.n") >= times * F.col("n")
    rows = stored(
        joined.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(takes, F.col("best.other")).alias("form"), F.when(takes, -F.col("best.n")).alias("form_n")), "forms"
    )
    # every step at least doubles n, so a path has fewer than 64 steps; each round doubles how far a word looks
    ahead = stored(rows.filter("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            break
        ahead = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return rows.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
