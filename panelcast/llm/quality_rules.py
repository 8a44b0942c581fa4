"""Quality rules that vote, weighed by how reliable each one proves to be.

Each rule looks at one statistic of a text and votes good, votes bad or
abstains. Nobody says which rules to trust: expectation-maximisation over the
counts of vote patterns estimates how often each rule is right, and a document
stays when the posterior probability of good quality is at least one half. One
weak rule can therefore not throw out a document by itself.

All work on the rows is DataFrame expressions. The only thing that reaches the
Spark driver is the count of each vote pattern, at most 3 ** len(RULES) rows
however many documents there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, stored

BLANKS = " \t\n\x0b\f\r"
GOOD, BAD, ABSTAIN = 1, -1, 0
# Share of good texts, and how often a voting rule votes good for good and for bad texts, before any are seen.
START_PRIOR, START_GOOD, START_BAD = 0.85, 0.98, 0.75

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stops")


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(value: Column, bad: Column, good: Column) -> Column:
    return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """Each rule's vote, as an expression over the statistics."""
    symbols, marked, repeats = _share("n_symbols", "word_chars"), _share("n_symbols", "n_words"), _share("n_repeat_words", "n_words")
    capitals, doubled = _share("n_capitals", "word_chars"), _share("n_dup_lines", "n_lines")
    length, stops = _share("word_chars", "n_words"), _share("n_stops", "n_words")
    return {
        "symbols": _vote(symbols, symbols > 0.05, symbols < 0.01),
        "marked_words": _vote(marked, marked > 0.25, marked < 0.05),
        "capitals": _vote(capitals, capitals > 0.3, capitals < 0.1),
        "repeats": _vote(repeats, repeats > 0.4, repeats < 0.2),
        "doubled_lines": _vote(doubled, doubled > 0.4, doubled < 0.1),
        "word_length": _vote(length, (length < 2.5) | (length > 14), length.between(3, 10)),
        "sentences": _vote(stops, (stops == 0) | (stops > 0.5), stops.between(0.02, 0.3)),
    }


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``STATISTICS`` of every whole text, beside its id, in one pass without a shuffle.

    Words are runs of characters other than ASCII white space. A null text counts
    as empty: all statistics are 0. Repeated rows each give a row. Other columns of
    ``docs`` are not read, so their names cannot clash.

    ``n_repeat_words`` counts the words that lie in a three-word window found at
    least twice in the text. Each window is one long, its hash above its position; in
    sorted order equal windows are neighbours, whose words are compared where the
    hashes match. The gaps between the repeated positions give the words covered, so
    a long text costs n log n. A neighbour's neighbour is compared too, as a
    window of another text may share the hash and lie between two equal ones.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    inner = F.btrim(F.col("text"), F.lit(BLANKS))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    rows = rows.select(
        "id",
        F.when(F.length(inner) == 0, F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+")).alias("words"),
        lines.alias("lines"),
        F.regexp_replace("text", r"[^A-Z#*$%&|<>.!?]+", "").alias("marks"),
    )
    rows = rows.select(
        "id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("marks", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("marks", r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace("marks", r"[^.!?]+", "")).cast("long").alias("n_stops"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("shiftleft(-1L, length(bin(size(words))))").alias("hash_bits"),
    )
    kept = ["id", *[c for c in STATISTICS if c != "n_repeat_words"]]
    window = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).bitwiseAND(F.col("hash_bits")).bitwiseOR(i),
    )
    rows = rows.select(*kept, "hash_bits", "words", F.when(F.size("words") > 3, F.sort_array(window)).alias("windows"))
    hashed = lambda x: x.bitwiseAND(F.col("hash_bits"))
    place = lambda x: x.bitwiseAND(F.bitwise_not(F.col("hash_bits"))).cast("int")

    def equal(x: Column, other: Column) -> Column:
        found = hashed(x) == hashed(other)
        for i in range(3):
            found = found & (F.get("words", place(x) + i) == F.get("words", place(other) + i))
        return F.coalesce(found, F.lit(False))

    again = F.filter("windows", lambda x, k: equal(x, F.get("windows", k + 1)) | equal(x, F.get("windows", k - 1)) | equal(x, F.get("windows", k + 2)) | equal(x, F.get("windows", k - 2)))
    rows = rows.select(*kept, F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.bitwise_not(F.col("hash_bits"))))).alias("at"))
    covered = F.transform("at", lambda p, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), p - F.get("at", k - 1))))
    total = F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long"))
    return rows.select(F.col("id").alias(id_column), *[total.alias(c) if c == "n_repeat_words" else F.col(c) for c in STATISTICS])


@dataclass(frozen=True)
class RuleModel:
    """``good[r]`` and ``bad[r]``: how likely rule ``r`` votes good, given that it votes, for good and for bad texts."""

    prior: float
    good: dict[str, float]
    bad: dict[str, float]

    def posterior(self) -> Column:
        """Probability of good quality, over the columns that hold the votes."""
        score = F.lit(math.log(self.prior / (1 - self.prior)))
        for r in self.good:
            up, down = math.log(self.good[r] / self.bad[r]), math.log((1 - self.good[r]) / (1 - self.bad[r]))
            score = score + F.when(F.col(f"vote_{r}") == GOOD, up).when(F.col(f"vote_{r}") == BAD, down).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


def fit_rules(patterns: list[tuple[tuple[int, ...], int]], names: list[str], steps: int = 60) -> RuleModel:
    """Expectation-maximisation over ``(votes, count)`` pairs.

    It starts from rules that nearly always vote good for good texts and three times
    in four for bad ones, as a bad text seldom breaks more than a few of them.
    Pseudo-counts at that start keep a rule that rarely votes near it, and a rule
    never counts for the opposite of what it says. No patterns give the start itself.
    """
    prior, good, bad = START_PRIOR, [START_GOOD] * len(names), [START_BAD] * len(names)
    total = sum(n for _, n in patterns)
    weight = max(1.0, 0.002 * total)
    for _ in range(steps if total else 0):
        sums = [[START_GOOD * weight, weight, START_BAD * weight, weight] for _ in names]
        all_good = START_PRIOR * weight
        for votes, n in patterns:
            odds = math.log(prior / (1 - prior))
            for r, v in enumerate(votes):
                if v:
                    odds += math.log(good[r] / bad[r]) if v == GOOD else math.log((1 - good[r]) / (1 - bad[r]))
            p = 1 / (1 + math.exp(-odds))
            all_good += p * n
            for r, v in enumerate(votes):
                if v:
                    s = sums[r]
                    s[0] += p * n * (v == GOOD)
                    s[1] += p * n
                    s[2] += (1 - p) * n * (v == GOOD)
                    s[3] += (1 - p) * n
        prior = min(0.99, max(0.01, all_good / (total + weight)))
        for r, (a, b, c, d) in enumerate(sums):
            good[r] = min(0.999, max(0.001, a / b))
            bad[r] = min(good[r], max(0.001, c / d))
    return RuleModel(prior, dict(zip(names, good)), dict(zip(names, bad)))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per row of ``docs``: its id, statistics, votes, ``quality_probability``, ``base_failed`` and ``kept``.

    ``base_failed`` is a floor no vote can lift: fewer than ``min_words`` words, or
    over ``max_repeat_percent`` per cent of the words in repeated three-word windows.
    Empty and null texts fail it. An empty table gives no rows.
    """
    statistics = stored(text_statistics(docs, id_column, text_column), "text-statistics")
    votes = rules()
    voted = statistics.withColumns({f"vote_{r}": v for r, v in votes.items()})
    names = list(votes)
    counts = voted.filter(F.col("n_words") >= min_words).groupBy(*[f"vote_{r}" for r in names]).count().collect()
    model = fit_rules([(tuple(row[:-1]), row[-1]) for row in sorted(map(tuple, counts))], names)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = voted.withColumn("quality_probability", model.posterior()).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality_probability") >= 0.5))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document of ``documents`` is kept, and the counts behind it."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality_probability")
    return judge_quality(read(spark, data_dir, "documents")).select(*columns)
