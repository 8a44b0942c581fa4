"""Toxicity by how much shorter a text compresses with a dictionary of toxic language.

Two zstandard dictionaries are trained on labelled texts. The ordinary one holds
words that ordinary texts use most. The toxic one holds the same and, before them,
words that toxic texts use far more often than ordinary ones. Every text is compressed
in short windows with both. Words are written as codes of one length, so that only whole
words match a dictionary; common language then costs the same either way, and a window
that gets shorter with the toxic dictionary holds toxic language. The largest
gain of a text is turned into a probability by what such gains meant among labelled
texts that did not shape the dictionaries.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import held_out, labelled_sample
from .tables import read

WINDOW = 24  # words
LARGEST_GAIN = 40  # bytes
CODE = 12  # bytes a word; the compressor looks at every third position of a dictionary, for seven bytes
_BLANKED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _code(word: bytes) -> bytes:
    return xxhash.xxh3_128_digest(word)[:CODE]


def word_codes(text: str | None) -> bytes:
    """The words of a text without digits, marks and ASCII case, ``CODE`` bytes each."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower().translate(_BLANKED)
    return b"".join(map(_code, raw.split()))


def _split(codes: bytes) -> set[bytes]:
    return {codes[i : i + CODE] for i in range(0, len(codes), CODE)}


def train_dictionaries(toxic: list[str], ordinary: list[str], common_words: int = 256, toxic_words: int = 512) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary, as word codes."""
    seen = lambda texts: Counter(w for t in texts for w in _split(word_codes(t)))
    a, b, n, m = seen(toxic), seen(ordinary), max(1, len(toxic)), max(1, len(ordinary))

    def excess(word: bytes) -> float:
        p = (a[word] + b[word]) / (n + m)
        return (a[word] / n - b[word] / m) / math.sqrt(p * (1 - p) * (1 / n + 1 / m) + 1e-12)

    telling = [w for w in a if a[w] >= 3 and a[w] / n > 20 * (b[w] + 0.5) / m and excess(w) > 5]
    telling.sort(key=lambda w: (-excess(w), w))
    common = sorted(b, key=lambda w: (-b[w], w))[:common_words]
    base = b"".join(reversed(common))
    return base, b"".join(telling[:toxic_words]) + base


@dataclass
class ToxicityModel:
    """``chances[g]``: probability that a text whose best window gains ``g`` bytes is toxic."""

    ordinary: bytes
    toxic: bytes
    chances: list[float]

    def compressors(self):
        made = []
        for content in (self.ordinary, self.toxic):
            settings = zstandard.ZstdCompressionParameters.from_level(
                1, source_size=CODE * (WINDOW + 2), dict_size=len(content), strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=14, write_content_size=0, write_checksum=0, write_dict_id=0
            )
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=shared, compression_params=settings).compress)
        return made

    def gain(self, text: str | None, ordinary, toxic) -> int:
        """The most bytes that the toxic dictionary saves in any window of the text.

        Each window ends in words that both dictionaries hold, as a window without any
        match would be stored as it is, which costs less than one match saves.
        """
        codes, tail, step = word_codes(text), self.ordinary[-2 * CODE :], CODE * WINDOW
        saved = [len(ordinary(w)) - len(toxic(w)) for w in (codes[at : at + step] + tail for at in range(0, len(codes), step))]
        return min(max(0, *saved, 0), LARGEST_GAIN)


def fit_toxicity(toxic: list[str], ordinary: list[str], share: float) -> ToxicityModel:
    """Dictionaries from every other text, chances from the rest; ``share`` of all texts are toxic."""
    content = train_dictionaries(toxic[::2], ordinary[::2])
    model = ToxicityModel(*content, [])
    pair = model.compressors()
    hits = [np.bincount([model.gain(t, *pair) for t in texts[1::2]], minlength=LARGEST_GAIN + 1) for texts in (toxic, ordinary)]
    # the chance of a gain of at least g, so that it never falls as gains grow
    above = [(h[::-1].cumsum()[::-1] + 0.01 * (h.sum() + 1)) / (h.sum() + 1) for h in map(np.asarray, hits)]
    exact = [(h + 0.05) / (h.sum() + 1) for h in hits]
    odds = share * np.maximum(exact[0], 1e-9) / np.maximum((1 - share) * exact[1], 1e-9)
    strong = share * above[0] / ((1 - share) * above[1])
    odds = np.maximum.accumulate(np.concatenate((odds[:1], np.sqrt(odds[1:] * strong[1:]))))
    model.chances = [float(o / (1 + o)) for o in odds]
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, per_class: int = 4000) -> DataFrame:
    """doc_id, ``held_out``, ``score`` and ``predicted`` for each row of ``docs`` (doc_id, text, others ignored).

    Fitted on at most ``per_class`` toxic and as many ordinary texts whose ids are not
    held out; every text is scored whole. Null texts score as empty ones. Without labels
    of both classes every score is 0.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "ordinary")
    texts = labelled_sample(docs, labels, domain, per_class)
    model = None
    if len(texts) == 2:
        share = labels.filter(~held_out() & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
        model = fit_toxicity(texts["toxic"], texts["ordinary"], share)

    def judge(batches):
        pair = model.compressors() if model else None
        for batch in batches:
            scores = [model.chances[model.gain(t, *pair)] if model else 0.0 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learned from ``labels``."""
    return score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
