"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding each section alone would miss tokens that reach over a boundary and count
others twice. Here a text is encoded once, each token's span is joined with the spans
of the sections, and a token that crosses a boundary goes to one section by rule:
``most`` gives it to the section that holds most of its bytes, the earlier one on a
tie; ``start`` to the section in which it starts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .plain_encoder import PlainEncoder
from .tables import read, tokenizer_file

Section = tuple[str, int, int]
_ENCODERS: dict[int, tuple[PlainEncoder, np.ndarray]] = {}


def opening_and_lines(text: str) -> list[Section]:
    """The first line as ``opening`` and each later line as ``line``, with its line end; offsets in characters."""
    out, at = [], 0
    for line in text.split("\n"):
        end = min(len(text), at + len(line) + 1)
        if end > at:
            out.append(("line" if at else "opening", at, end))
        at = end
    return out


def byte_offsets(text: str, at: np.ndarray) -> np.ndarray:
    """Offsets in UTF-8 bytes of offsets in characters."""
    if text.isascii():
        return at
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    return np.concatenate(([0], np.cumsum(width)))[at]


def count_by_section(lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str = "most") -> np.ndarray:
    """Tokens of each section, the last entry for tokens in none.

    ``lengths`` are those of the tokens in order, ``starts`` and ``ends`` the sections',
    ordered and apart, all in bytes.
    """
    stop = np.cumsum(lengths)
    start = stop - lengths
    first = np.searchsorted(ends, start, "right")
    last = np.searchsorted(starts, stop, "left") - 1
    owner = np.where(first <= last, first, len(starts))
    if rule == "start" and len(starts):
        inside = starts[np.minimum(first, len(starts) - 1)] <= start
        owner = np.where(inside, owner, len(starts))
    else:
        for i in np.flatnonzero(first < last):
            at = np.arange(first[i], last[i] + 1)
            owner[i] = at[np.argmax(np.minimum(ends[at], stop[i]) - np.maximum(starts[at], start[i]))]
    return np.bincount(owner, minlength=len(starts) + 1)


def _encoder(shared) -> tuple[PlainEncoder, np.ndarray]:
    """The encoder of a broadcast tokenizer file and the length of each of its tokens, made once in each Python worker."""
    key = hash(shared.value)
    if key not in _ENCODERS:
        encoder = PlainEncoder(shared.value)
        _ENCODERS.clear()
        _ENCODERS[key] = (encoder, np.array([len(t) for t in encoder.labels]))
    return _ENCODERS[key]


def section_tokens(docs: DataFrame, tokenizer_path: str, sections: Callable[[str], list[Section]] = opening_and_lines, rule: str = "most") -> DataFrame:
    """doc_id, ``section`` (its place in the text), ``kind``, ``start``, ``end`` and ``n_tokens`` of each section.

    ``sections`` names the sections of a text, ordered and apart. Tokens in none of them
    are counted in a row of kind ``rest`` without a span, so the counts of a text always
    sum to its tokens. A special token's string counts as ordinary text. Null and empty texts give no rows; repeated rows repeat theirs. Only
    doc_id and text of ``docs`` are read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches):
        encoder, lengths = _encoder(shared)
        for batch in batches:
            rows, picks, totals = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                if not text:
                    continue
                spans = sections(text)
                edges = byte_offsets(text, np.array([s[1:] for s in spans], np.int64).reshape(-1, 2))
                found = count_by_section(lengths[encoder.encode(text)], edges[:, 0], edges[:, 1], rule)
                whole = [*((n, *s) for n, s in enumerate(spans)), *([(None, "rest", None, None)] if found[-1] else [])]
                rows += whole
                totals.append(found[: len(whole)])
                picks += [i] * len(whole)
            columns = [[r[c] for r in rows] for c in range(4)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(picks, pa.int64())),
                    *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.int32(), pa.int32()))),
                    pa.array(np.concatenate(totals) if totals else [], pa.int64()),
                ],
                ["doc_id", "section", "kind", "start", "end", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, section int, kind string, start int, end int, n_tokens bigint")


def document_sections(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of every line of ``documents``."""
    tokenizer_path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    return section_tokens(read(spark, data_dir, "documents"), tokenizer_path)
