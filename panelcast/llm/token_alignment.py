"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences of a text are seen as ascending byte offsets at which tokens end.
Offsets that both share cut the text into groups. For long stretches the sequences run
side by side, one token to one token, at a fixed shift between their indexes: slices of
doubling length are compared at that shift and skipped whole. Where they part, the
shorter end advances until both meet again, which closes an irregular group and gives
the new shift.
"""

from __future__ import annotations

import base64
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from .plain_encoder import PlainEncoder
from .tables import read, tokenizer_file

ALIGNED = ["a_ids", "b_ids", "a_sizes", "b_sizes"]
ROWS = 500  # handled at once in a task, as each may hold many tokens


def _few_rows_at_once(spark: SparkSession) -> SparkSession:
    """A session whose Python steps take ``ROWS`` rows at a time; the caller's own settings stay."""
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS))
    return session


def group_sizes(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Tokens of each side in every group, from the ascending end offsets of both; their last ends are equal."""
    i, j, n, a_sizes, b_sizes = 0, 0, len(a), [], []
    while i < n:
        step, i0 = 1, i
        while a[i : i + step] == b[j : j + step] and i + step <= n:  # skip doubling stretches at this shift
            i, j, step = i + step, j + step, 2 * step
        while step := step // 2:  # then what is left of the last one
            if i + step <= n and a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i > i0:
            a_sizes += [1] * (i - i0)
            b_sizes += [1] * (i - i0)
        if i < n:  # an irregular group: the end that lies behind moves on until both meet
            i0, j0 = i, j
            while (x := a[i]) != (y := b[j]):
                if x < y:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            a_sizes.append(i - i0)
            b_sizes.append(j - j0)
    return a_sizes, b_sizes


class TokenPair:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.byte = PlainEncoder(byte_json)
        self.piece = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        named = [self.piece.id_to_piece(i) for i in range(self.piece.get_piece_size())]
        spelled = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
        self.labels = [spelled(p) for p in named]
        self.sizes = [np.array([len(t) for t in labels]) for labels in (self.byte.labels, self.labels)]

    def align(self, text: str) -> tuple:
        """(a_ids, b_ids, a_sizes, b_sizes), all empty where the two do not spell the same bytes."""
        if not text:
            return [], [], [], []
        a, b = self.byte.encode(" " + text), self.piece.encode(text)
        # byte-level tokens always spell the text
        if b"".join(map(self.labels.__getitem__, b)) != b" " + text.encode():
            return [], [], [], []
        b = np.array(b, np.int32)
        return a, b, *group_sizes(*(np.cumsum(size[ids]).tolist() for size, ids in zip(self.sizes, (a, b))))


_PAIRS: dict[int, TokenPair] = {}


def _pair(shared) -> TokenPair:
    key = hash(shared.value)
    if key not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[key] = TokenPair(shared.value[0], base64.b64decode(shared.value[1]))
    return _PAIRS[key]


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """doc_id, the token ids of both tokenizers, and how many tokens of each side every group holds (binary, 32-bit little-endian).

    ``a_ids`` are byte-level BPE ids of the text after a blank, as the piece tokenizer adds
    one itself; ``b_ids`` are its pieces. Special tokens' strings are ordinary text. Texts that are null or
    empty, or that the piece tokenizer changes, have empty lists. Only doc_id and text of
    ``docs`` are read; repeated rows repeat their result.
    """
    with open(byte_path, encoding="utf-8") as one, open(piece_path, "rb") as other:
        shared = docs.sparkSession.sparkContext.broadcast((one.read(), base64.b64encode(other.read()).decode()))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches):
        pair = _pair(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = zip(*[pair.align(t or "") for t in part.column(1).to_pylist()])
                packed = [pa.array([np.asarray(x, "<i4").tobytes() for x in column], pa.binary()) for column in found]
                yield pa.RecordBatch.from_arrays([part.column(0), *packed], ["doc_id", *ALIGNED])

    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, " + ", ".join(f"{c} binary" for c in ALIGNED))


def _parts(batches):
    """Each few rows of ``batches``, with their numbers one after the other and how many each row has."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            packed = [part.column(c).to_pylist() for c in ALIGNED]
            yield part, *([np.frombuffer(b"".join(rows), "<i4").astype(np.int64) for rows in packed], [np.array([len(r) // 4 for r in rows]) for rows in packed])


def _links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """The tokens that end together, one pair a group, as ``a_id * 2**32 + b_id``."""
    return (a[np.cumsum(a_sizes) - 1] << 32) | b[np.cumsum(b_sizes) - 1]


def count_links(aligned: DataFrame) -> DataFrame:
    """(a_id, b_id, n): how often tokens of both sides end together in all texts.

    Of two tokens that end together, one spells the end of the other. So there are at most as many
    rows as both vocabularies have bytes, however many texts there are.
    """

    def count(batches):
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, numbers, _ in _parts(batches):
            new, n = np.unique(_links(*numbers), return_counts=True)
            pairs, at = np.unique(np.concatenate((pairs, new)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, n)), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(counts)], ["a_id", "b_id", "n"])

    found = aligned.select(*ALIGNED).mapInArrow(count, "a_id bigint, b_id bigint, n bigint")
    return found.groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))


def document_alignment(spark: SparkSession, data_dir: str, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Token groups of every document of ``documents`` as a digest, and how common its pairs of tokens are in all of them.

    ``n_best`` counts the links to the byte-level token that most often ends with the piece at hand.
    """
    spark = _few_rows_at_once(spark)
    docs = read(spark, data_dir, "documents")
    aligned = align_tokens(docs, byte_path or tokenizer_file("byte_bpe_50k.json"), piece_path or tokenizer_file("piece_bpe_32k.model"))
    path = f"{new_work_dir(spark, 'token-alignment')}/rows"
    aligned.write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(aligned.schema).parquet(path)
    # bounded by the vocabularies, see count_links
    counts = count_links(aligned).toArrow().sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    a, b, n = (counts.column(c).to_numpy() for c in ("a_id", "b_id", "n"))
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, n)
    shared = spark.sparkContext.broadcast(((a << 32) | b, n, n == highest[b]))
    kind = aligned.schema["doc_id"].dataType.simpleString()

    def describe(batches):
        pairs, n, best = shared.value
        for part, numbers, (n_a, n_b, n_groups, _) in _parts(batches):
            at = np.searchsorted(pairs, _links(*numbers))
            sums = [np.concatenate(([0], np.cumsum(x[at], dtype=np.int64))) for x in (n, best)]
            ends = np.cumsum(n_groups)
            count_sum, n_best = (s[ends] - s[ends - n_groups] for s in sums)
            digests = [sha256(x.encode()).hexdigest() if x else "" for x in _spell(*numbers, n_a + n_b)]
            columns = [pa.array(c.astype(np.int64)) for c in (n_a, n_b, n_groups, n_groups, n_best, count_sum)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, pa.array(digests, pa.string())], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.mapInArrow(describe, f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in names[1:7]) + ", groups_sha256 string")


_MARKED: list[str] = []


def _marked(highest: int) -> list[str]:
    """Each id with each of the marks that may follow it; as long as the vocabularies."""
    _MARKED.extend([str(c >> 2) + ",|,;"[c & 3] for c in range(len(_MARKED), highest + 1)])
    return _MARKED


def _spell(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, n_tokens: np.ndarray) -> list[str]:
    """The groups of every row as ``a1,a2|b1;a3|b2,b3``.

    Each token is looked up with the mark behind it, a comma inside a group and another one at its
    end, and all tokens of some rows take their places at once.
    """
    codes = np.zeros(len(a) + len(b), np.int64)
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_last[a_ends - 1], b_last[b_ends - 1] = 1, 1
    codes[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = 4 * a + a_last
    codes[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = 4 * b + 2 + b_last
    spelled = list(map(_marked(int(codes.max(initial=0))).__getitem__, codes.tolist()))
    ends = np.cumsum(n_tokens).tolist()
    return ["".join(spelled[x:y])[:-1] for x, y in zip([0, *ends], ends)]
