"""Byte-level BPE as a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that BPE produces. It starts
with one state from which every byte leads back to it. Each merge (a, b) -> c, in
rank order, is one gadget: the state behind ``a`` is copied without its arc for
``b``, as a and b now merge; and ``c`` gets an arc wherever ``a`` had one, into the
state behind ``b``. A state is thus its parent, the arc it lacks and the merge that
made it, and 50,000 merges compile to 50,000 small rows.

A word has one accepted sequence. Encoding walks it byte position by byte
position, taking the longest token whose arc exists and stepping back where none
does; decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read, tokenizer_file
from .word_cache import WordCache

# How byte-level BPE splits a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_ARCS = 200_000


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte: itself, or one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenAutomaton:
    """Compiled from the JSON text of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.vocab = vocab
        self.longest: dict[bytes, int] = {}  # longest token that starts with these three bytes
        for t in vocab:
            self.longest[t[:3]] = max(len(t), self.longest.get(t[:3], 0))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._compile([tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]], as_bytes)
        self._words = regex.compile(WORD_PATTERN)
        self._arcs: dict[tuple[int, int], bool] = {}
        self._pieces = WordCache(self._piece)

    def _compile(self, merges, as_bytes) -> None:
        size = max(self.labels) + 1
        self.behind = [0] * size  # state behind each token
        self.first = [-1] * size  # first half of a merged token
        self.born = [-1] * size  # merge that made it
        self.states = [(-1, -1, -1)]  # parent, missing token, merge that made the state
        for rank, (left, right) in enumerate(merges):
            left, right = as_bytes(left), as_bytes(right)
            a, b, c = self.vocab[left], self.vocab[right], self.vocab[left + right]
            self.behind[c] = self.behind[b]
            self.first[c], self.born[c] = a, rank
            self.states.append((self.behind[a], b, rank))
            self.behind[a] = len(self.states) - 1

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow in ``state``: a token younger than the state stands for its first half."""
        while state:
            parent, missing, made = self.states[state]
            while self.born[token] >= made:
                token = self.first[token]
            if token == missing:
                return False
            state = parent
        return True

    def encode_word(self, word: bytes) -> list[int]:
        vocab, arcs, longest, behind, n = self.vocab.get, self._arcs, self.longest.get, self.behind, len(word)
        if (whole := vocab(word)) is not None:
            return [whole]
        out: list[int] = []
        sizes: list[int] = []
        blocked: set[int] = set()
        at, state, size = 0, 0, min(n, longest(word[:3], 2))
        while at < n:
            while size:
                token = vocab(word[at : at + size])
                if token is not None and at + size not in blocked:
                    if not state:
                        break
                    pair = (state, token)
                    if (known := arcs.get(pair)) is None:
                        if len(arcs) > CACHED_ARCS:
                            arcs.clear()
                        known = arcs[pair] = self.has_arc(*pair)
                    if known:
                        break
                size -= 1
            if size:
                out.append(token)
                sizes.append(size)
                at += size
                state = behind[token]
                size = min(n - at, longest(word[at : at + 3], 2))
            else:
                blocked.add(at)
                out.pop()
                size = sizes.pop()
                at -= size
                state = behind[out[-1]] if out else 0
                size -= 1
        return out

    def _piece(self, piece: str) -> bytes:
        ids = [i for word in self._words.findall(piece) for i in self.encode_word(word.encode())]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, as int32. Special tokens that it spells out become their ids."""
        if self._special and self._special.search(text):
            parts = self._special.split(text)
            return np.concatenate([np.array([self.special[p]], "<i4") if i % 2 else self._plain(p) for i, p in enumerate(parts)])
        return self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        """A single blank between two other characters always starts a word, so the stretches between such blanks are encoded alone and remembered."""
        if _WIDE.search(text):
            return np.frombuffer(self._piece(text), "<i4")
        first, *rest = text.split(" ")
        return np.frombuffer(self._pieces.join([first, *[" " + p for p in rest]]), "<i4")

    def decode(self, ids) -> str:
        """The text that the arcs spell; bytes that are no UTF-8 become U+FFFD."""
        labels = self.labels
        return b"".join([labels[i] for i in ids]).decode("utf-8", "replace")


_WIDE = regex.compile(r" \s|\s ")
_COMPILED: dict[int, TokenAutomaton] = {}


def _automaton(shared) -> TokenAutomaton:
    """The automaton of a broadcast tokenizer file, compiled once in each Python worker."""
    key = hash(shared.value)
    if key not in _COMPILED:
        _COMPILED.clear()
        _COMPILED[key] = TokenAutomaton(shared.value)
    return _COMPILED[key]


def _share(spark: SparkSession, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_path: str, text_column: str = "text", ids_column: str = "token_ids", decoded_column: str | None = None) -> DataFrame:
    """``docs`` with the token ids of its texts in ``ids_column`` (replaced, if there).

    Null and empty texts give an empty array. ``decoded_column``, if named, holds the text
    that the ids spell again; encoding and decoding then share one pass and one automaton
    in each worker. The tokenizer file is read by the Spark driver; its size, bounded by the
    vocabulary, is all that is broadcast.
    """
    made = [ids_column, *([decoded_column] if decoded_column else [])]
    if text_column in made:
        raise ValueError(f"the text column {text_column!r} can't be replaced")
    kept = [c for c in docs.columns if c not in made]
    shared = _share(docs.sparkSession, tokenizer_path)
    rows = docs.select(*kept)
    types = [T.ArrayType(T.IntegerType(), False), T.StringType()]
    schema = T.StructType([*rows.schema.fields, *[T.StructField(c, t, False) for c, t in zip(made, types)]])

    def encode(batches):
        automaton = _automaton(shared)
        for batch in batches:
            found = [automaton.encode(t or "") for t in batch.column(kept.index(text_column)).to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype="int32")
            flat = np.concatenate(found) if found else np.zeros(0, "<i4")
            columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]
            if decoded_column:
                columns.append(pa.array([automaton.decode(ids.tolist()) for ids in found], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*kept, *made])

    return rows.mapInArrow(encode, schema)


def decode_tokens(rows: DataFrame, tokenizer_path: str, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """``rows`` with the text that its token ids spell in ``text_column`` (replaced, if there). Null ids give an empty text."""
    kept = [c for c in rows.columns if c != text_column]
    shared = _share(rows.sparkSession, tokenizer_path)
    rows = rows.select(*kept)
    schema = T.StructType([*rows.schema.fields, T.StructField(text_column, T.StringType(), False)])

    def decode(batches):
        automaton = _automaton(shared)
        for batch in batches:
            ids = batch.column(kept.index(ids_column))
            texts = [automaton.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else ()) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, text_column])

    return rows.mapInArrow(decode, schema)


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count of each document of ``documents``, and digests of its ids and of the text decoded from them."""
    tokenizer_path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_texts(docs, tokenizer_path, decoded_column="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
