"""Archive of token ids, compressed by a grammar and readable at any place.

Documents are encoded in the order of their ids and written in shards. In each
shard, frequent pairs of neighbouring ids are replaced by new symbols again and again
(Re-Pair). A shard holds the rules, the number of ids that each symbol stands for, and
the symbols; any stretch of ids is read by finding its symbols from those lengths and
expanding only them.

Ids and new symbols share 16 bits, so vocabularies of fewer than 65,536 ids fit.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import new_work_dir
from .bpe_automaton import byte_letters
from .tables import read, tokenizer_file
from .word_cache import WordCache

SHARD_IDS = 2_000_000
KEPT_WORDS, LONGEST_KEPT = 200_000, 40
SHARD_SCHEMA = "part int, shard int, vocabulary int, doc_ids array<{}>, sizes array<bigint>, n_ids bigint, rules binary, symbols binary"


def compress_ids(ids: np.ndarray, vocabulary: int, rounds: int = 3, least: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """(rules, symbols): rule ``i`` is the pair that symbol ``vocabulary + i`` stands for.

    Each round counts all pairs, gives the most frequent ones new symbols, and replaces
    them from left to right without overlap.
    """
    x, rules = ids.astype(np.uint16), np.zeros((0, 2), np.uint16)
    for left in range(rounds, 0, -1):
        free = (65_536 - vocabulary - len(rules)) // left
        if len(x) < 2 or free < 1:
            break
        pairs = (x[:-1].astype(np.uint32) << np.uint32(16)) | x[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(counts >= least)
        often = often[np.argsort(-counts[often], kind="stable")[:free]]
        # one slot a pair, so that every position is looked up once; a pair whose slot is taken waits for the next round
        chosen = ordered[starts[often]]
        slot = lambda p: (p * np.uint32(2_654_435_761)) >> np.uint32(12)
        _, first = np.unique(slot(chosen), return_index=True)
        chosen = chosen[np.sort(first)]
        if not len(chosen):
            break
        table, symbol = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, np.uint16)
        table[slot(chosen)] = chosen
        symbol[slot(chosen)] = vocabulary + len(rules) + np.arange(len(chosen))
        at = slot(pairs)
        hit = np.flatnonzero(table[at] == pairs)
        # of hits that touch, every second one would overlap the one before
        run = np.concatenate(([True], np.diff(hit) != 1))
        offset = np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
        hit = hit[offset % 2 == 0]
        x[hit] = symbol[at[hit]]
        keep = np.ones(len(x), bool)
        keep[hit + 1] = False
        x = x[keep]
        rules = np.concatenate((rules, np.stack((chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)), axis=1).astype(np.uint16)))
    return rules, x


class Grammar:
    """The expansion of every symbol of a shard, for reading its ids."""

    def __init__(self, rules: np.ndarray, vocabulary: int):
        size = vocabulary + len(rules)
        self.lengths = np.ones(size, np.int64)
        whole: list[np.ndarray] = []
        for i, (a, b) in enumerate(rules.tolist()):
            part = lambda s: whole[s - vocabulary] if s >= vocabulary else np.array([s], np.uint16)
            whole.append(np.concatenate((part(a), part(b))))
            self.lengths[vocabulary + i] = len(whole[-1])
        self.flat = np.concatenate([np.arange(vocabulary).astype(np.uint16), *whole])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[symbols] - (ends - lengths), lengths)
        return self.flat[shift + np.arange(len(shift))]

    def slice(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard, expanding only the symbols that hold them."""
        ends = np.cumsum(self.lengths[symbols])
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = ends[a - 1] if a else 0
        return self.expand(symbols[a:b])[start - before : stop - before]


class WordEncoder:
    """The ids that a ``tokenizers`` file gives a text, remembering words it has seen.

    Where the file splits at white space after NFC and lower-casing, a text is split at
    its blanks and only new words reach the library. Any other file, and words beyond Latin
    letters, are encoded by the library as they are.
    """

    def __init__(self, spec: str):
        self.library, parsed = Tokenizer.from_str(spec), json.loads(spec)
        self.library.no_truncation()
        self.library.no_padding()
        steps = [s["type"] for s in (parsed["normalizer"] or {}).get("normalizers", [])]
        split = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_word = steps == ["NFC", "Replace", "Lowercase"] and split[0].get("type") == "Split" and split[0]["behavior"] == "Removed" and split[0]["invert"]
        self.vocabulary = self.library.get_vocab_size()
        if self.by_word:
            self.pattern = regex.compile(split[0]["pattern"]["Regex"])
            self.letters = {b: c for c, b in byte_letters().items()}
            self.special = [t["content"] for t in parsed["added_tokens"]]
        self.pieces = WordCache(self._piece)
        self.words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u2").tobytes()

    def _piece(self, piece: str) -> bytes:
        if not piece:
            return b""
        if max(piece) >= "ɐ" or any(s in piece for s in self.special):
            return self._whole(piece)
        out, words = [], self.words
        for word in self.pattern.findall(piece.lower()):
            if (ids := words.get(word)) is None:
                mapped = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
                ids = np.array([t.id for t in self.library.model.tokenize(mapped)], "<u2").tobytes()
                if len(word) <= LONGEST_KEPT:
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 16-bit integers."""
        if not self.by_word:
            return self._whole(text)
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        return self.pieces.join(text.replace("\n", " ").split(" "))


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(shared) -> WordEncoder:
    key = hash(shared.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(shared.value)
    return _ENCODERS[key]


def write_archive(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write its ids, each document closed by ``end_id``.

    Documents are sorted by doc_id over all shards, null ids first and repeated ids by
    text. Null and empty texts hold the end id alone. A shard ends once it has ``SHARD_IDS`` ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType
    id_type = pa.string() if kind.simpleString() == "string" else pa.int64()

    def pack(batches):
        encoder, part, shard = _encoder(shared), TaskContext.get().partitionId(), 0
        ids, parts, close = [], [], np.array([end_id], "<u2").tobytes()

        def row():
            rules, symbols = compress_ids(np.frombuffer(b"".join(parts), "<u2"), encoder.vocabulary)
            sizes = [len(p) // 2 for p in parts]
            values = [part, shard, encoder.vocabulary, ids, sizes, sum(sizes), rules.tobytes(), zlib.compress(symbols.tobytes(), 1)]
            types = [pa.int32()] * 3 + [pa.list_(id_type), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
            names = ["part", "shard", "vocabulary", "doc_ids", "sizes", "n_ids", "rules", "symbols"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                parts.append(encoder.encode(text or "") + close)
                held += len(parts[-1]) // 2
                if held >= SHARD_IDS:
                    yield row()
                    ids, parts, held, shard = [], [], 0, shard + 1
        if ids:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, SHARD_SCHEMA.format("string" if id_type == pa.string() else "bigint")).write.option("compression", "uncompressed").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids`` (binary, 32-bit little-endian) of each document in the archive."""
    shards = spark.read.parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    places = shards.select("part", "shard", "n_ids").withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")))
    rows = shards.join(places.select("part", "shard", "before"), ["part", "shard"]).select("vocabulary", "doc_ids", "sizes", "rules", "symbols", "before")
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                vocabulary, ids, sizes, rules, symbols, start = (batch.column(c)[row].as_py() for c in range(6))
                grammar = Grammar(np.frombuffer(rules, np.uint16).reshape(-1, 2), vocabulary)
                flat = grammar.expand(np.frombuffer(zlib.decompress(symbols), np.uint16)).astype("<u4")
                ends = np.cumsum(sizes)
                for at in range(0, len(ids), 1000):
                    to = slice(at, at + 1000)
                    texts = [flat[e - n : e].tobytes() for e, n in zip(ends[to].tolist(), sizes[to])]
                    columns = [pa.array(ids[to], batch.column(1).type.value_type), pa.array(start + ends[to] - np.array(sizes[to])), pa.array(sizes[to], pa.int64()), pa.array(texts, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    return rows.mapInArrow(unpack, f"doc_id {kind}, start bigint, n_tokens bigint, token_ids binary")


def archived_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ids of all ``documents``, read them back, and give place, length and checksum of each document."""
    tokenizer_path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    path = f"{new_work_dir(spark, 'token-archive')}/shards"
    write_archive(read(spark, data_dir, "documents"), path, tokenizer_path)
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
