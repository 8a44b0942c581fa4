"""Removing text that the corpus already holds earlier, by prefix-free parsing.

Every string of ``length`` bytes has an anchor: of the 32-byte stretches in it, the one with
the smallest rolling hash. Neighbouring strings with the same anchor form a phrase, so phrases
begin and end where the text says, not where a document does, and copied text gives equal
phrases. The corpus becomes a dictionary of different phrases and a parse, the places where
they occur:

* A phrase that occurs earlier, in whole, holds nothing new. This settles most of a repetitive
  corpus on rows of a few numbers.
* Different phrases share strings only if they share an anchor. Those are cut from the texts, and
  their suffixes are sorted; in each run of suffixes that agree in ``length`` bytes, all but the
  first in corpus order are copies.

Phrases whose anchor has very many different surroundings go on as single strings with hashes
of their own, so that no group of phrases outgrows a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read, stored

ANCHOR = 32
PIECE = 1 << 20  # bytes of one text that are hashed at a time
CROWDED = 4000  # different phrases of one anchor that are sorted together
SORTED_AT_ONCE = 100_000
_TABLE = np.random.default_rng(20).integers(0, 2**63, 256).astype(np.uint64)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring stretches from theirs."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def window_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every stretch of ``length`` bytes and of every one of ``ANCHOR`` bytes."""
    hashes, size = {1: _TABLE[data]}, 1
    while 2 * size <= length:
        h = hashes[size]
        hashes[2 * size] = _mix(h[:-size], h[size:])
        size *= 2
    n, at, whole = len(data) - length + 1, size, hashes[size][: len(data) - length + 1]
    while at < length:
        size = 1 << ((length - at).bit_length() - 1)
        whole = _mix(whole, hashes[size][at : at + n])
        at += size
    return whole, hashes[ANCHOR]


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    size, low, n = 1, values, len(values) - width + 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[:n], low[width - size : width - size + n])


def phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(start, size, anchor, content) of the phrases of a text; ``size`` counts the strings that start in it.

    ``content`` is a hash of all bytes of these strings.
    """
    found = []
    for at in range(0, max(0, len(data) - length + 1), PIECE):
        whole, anchors = window_hashes(data[at : at + PIECE + length - 1], length)
        # the hash in the upper bits and the place in the lower ones: the leftmost of equal hashes wins
        placed = (anchors >> np.uint64(21) << np.uint64(21)) | np.arange(len(anchors), dtype=np.uint64)
        low = smallest_ahead(placed, length - ANCHOR + 1)
        start = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
        end = np.append(start[1:], len(low))
        anchor = anchors[low[start] & np.uint64(PIECE * 2 - 1)]
        content = _mix(whole[start] + (end - start).astype(np.uint64), whole[end - 1])
        found.append((start + at, end - start, anchor.astype(np.int64), content.astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _merged(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches that follow one another without a gap, joined."""
    if not len(start):
        return start, size
    at = np.flatnonzero(np.concatenate(([True], start[1:] != start[:-1] + size[:-1])))
    return start[at], np.add.reduceat(size, at)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _parse(docs: DataFrame, length: int) -> DataFrame:
    """The phrases of every text. Where one repeats inside its text, the later ones have no ``content``."""

    def parse(batches):
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(2).to_pylist()):
                start, size, anchor, content = phrases(_bytes(text), length)
                _, first = np.unique(anchor ^ (content << np.int64(1)), return_index=True)
                new = np.zeros(len(start), bool)
                new[first] = True
                again = _merged(start[~new], size[~new])
                known = np.ones(len(start[new]) + len(again[0]), bool)
                known[len(first) :] = False
                # copies inside a text are dealt out by where they are
                keys = np.concatenate((anchor[new], _mix(_TABLE[again[0] % 256], again[0].astype(np.uint64) + np.uint64(i)).astype(np.int64)))
                rows.append((np.full(len(known), i), *(np.concatenate((x[new], y)) for x, y in zip((start, size), again)), keys, np.concatenate((content[new], again[0])), known))
            if rows:
                row, start, size, anchor, content, known = (np.concatenate(c) for c in zip(*rows))
                place = [batch.column(c).take(pa.array(row)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*place, pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(anchor), pa.array(content, mask=~known)], names)

    names = ["doc_id", "nth", "start", "size", "anchor", "content"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(parse, f"doc_id {kind}, nth int, start bigint, size bigint, anchor bigint, content bigint")


def _judge(found: DataFrame) -> DataFrame:
    """Phrases that are copies (``anchor`` null), and those that share an anchor with others (``rivals`` of them)."""
    same = Window.partitionBy("anchor").orderBy("content", F.asc_nulls_last("doc_id"), "nth", "start")
    place = F.struct("doc_id", "nth", "start")
    equal = F.coalesce(F.lag("content").over(same) == F.col("content"), F.lit(False))
    # rows of one place are equal documents, of which one is enough here
    marked = found.withColumns({"equal": equal, "twice": equal & (F.lag(place).over(same) == place)}).withColumn("copy", F.col("content").isNull() | F.col("equal"))
    marked = marked.withColumn("rivals", F.sum((~F.col("copy")).cast("long")).over(Window.partitionBy("anchor")))
    return marked.filter("(copy or rivals > 1) and not twice").select("doc_id", "nth", "start", "size", F.when(~F.col("copy"), F.col("anchor")).alias("anchor"), "rivals")


def _listed(marks: DataFrame, *columns: str) -> DataFrame:
    """The marks of each document in one row."""
    return marks.groupBy(F.struct("doc_id", "nth").alias("place")).agg(F.collect_list(F.struct(*columns)).alias("marks"))


def _fields(batch: pa.RecordBatch, column: str, row: int) -> list[np.ndarray]:
    values = batch.column(column)[row].values
    return [f.to_numpy(zero_copy_only=False) for f in values.flatten()] if values is not None else []


def _cut_out(texts: DataFrame, rivals: DataFrame, length: int) -> DataFrame:
    """The bytes of phrases that share an anchor; crowded ones string by string."""

    def cut(batches):
        for batch in batches:
            out = []
            for row, text in enumerate(batch.column("row").field("text").to_pylist()):
                data = _bytes(text)
                for start, size, anchor, count in zip(*(f.tolist() for f in _fields(batch, "marks", row))):
                    if count <= CROWDED:
                        out.append((row, start, size, anchor, None, data[start : start + size + length - 1].tobytes()))
                        continue
                    part = data[start : start + size + length - 1]
                    one, two = window_hashes(part, length)[0], window_hashes(part[::-1], length)[0][::-1]
                    out += [(row, start + i, 1, a, b, None) for i, (a, b) in enumerate(zip(one.astype(np.int64).tolist(), two.astype(np.int64).tolist()))]
                if len(out) > 20_000:
                    yield batch_of(batch, out)
                    out = []
            if out:
                yield batch_of(batch, out)

    def batch_of(batch, out):
        row, *columns = zip(*out)
        place = [batch.column("place").field(c).take(pa.array(row)) for c in ("doc_id", "nth")]
        types = [pa.int64()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays([*place, *map(pa.array, columns, types)], names)

    names = ["doc_id", "nth", "start", "size", "anchor", "twin", "bytes"]
    kind = texts.schema["place"].dataType["doc_id"].dataType.simpleString()
    # whole rows, so that this join and the last one read one shuffle of the texts
    joined = texts.join(_listed(rivals, "start", "size", "anchor", "rivals"), "place")
    return joined.mapInArrow(cut, f"doc_id {kind}, nth int, start bigint, size bigint, anchor bigint, twin bigint, bytes binary")


def later_strings(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, which strings of ``length`` bytes in it occur before, in it or in an earlier part."""
    sizes = [len(p) - length + 1 for p in parts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    starts = np.concatenate([np.arange(n) for n in sizes]) + np.repeat(np.cumsum([0, *map(len, parts)])[:-1], sizes)
    # the sorted suffixes, of which the first ``length`` bytes count; equal ones keep their order
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[starts].view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    ranked = suffixes[order]
    later = np.zeros(len(starts), bool)
    later[order[1:]] = ranked[1:] == ranked[:-1]
    return np.split(later, np.cumsum(sizes)[:-1])


def _later_copies(pieces: DataFrame, length: int) -> DataFrame:
    """Where strings of the cut phrases occur earlier in the corpus."""

    def judge(rows: pa.Table):
        later = later_strings(rows.column("bytes").to_pylist(), length)
        starts, row, start, size = rows.column("start").to_pylist(), [], [], []
        for i, hit in enumerate(later):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
            for a, b in edges.reshape(-1, 2).tolist():
                row.append(i)
                start.append(starts[i] + a)
                size.append(b - a)
        place = [rows.column(c).take(pa.array(row, pa.int64())).combine_chunks() for c in ("doc_id", "nth")]
        return pa.RecordBatch.from_arrays([*place, pa.array(start, pa.int64()), pa.array(size, pa.int64())], names)

    def find(batches):
        held, before = None, (None, None)
        for batch in batches:
            single = batch.filter(batch.column("bytes").is_null())
            if single.num_rows:
                one, two = (single.column(c).to_numpy() for c in ("anchor", "twin"))
                again = np.concatenate(([(one[0], two[0]) == before], (one[1:] == one[:-1]) & (two[1:] == two[:-1])))
                before = (one[-1], two[-1])
                hits = single.filter(pa.array(again))
                yield pa.RecordBatch.from_arrays([hits.column(c) for c in names], names)
            whole = pa.Table.from_batches([batch.filter(batch.column("bytes").is_valid())])
            held = pa.concat_tables([held, whole]) if held is not None else whole
            anchors = held.column("anchor").to_numpy()
            # all but the last anchor, whose phrases may go on in the next batch
            done = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            at = 0
            while at < done:
                to = min(done, at + SORTED_AT_ONCE // (length // 4))
                to = int(np.searchsorted(anchors, anchors[to - 1], "right"))
                yield judge(held.slice(at, to - at))
                at = to
            held = held.slice(done)
        if held is not None and held.num_rows:
            yield judge(held)

    names = ["doc_id", "nth", "start", "size"]
    kind = pieces.schema["doc_id"].dataType.simpleString()
    # equal documents with one id give equal pieces, of which one is enough
    single = pieces.repartition("anchor").dropDuplicates(["anchor", "twin", "doc_id", "nth", "start"])
    ordered = single.sortWithinPartitions("anchor", "twin", F.asc_nulls_last("doc_id"), "nth", "start")
    return ordered.mapInArrow(find, f"doc_id {kind}, nth int, start bigint, size bigint")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` without text of ``length`` bytes or more that starts earlier in the corpus.

    Adds ``n_bytes``, ``spans`` (start and end of the removed stretches, in UTF-8 bytes) and ``kept``
    (the other bytes, which may part a character). Documents are ordered by doc_id, null ids
    last and texts of one id by their hash; rows equal in both count as one place, so none is
    removed for the other. Null texts count as empty. ``length`` is 64 at least. Other columns
    stay, except ones that bear the new names.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} or more")
    made = ["n_bytes", "spans", "kept"]
    kept = [c for c in docs.columns if c not in made]
    nth = F.pmod(F.xxhash64("text"), F.lit(65_536)).cast("int")
    placed = docs.select("doc_id", nth.alias("nth"), "text")
    judged = stored(_judge(_parse(placed, length)), "phrases")
    texts = docs.select(F.struct("doc_id", nth.alias("nth")).alias("place"), F.struct(*kept).alias("row"))
    copies = _later_copies(_cut_out(texts, judged.filter("anchor is not null"), length), length)
    marks = judged.filter("anchor is null").select("doc_id", "nth", "start", "size").unionAll(copies)
    joined = texts.join(_listed(marks, "start", "size"), "place", "left").select("row", "marks")

    def strip(batches):
        for batch in batches:
            columns, rows = [[], [], []], batch.column("row")
            for row, text in enumerate(rows.field("text").to_pylist()):
                data = _bytes(text)
                change = np.zeros(len(data) + 1, np.int32)
                if batch.column("marks")[row].is_valid:
                    start, size = _fields(batch, "marks", row)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).reshape(-1, 2).tolist()
                for column, value in zip(columns, (len(data), [{"start": a, "end": b} for a, b in edges], data[~gone].tobytes())):
                    column.append(value)
            types = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
            yield pa.RecordBatch.from_arrays([*[rows.field(c) for c in kept], *map(pa.array, columns, types)], [*kept, *made])

    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = docs.select(*kept).schema
    for name, kind in zip(made, (T.LongType(), span, T.BinaryType())):
        schema = T.StructType([*schema.fields, T.StructField(name, kind)])
    return joined.mapInArrow(strip, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document of ``documents`` repeats 100 bytes or more of earlier text, and a digest of the rest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(docs).select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
