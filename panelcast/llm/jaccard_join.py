"""Exact Jaccard join of documents as sets of word n-grams, and the groups it links.

Two sets are linked when their Jaccard similarity reaches a threshold. The join
finds all such groups without comparing unlike sets:

* Copies: equal sets count as one set from the start.
* Positions: each set is cut into a number of parts that depends on its size, by the
  hash of its elements. Linked sets differ in so few elements that at least one part
  must be equal in both. An index list holds the sets of one size class with one
  content at one position, so all other sets are skipped as a block.
* Derived answers: inside a group of candidates, the overlaps of a set with all
  others are taken from those of the set before it, corrected for the elements in
  which the two differ, when that is less work than counting anew.

Parts rather than single elements keep the lists short without counting every
n-gram of the corpus first. There are more positions than may differ, by a spare
number, so linked sets are equal in more parts than that. Two sets that share fewer of their
lists, as when they only have a passage in common, are not compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import connected_components
from .tables import read, stored

MOST_ASKED = 4096
LONG_LIST = 32  # sets in an index list beyond which its pairs are not counted
SIZE_CLASS = 1.5  # ratio of the largest to the smallest size in a class
BLOCK_ELEMENTS = 400_000  # elements of the sets that one task compares with as many others
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word sequences of a text.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A
    text with fewer words gives its whole sequence; one without words gives nothing.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(each) - words + 1)
    total = np.full(n, min(len(each), words), np.uint64)
    for k in range(min(words, len(each))):
        total = _mixed(total * MIX + each[k : k + n])
    return np.unique(total)


def set_key(elements: np.ndarray) -> int:
    """A signed 64-bit name of a set's content."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes()))))


def _differing(size: float, percent: int) -> int:
    """Elements in which a set of at most ``size`` can differ from a larger one that it is linked with."""
    return int(size * (100 - percent) / percent + 1e-9)


def part_names(elements: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the index lists that hold this set: those of its own size class, and of smaller classes while a linked set can lie there.

    With each name comes the size class and how many of its lists in that class the set
    shares with any set that it is linked with, as one number.
    """
    size, names, asks = len(elements), [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    own = int(np.log(size) / np.log(SIZE_CLASS) + 1e-9)
    for level in range(own, -1, -1):
        largest = int(np.ceil(SIZE_CLASS ** (level + 1)))
        if level < own and largest * 100 < size * percent:
            break
        apart = _differing(largest, percent)
        if not apart:
            break  # only copies are linked here, and those are one set already
        spare = 4 + apart // 4
        parts = apart + 1 + spare
        place = (_mixed(elements + MIX) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        counts = np.bincount(place, minlength=parts)
        at = full = np.flatnonzero(counts)
        content = np.add.reduceat(_mixed(elements[order]), (np.cumsum(counts) - counts)[full])
        agree = spare + 1 - (parts - len(full))
        if agree < 1:
            empty = np.flatnonzero(counts == 0)
            at, content, agree = np.concatenate((full, empty)), np.concatenate((content, np.zeros(len(empty), np.uint64))), 1
        names.append(_mixed(_mixed(content + np.uint64(level)) + at.astype(np.uint64)))
        asks.append(np.full(len(at), level * MOST_ASKED + min(agree, MOST_ASKED - 1), np.int32))
    return np.concatenate(names).view(np.int64), np.concatenate(asks)


def _index_lists(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(part, key, ask) of every set in ``docs`` (id, text).

    A task names the lists of each set once, however many copies it reads, so a text that
    fills much of the corpus adds no more rows to a list than there are tasks.
    """

    columns = ["part", "key", "ask"]

    def name(batches):
        seen = set()
        for batch in batches:
            held = []
            for text in batch.column(0).to_pylist():
                if len(elements := shingles(text, words)) and (key := set_key(elements)) not in seen:
                    seen.add(key)
                    parts, asks = part_names(elements, percent)
                    held.append((parts, np.full(len(parts), key, np.int64), asks))
                if len(held) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], columns)
                    held = []
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], columns)

    return docs.select("text").mapInArrow(name, "part bigint, key bigint, ask int")


def _candidate_links(lists: DataFrame) -> DataFrame:
    """(a, b): links that join all sets which may be linked, as they share enough of their lists.

    Pairs are counted in lists of at most ``LONG_LIST`` sets, so their number grows with the
    lists. How many long lists two sets share is not counted, but at most as many as either is in.
    Only sets that could share enough lists in long ones alone are linked with all others of
    their kind there. So a passage that many texts quote doesn't join them into one group.
    """
    in_list = Window.partitionBy("part")
    lead = F.first_value("key").over(in_list.orderBy("key"))
    shared = lists.withColumn("least", F.min("key").over(in_list)).withColumn("most", F.max("key").over(in_list)).filter("least != most")
    shared = shared.select("part", "key", "ask").distinct().withColumn("long", F.count("*").over(in_list) > LONG_LIST)
    shared = stored(shared, "shared-lists")
    asked = F.col("ask") % MOST_ASKED
    enough = shared.groupBy("key", "ask").agg(F.count("*").alias("n"), F.count_if("long").alias("n_long")).filter(F.col("n") >= asked)
    shared = shared.join(enough.select("key", "ask", "n_long"), ["key", "ask"])
    crowded = shared.filter(F.col("long") & (F.col("n_long") >= asked)).select(F.col("key").alias("a"), lead.alias("b")).filter("a != b")
    short = shared.filter("not long").groupBy("part").agg(F.collect_list(F.struct("key", "ask", "n_long")).alias("sets"))
    pairs = short.select("sets", F.posexplode("sets").alias("at", "one")).select("one", F.explode(F.slice("sets", F.lit(1), F.col("at"))).alias("other"))
    pairs = pairs.select(
        F.greatest("one.key", "other.key").alias("a"),
        F.least("one.key", "other.key").alias("b"),
        F.greatest("one.ask", "other.ask").alias("ask"),
        F.least("one.n_long", "other.n_long").alias("n_long"),
    )
    close = pairs.groupBy("a", "b", "ask", "n_long").count().filter(F.col("count") + F.col("n_long") >= asked)
    return close.select("a", "b").unionAll(crowded).distinct()


def _sizes(docs: DataFrame, words: int) -> DataFrame:
    """(id, key, n_shingles) of every row of ``docs``."""

    def size(batches):
        for batch in batches:
            sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
            keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, pa.array([len(s) for s in sets], pa.int64())], ["id", "key", "n_shingles"])

    return docs.select("id", "text").mapInArrow(size, f"id {docs.schema['id'].dataType.simpleString()}, key bigint, n_shingles bigint")


class OverlapIndex:
    """Lists of the sets that hold each element, for counting overlaps with all of them at once."""

    def __init__(self, sets: list[np.ndarray]):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self.elements, self.starts = np.unique(flat[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(flat))
        self.owner, self.n = owner[order], len(sets)

    def count(self, elements: np.ndarray) -> np.ndarray:
        """How many of ``elements`` each set holds."""
        at = np.searchsorted(self.elements, elements)
        elements, at = elements[at < len(self.elements)], at[at < len(self.elements)]
        at = at[self.elements[at] == elements]
        if not len(at):
            return np.zeros(self.n, np.int64)
        lengths = self.ends[at] - self.starts[at]
        shift = np.repeat(self.starts[at] - (np.cumsum(lengths) - lengths), lengths)
        return np.bincount(self.owner[np.arange(len(shift)) + shift], minlength=self.n)


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int, same: bool):
    """For each set of ``left``, the positions in ``right`` that it is linked with (those before it only, if both are the ``same``)."""
    index = OverlapIndex(right)
    sizes = np.array([len(s) for s in right])
    before, answer = None, None
    for i, own in enumerate(left):
        if before is not None:
            added, gone = np.setdiff1d(own, before, True), np.setdiff1d(before, own, True)
        if before is not None and len(added) + len(gone) < len(own):
            answer = answer + index.count(added) - index.count(gone)
        else:
            answer = index.count(own)
        before = own
        linked = np.flatnonzero(100 * answer >= percent * (len(own) + sizes - answer))
        yield i, linked[linked < i] if same else linked


def _forest(n: int, pairs) -> list[tuple[int, int]]:
    """Links that join as much as all ``pairs`` (i, array of j) do."""
    label, out = np.arange(n), []
    for i, linked in pairs:
        for other in np.unique(label[linked]):
            if other != label[i]:
                out.append((i, int(linked[np.flatnonzero(label[linked] == other)[0]])))
                label[label == other] = label[i]
    return out


def link_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two texts are linked when 100 * shared n-grams >= ``percent`` * n-grams in either.
    Null texts and texts without words have no n-grams and are linked with nothing: each
    is its own component. Rows with a null id take part in links; ids may repeat. Other
    columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sizes = stored(_sizes(rows, words), "set-sizes")
    groups = stored(connected_components(_candidate_links(_index_lists(rows, words, percent))), "candidate-groups")
    links = _linked_sets(rows, sizes, groups, words, percent)
    joined = connected_components(links).withColumnRenamed("node", "key")
    named = sizes.join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = named.filter("key is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    done = named.join(lowest, "component", "left")
    return done.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _linked_sets(rows: DataFrame, sizes: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): enough of the links between sets of each candidate group to join all that are linked.

    A group is dealt into blocks of bounded content, and each pair of blocks is one
    piece of work, so no task holds a large group.
    """
    members = sizes.groupBy("key").agg(F.min("id").alias("member"), F.max("n_shingles").alias("n")).join(groups.withColumnRenamed("node", "key"), "key")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    members = members.hint("shuffle_hash")  # grows with the corpus, so it is never broadcast
    texts = rows.join(members, F.col("id").eqNullSafe(F.col("member"))).select("component", "blocks", "block", "text", "key")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = texts.select("component", "block", "text", "key", other)
    paired = paired.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "text", "key")

    def compare(key, table):
        _, low, high = (x.as_py() for x in key)
        sides: dict[int, dict[int, np.ndarray]] = {low: {}, high: {}}
        for block, text, name in zip(*(table.column(c).to_pylist() for c in ("block", "text", "key"))):
            elements = shingles(text, words)
            if set_key(elements) == name:
                sides[block][name] = elements
        a, b = sides[low], sides[high]
        names = [*a] if low == high else [*a, *b]
        found = []
        if a and b:
            pairs = linked_pairs([*a.values()], [*b.values()], percent, low == high)
            shift = 0 if low == high else len(a)
            found = _forest(len(names), ((i, j + shift) for i, j in pairs))
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.int64()), "b": pa.array([names[j] for _, j in found], pa.int64())})

    return paired.groupBy("component", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 per cent or more."""
    return link_groups(read(spark, data_dir, "documents"))
