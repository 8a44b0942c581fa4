"""Secret scans that look at each content once per rule version.

Texts are addressed by content: a blob is the SHA-256 of a text, however many
paths or historical versions hold it. A ledger keeps one row for each blob, rule
and rule version already scanned, with the spans found. A scan reads only blobs
that the ledger lacks under the current rule versions, appends those, and joins
the findings back to every path that holds the blob. Raising the version of one
rule scans again for that rule alone.

Everything is DataFrame expressions; matching runs in the JVM.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from .tables import read


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds candidates, leftmost first and without overlap; those whose group ``group`` is shorter than ``least`` are dropped.

    ``screen`` is what a text must hold for the rule to have a finding at all, which spares
    most texts the search for positions. It must fit ``pattern`` and ``least``; without
    it, the pattern itself is the screen.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    screen: str | None = None


RULES = (
    SecretRule("assign", 1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    SecretRule("access", 1, r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    SecretRule("hex", 1, r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)

LEDGER_SCHEMA = "blob string, kind string, version int, spans array<struct<start:bigint,end:bigint>>"


def _candidates(rule: SecretRule):
    """Lengths in code points of each match, of the text since the match before it, and of the group that must be long enough.

    ``\\G`` ties each search to the end of the last match; without it the rest of a
    text would be searched anew from each of its characters.
    """
    whole = rf"(?s)\G(.*?)({rule.pattern})"
    lengths = lambda group: F.transform(F.regexp_extract_all("text", F.lit(whole), F.lit(group)), lambda x: F.length(x).cast("long"))
    found = F.arrays_zip(lengths(1).alias("gap"), lengths(2).alias("size"), lengths(2 + rule.group).alias("measured"))
    wanted = F.array_contains("kinds", rule.kind) & F.col("text").rlike(rule.screen or rule.pattern)
    return F.struct(F.lit(rule.kind).alias("kind"), F.when(wanted, found).alias("found"))


def scan_unseen(texts: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Ledger rows for each (blob, rule version) of ``texts`` (id, text, blob) that ``ledger`` lacks.

    One row of each unseen blob is read, whichever has the smallest id.
    """
    spark = texts.sparkSession
    current = spark.createDataFrame([(r.kind, r.version) for r in rules], "kind string, version int")
    blobs = texts.groupBy("blob").agg(F.min("id").alias("id"))
    due = blobs.join(F.broadcast(current)).join(ledger.select("blob", "kind", "version"), ["blob", "kind", "version"], "left_anti")
    due = due.groupBy("blob", "id").agg(F.collect_set("kind").alias("kinds"))
    carriers = due.select(F.col("blob").alias("due_blob"), F.col("id").alias("due_id"), "kinds").hint("shuffle_hash")
    unseen = texts.join(carriers, F.col("id").eqNullSafe(F.col("due_id")) & (F.col("blob") == F.col("due_blob"))).select("blob", "text", "kinds")
    found = unseen.select("blob", F.explode(F.array(*[_candidates(r) for r in rules])).alias("rule")).select("blob", "rule.*")
    hits = found.filter(F.size("found") > 0).dropDuplicates(["blob", "kind"]).select("blob", "kind", F.posexplode("found").alias("nth", "match"))
    before = Window.partitionBy("blob", "kind").orderBy("nth")
    hits = hits.withColumn("end", F.sum(F.col("match.gap") + F.col("match.size")).over(before))
    least = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.least)])
    hits = hits.filter(F.col("match.measured") >= F.element_at(least, F.col("kind")))
    spans = hits.groupBy("blob", "kind").agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("match.size")).alias("start"), "end"))).alias("spans"))
    scanned = due.select("blob", F.explode("kinds").alias("kind")).join(F.broadcast(current), "kind")
    return scanned.join(spans, ["blob", "kind"], "left").select("blob", "kind", "version", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"))


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; a new one starts empty."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except Exception as error:
        if getattr(error, "getCondition", lambda: "")() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _addressed(text: Column) -> Column:
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def find_secrets(docs: DataFrame, ledger_path: str, id_column: str = "doc_id", text_column: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` lacks, add it there, and return (blob, spans) of each blob in it that has findings.

    ``spans`` is an array of (start, nth rule, kind, end) in that order, in code points with
    the end exclusive. Each run writes its own part of the ledger, so a run that failed
    half-way leaves nothing that a later one would trust.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", _addressed(F.col("text")))
    scan_unseen(texts, open_ledger(docs.sparkSession, ledger_path), rules).write.parquet(f"{ledger_path}/run={uuid.uuid4().hex}")
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    versions = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    known = open_ledger(docs.sparkSession, ledger_path).filter(F.col("version") == F.element_at(versions, F.col("kind"))).filter(F.size("spans") > 0)
    spans = known.select("blob", "kind", F.explode("spans").alias("span")).distinct()
    return spans.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("span.start", F.element_at(order, F.col("kind")).alias("nth"), "kind", "span.end"))).alias("spans"))


def scan_versions(docs: DataFrame, ledger_path: str, id_column: str = "doc_id", text_column: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The findings of every row of ``docs``: its id and ``spans``, as from ``find_secrets``.

    A null text counts as empty and has no spans; rows without an id are scanned too, and
    repeated rows each give a row. Other columns are not read.
    """
    found = find_secrets(docs, ledger_path, id_column, text_column, rules)
    none = F.array().cast("array<struct<start:bigint,nth:int,kind:string,end:bigint>>")
    rows = docs.select(F.col(id_column).alias("id"), _addressed(F.col(text_column)).alias("blob")).join(found, "blob", "left")
    return rows.select(F.col("id").alias(id_column), F.coalesce("spans", none).alias("spans"))


def redact_documents(docs: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars``, if there, counted again. All rows and columns stay."""
    found = find_secrets(docs, ledger_path, rules=rules)
    held = docs.select(F.struct("*").alias("row")).withColumn("blob", _addressed(F.col("row.text"))).join(found, "blob", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(redact(F.col("row.text"), F.col("spans")))
    made = {"text": text, "n_chars": F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length(text).cast("long"))} if "n_chars" in docs.columns else {"text": text}
    return held.select(*[made.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def redact(text, spans, mark: str = "[secret]"):
    """``text`` with each of ``spans`` (as from ``scan_versions``) replaced by ``mark``; an overlap is replaced once."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done, span):
        fresh = span["start"] >= done["at"]
        kept = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.concat(done["out"], F.when(fresh, F.concat(kept, F.lit(mark))).otherwise("")).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, digest and list of the secrets in each document of ``documents``, scanned with a new ledger."""
    found = scan_versions(read(spark, data_dir, "documents"), f"{new_work_dir(spark, 'secret-ledger')}/ledger")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("spans", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
