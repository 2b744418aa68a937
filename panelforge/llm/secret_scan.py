"""Secrets in documents, told apart from examples that everyone copies."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.columns import renamed, saved, whole_texts
from panelforge.sources.tables import read_table

# Kinds that count by their form alone: pattern, group that holds the secret,
# and its least length. Letters of the first pattern's names match in either case.
FORMS = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# A random-looking string, which counts only if its owner alone has it.
OPEN_FORM = r"[A-Za-z0-9+/_-]{20,}"
LEAST_BITS = 3.5
SPAN = "struct<kind:string,start:int,end:int,hash:string,form:boolean>"


def _digest(value: str) -> str:
    return hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()[:32]


def _random_looking(value: str) -> bool:
    """Letters of both cases and digits, in an order that a text would not have."""
    if not (re.search("[0-9]", value) and re.search("[A-Z]", value)
            and re.search("[a-z]", value)):
        return False
    counts = Counter(value).values()
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts)
    return bits >= LEAST_BITS


def find_candidates(text: str) -> list[tuple]:
    """``(kind, start, end, hash of the secret, counts by form alone)`` of every
    candidate, in order of start and kind; places are code points."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        if kind == "hex":  # runs that are too short need not be looked at one by one
            pattern = rf"[0-9a-f]{{{least},}}"
        for m in re.finditer(pattern, text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, kind, m.end(), _digest(m[group]), True))
    taken = bytearray(len(text))
    for start, _, _, end, _, _ in found:
        taken[start:end] = b"1" * (end - start)
    for m in re.finditer(OPEN_FORM, text):
        if not any(taken[m.start():m.end()]) and _random_looking(m[0]):
            found.append((m.start(), len(FORMS), "random", m.end(), _digest(m[0]), False))
    return [(kind, start, end, digest, form)
            for start, _, kind, end, digest, form in sorted(found)]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source",
                 copied_from: int = 3) -> DataFrame:
    """Secrets of every document, with how widely each one is copied.

    Candidates are hashed, and each hash is counted over the whole corpus by
    distinct repositories and distinct owners. A secret that ``copied_from`` or
    more owners have is a copied example; any other one looks live. Random
    strings without a telling name or prefix are reported only if they look
    live. The clear text of a secret never leaves the task that found it.

    Returns one row per row of ``docs``: ``id`` and ``found``, an array of
    ``kind, start, end, hash, form, repositories, owners, live`` in order of
    start. ``form`` is true for kinds known by their form. Texts that are null,
    empty or clean have an empty array. Repeated rows stay repeated and count
    once. A null owner or repository is an owner or repository of its own.
    Other columns of ``docs`` are ignored.
    """
    def scan(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "hash", "form"), c))
                      for c in find_candidates(text)] for text in whole_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["repository"], batch["owner"], pa.array(found, arrow_span)],
                ["id", "repository", "owner", "found"])

    arrow_span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                     ("end", pa.int32()), ("hash", pa.string()),
                                     ("form", pa.bool_())]))
    rows = renamed(docs, id=id_col, repository=repository_col, owner=owner_col, text=text_col)
    kind = rows.schema["id"].dataType.simpleString()
    rows = rows.withColumns({"repository": F.col("repository").cast("string"),
                             "owner": F.col("owner").cast("string")})
    scanned = saved(rows.mapInArrow(
        scan, f"id {kind}, repository string, owner string, found array<{SPAN}>")
        .withColumn("row", F.monotonically_increasing_id()))

    each = scanned.select("row", "repository", "owner", F.explode("found").alias("one"))
    owned = (each.groupBy("one.hash", "owner", "repository").agg(F.lit(1).alias("n"))
             .groupBy("hash", "owner").agg(F.count("n").alias("repositories"))
             .groupBy("hash").agg(F.sum("repositories").alias("repositories"),
                                  F.count("repositories").alias("owners")))
    judged = (each.withColumn("hash", F.col("one.hash")).join(owned, "hash")
              .withColumn("live", F.col("owners") < copied_from)
              .filter("one.form or live")
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "one.start", "one.kind", "one.end", "hash", "one.form", "repositories",
                  "owners", "live"))).alias("judged")))
    return (scanned.select("row", "id").join(judged, "row", "left")
            .select("id", F.coalesce("judged", F.array()).alias("found")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, to redact them before training.

    Counts and ``base_sha256`` cover the kinds known by their form; ``spans``
    has all secrets. ``n_live`` and ``n_copied`` separate secrets that only one
    or two owners have from widely copied examples.
    """
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    order = F.expr("transform(array_sort(transform(found, x -> struct(x.start as start, "
                   "array_position(array('assign', 'access', 'hex', 'random'), x.kind) as place, "
                   "x.kind as kind, x.end as end, x.form as form))), "
                   "x -> struct(x.form as form, concat_ws(':', x.kind, x.start, x.end) as span))")
    count = "size(filter(found, x -> {})) + 0L"
    return found.withColumn("ordered", order).select(
        F.col("id").alias("doc_id"),
        *(F.expr(count.format(f"x.kind = '{kind}'")).alias(f"n_{kind}") for kind in FORMS),
        F.expr("sha2(concat_ws(',', transform(filter(ordered, x -> x.form), x -> x.span)), 256)")
        .alias("base_sha256"),
        F.expr("concat_ws(',', transform(ordered, x -> x.span))").alias("spans"),
        F.expr(count.format("x.live")).alias("n_live"),
        F.expr(count.format("not x.live")).alias("n_copied"))
