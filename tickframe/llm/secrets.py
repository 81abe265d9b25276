"""Credential scan with corpus-wide ownership frequency.

Base patterns always report. Beyond them, opaque tokens are candidates that
only count as credentials when few owners hold them: a key pasted from public
documentation turns up under many owners, a live one under its own.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, run_dir
from .batches import map_rows

#: Kinds in the order in which they are listed for spans that start together.
KINDS = ("assign", "access", "hex", "owned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


def entropy(text: str) -> float:
    """Bits per character of the text's own character frequencies."""
    return -sum(n / len(text) * log2(n / len(text)) for n in Counter(text).values())


def looks_opaque(text: str) -> bool:
    """Whether a token mixes cases and digits and has no readable structure."""
    return (any(c.isdigit() for c in text) and any(c.isupper() for c in text)
            and any(c.islower() for c in text) and entropy(text) >= 3.5)


def find_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, secret value) of all candidates, by start and kind.

    Matches are leftmost and do not overlap within a kind. An assignment
    whose value is too short is dropped after it has matched.
    """
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access", m[0]) for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex", m[0]) for m in HEX.finditer(text)]
    taken = sorted(s[:2] for s in found)
    at = upto = 0  # spans that begin before the token, and the furthest end among them
    for m in OPAQUE.finditer(text):
        a, b = m.span()
        while at < len(taken) and taken[at][0] < b:
            upto = max(upto, taken[at][1])
            at += 1
        if upto <= a and looks_opaque(m[0]):
            found.append((a, b, "owned", m[0]))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, owner: Column, repository: Column, id_col: str = "doc_id", text_col: str = "text",
                 example_owners: int = 3) -> DataFrame:
    """Secrets in every whole text, each with how widely its value is held.

    Columns: the document id and `spans`, an array of (start, end, kind,
    owners, repositories, live) in code points, by start. A value held by
    `example_owners` or more distinct owners is a copied example (`live`
    false). Base kinds are reported either way, `owned` candidates only while
    live. Null text is empty, a null owner or repository counts as one of its
    own, every row gives one row, and a repeated row repeats its result.

    The texts are read once; only candidate hashes are shuffled, combined by
    (value, owner, repository) first, so a value found everywhere is no hot key.
    """
    spark = docs.sparkSession

    def work(rows):
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 33
        for n, (doc, who, where, text) in enumerate(rows):
            yield base + n, doc, who, where, [
                {"start": a, "end": b, "kind": kind, "value": value.encode()} for a, b, kind, value in find_spans(text)]

    scanned = map_rows(
        docs,
        [F.col(id_col).cast("long"), owner.cast("string"), repository.cast("string"), F.coalesce(F.col(text_col), F.lit(""))],
        work, "row long, id long, owner string, repository string, "
              "found array<struct<start:int,end:int,kind:string,value:binary>>")
    scanned = scanned.withColumn("found", F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), F.sha2(s["value"], 256).alias("value"))))
    scanned = materialize(scanned, run_dir(spark, "secret-scan"))

    spans = scanned.select("row", "owner", "repository", F.explode("found").alias("s")).select(
        "row", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"), "s.*")
    held = spans.select("value", "owner", "repository").distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    rated = spans.select("row", "start", "end", "kind", "value").join(spread, "value").withColumn(
        "live", F.col("owners") < example_owners)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    by_row = rated.where("live or kind <> 'owned'").groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", order.alias("order"), "end", "kind", "owners", "repositories", "live"))).alias("spans"))
    shape = "array<struct<start:int,end:int,kind:string,owners:bigint,repositories:bigint,live:boolean>>"
    spans_out = F.transform("spans", lambda s: F.struct(
        *(s[c].alias(c) for c in ("start", "end", "kind", "owners", "repositories", "live"))))
    return scanned.select("row", F.col("id").alias(id_col)).join(by_row, "row", "left").select(
        id_col, F.coalesce(spans_out, F.array().cast(shape)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and spans of the secrets in each document; sources are owners, documents their repositories."""
    found = scan_secrets(docs, F.col("source"), F.col("doc_id"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(text(F.filter("spans", lambda s: s["kind"] != "owned")), 256).alias("base_sha256"), text("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
