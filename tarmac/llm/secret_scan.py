"""Find secrets in texts, linking the parts of credentials that are weak alone.

Assignments to password-like names, access identifiers and long hexadecimal strings
are reported as they are. A bare key of forty characters counts only near an access
identifier, and an endpoint only near both an identifier and a secret that itself has an
identifier nearby. Near means within ``SCOPE`` characters. The parts are joined by the blocks of the text that
their scopes touch, so a text with many parts is spread over many keys.

Null counts as an empty text. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root
from tarmac.sources.tables import table_path

SCOPE = 300

#: Kinds in reporting order; the first three are reported without a partner.
KINDS = ("assign", "access", "hex", "key", "endpoint")
STRONG = 3

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_KEY = re.compile(r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")
_ENDPOINT = re.compile(r"https?://[^\s\"'<>]+")

_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def find_parts(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of every strong and weak part of a text."""
    found = []
    if ":" in text or "=" in text:
        found += [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in _ACCESS.finditer(text)]
        found += [(3, *m.span()) for m in _KEY.finditer(text) if not _HEX.fullmatch(m[0])]
        found += [(4, *m.span()) for m in _ENDPOINT.finditer(text)]
    found += [(2, *m.span()) for m in _HEX.finditer(text)]
    return found


def parts_of(text: Column) -> Column:
    """The parts of each text; weak ones only where the text has an access identifier."""

    @F.arrow_udf("array<struct<kind:int,start:int,end:int>>")
    def parts(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end")
        rows = [[dict(zip(names, part)) for part in find_parts(value.as_py() or "")] for value in texts]
        return pa.array(rows, type=pa.list_(_SPAN))

    return parts(text)


def _blocks(start: Column, end: Column, width: int) -> Column:
    """One row for each block of ``width`` characters that a span touches."""
    return F.explode(F.sequence(F.floor(start / width), F.floor(end / width))).alias("block")


def _met(seekers: DataFrame, partners: DataFrame, scope: int) -> DataFrame:
    """Each seeker, as (row, part), with the kinds of the partners in its scope.

    Partners lie in every block they touch, seekers look into those that their scope touches.
    """
    span = F.struct("kind", "start", "end")
    wide = seekers.select("row", span.alias("part"), _blocks(F.greatest(F.col("start") - scope, F.lit(0)), F.col("end") + scope, scope))
    near = partners.select("row", span.alias("near"), _blocks(F.col("start"), F.col("end"), scope))
    close = (F.col("near.start") <= F.col("part.end") + scope) & (F.col("near.end") >= F.col("part.start") - scope)
    return wide.join(near, ["row", "block"]).where(close).groupBy("row", "part").agg(F.collect_set("near.kind").alias("kinds"))


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts that have their complements in scope: (row, kind, start, end).

    ``parts`` has one row per part. Secrets are linked to identifiers first, then endpoints
    to identifiers and the secrets so linked.
    """
    identifiers = parts.where("kind = 1")
    secrets = _met(parts.where("kind IN (0, 2, 3)"), identifiers, scope).select("row", "part.*")
    endpoints = _met(parts.where("kind = 4"), identifiers.unionAll(secrets.select(identifiers.columns)), scope)
    complete = F.array_contains("kinds", 1) & (F.size("kinds") > 1)
    return secrets.where("kind = 3").unionAll(endpoints.where(complete).select("row", "part.*"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end by start, then kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan(documents: DataFrame) -> DataFrame:
    """Counts, digest and places of the secrets of each document."""
    checkpoint_root(documents.sparkSession)
    found = documents.select("doc_id", parts_of(F.col("text")).alias("parts"))
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    weak = linked_parts(found.where(F.exists("parts", lambda p: p["kind"] >= STRONG)).select("row", F.inline("parts")))
    linked = weak.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    strong = F.filter("parts", lambda p: p["kind"] < STRONG)
    count = lambda kind: F.size(F.filter("parts", lambda p: p["kind"] == kind)).cast("long")
    return found.join(linked, "row", "left").select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(strong).cast("binary"), 256).alias("base_sha256"),
        _listed(F.when(F.col("linked").isNull(), strong).otherwise(F.concat(strong, "linked"))).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets."""
    return scan(spark.read.parquet(table_path(data_dir, "documents")))
