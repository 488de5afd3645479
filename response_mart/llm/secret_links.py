"""Secrets in text, found by form and by the company they keep.

Some secrets show by their form alone: a value assigned to a word such as ``token``, an
access key id, a long hexadecimal string. Others are too plain for that: a short
password, a user name, an unnamed random string, a server's address. Such weak parts are
reported only where they complete each other: an identifier and a secret close together
in one paragraph, and the endpoint beside such a pair.

Parts are joined by interval. Text is cut into stretches as long as the reach, so a part
meets only those of its own and the neighbouring stretches, one pair of places per kind.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.llm.common import map_rows, stored, table

#: Forms that are reported wherever they stand, with the group whose length counts and its least length.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]{12,}"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Forms that need company.
WEAK = {
    "identifier": re.compile(
        r"""(?<![A-Za-z])(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=@-]{3,}""",
        re.ASCII | re.IGNORECASE),
    "secret": re.compile(
        r"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api_?key|private_?key|secret_?(?:access_?)?key)["']?\x20*[:=]\x20*["']?[^\s"'<>,;]{4,}"""
        r"""|(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}""", re.ASCII),
    "endpoint": re.compile(
        r"""(?<![A-Za-z])[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]{4,}|(?<![A-Za-z])(?:host(?:_?name)?|server|endpoint|region)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.:/-]{3,}""",
        re.ASCII | re.IGNORECASE),
}
KINDS = [*STRONG, *WEAK]
#: What each strong form is part of a credential as.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"} | {kind: kind for kind in WEAK}
PARAGRAPH = re.compile(r"\n[^\S\n]*\n")
#: Characters between the starts of two parts that still belong together.
REACH = 300

SPAN = "struct<start: bigint, kind: int, stop: bigint>"
PART = "struct<start: bigint, kind: int, stop: bigint, scope: int>"


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, stop) that count by their form, in order; a kind is its place in ``KINDS``."""
    return sorted((found.start(), KINDS.index(kind), found.end())
                  for kind, (form, group, least) in STRONG.items()
                  for found in form.finditer(text) if len(found[group]) >= least)


def credential_parts(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """All parts (start, kind, stop, paragraph) of a text that could have a credential, else none.

    Weak parts that overlap a strong one are left out: that place is reported already.
    """
    weak = []
    for kind in ("secret", "identifier", "endpoint"):
        roles = {ROLES[KINDS[part[1]]] for part in strong + weak}
        if kind == "endpoint" and not {"secret", "identifier"} <= roles or kind == "identifier" and "secret" not in roles:
            return []
        taken = sorted(strong + weak)
        starts, stops = [part[0] for part in taken], [part[2] for part in taken]
        reach = [max(stops[:1], default=0)]
        for stop in stops[1:]:
            reach.append(max(reach[-1], stop))
        for found in WEAK[kind].finditer(text):
            before = bisect_right(starts, found.end() - 1)
            if not before or reach[before - 1] <= found.start():
                weak.append((found.start(), KINDS.index(kind), found.end()))
    breaks = [found.start() for found in PARAGRAPH.finditer(text)]
    return [(*part, bisect_right(breaks, part[0])) for part in sorted(strong + weak)] if weak else []


def link_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """Weak parts in company: row and span.

    ``parts`` has row and part. A weak secret needs an identifier within ``reach`` and in
    its paragraph, a weak identifier a secret, an endpoint both.
    """
    roles = F.array(*[F.lit(ROLES[kind]) for kind in KINDS])
    spans = parts.select("row", "part.*").withColumn("role", roles[F.col("kind")]).withColumn("stretch", F.floor(F.col("start") / reach))
    weak = spans.where(F.col("kind") >= len(STRONG)).withColumn("near", F.explode(F.expr("sequence(stretch - 1, stretch + 1)")))
    # Of a neighbouring stretch's parts, the nearest is its last or its first.
    others = spans.where("role != 'endpoint'").groupBy("row", "scope", F.col("stretch").alias("near"), F.col("role").alias("other_role")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    met = weak.join(others, ["row", "scope", "near"]).where(
        (F.col("start") - F.col("last") <= reach) & (F.col("first") - F.col("start") <= reach) & (F.col("role") != F.col("other_role")))
    linked = met.groupBy("row", "start", "kind", "stop", "role").agg(F.count_distinct("other_role").alias("roles"))
    return linked.where("role != 'endpoint' or roles = 2").select("row", F.struct("start", "kind", "stop").alias("span"))


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Every document's secrets: doc_id, strong and linked, each a list of spans (start, kind, stop).

    Positions count characters, stops are exclusive. NULL and empty texts have none. Repeated rows are scanned each.
    """

    def start():
        def row(doc_id, text):
            strong = strong_spans(text or "")
            return doc_id, strong, credential_parts(text or "", strong)
        return row

    scanned = stored(map_rows(docs.select("doc_id", "text"), f"doc_id bigint, strong array<{SPAN}>, parts array<{PART}>", start)
                     .withColumn("row", F.monotonically_increasing_id()), "secrets")
    linked = link_parts(scanned.where("size(parts) > 0").select("row", F.explode("parts").alias("part")), reach)
    linked = stored(linked.groupBy("row").agg(F.collect_list("span").alias("linked")), "linked")
    return scanned.drop("parts").join(linked, "row", "left").select(
        "doc_id", "strong", F.coalesce("linked", F.expr(f"CAST(array() AS array<{SPAN}>)")).alias("linked"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:stop, by start and then kind, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda span: F.concat_ws(":", kinds[span["kind"]], span["start"], span["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of the secrets in every document, with the weak parts that complete each other."""
    found = find_secrets(table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda span: span["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, STRONG), F.sha2(span_text(F.col("strong")), 256).alias("base_sha256"),
                        span_text(F.concat("strong", "linked")).alias("spans"))
