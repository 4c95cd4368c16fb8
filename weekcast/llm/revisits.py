"""Web-archive records whose fetch answered "not modified", resolved to the content they stand for.

A revisit record has headers but no body.  It is joined as of its time with the
latest earlier full response of the same canonical url: a successful one, as errors,
redirects and partial answers aren't the content.  Its validators (ETag, compared
weakly, and Last-Modified), where it has any, must be those of that response; then it takes
over the response's body and headers, updated by its own as far as a 304 answer
may update them.

One url may hold a large part of an archive, so time is cut into slots: windows
run inside a url and slot, and only the last full response of each slot is
carried over to later slots.  The windows carry digests; bodies are joined afterwards.

Defined results: a record without a url or date is never resolved, nor is a
revisit before the first response; of responses at the same instant the one with
the largest record_id counts; header names are compared without regard to case,
and the last of repeated headers counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe one message or its body and are never taken from a 304 answer.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")
SLOT_SECONDS = 3600
_BREAK = "\r\n"


def _headers(block: Column) -> Column:
    """Lower-case names and values of the header lines of ``block`` (its first line is skipped)."""
    lines = F.filter(F.slice(F.split(block, _BREAK), 2, 1 << 30), lambda line: F.instr(line, ":") > 1)
    pairs = F.transform(lines, lambda line: F.struct(
        F.lower(F.trim(F.substring_index(line, ":", 1))).alias("key"),
        F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value")))
    last = F.filter(pairs, lambda pair, i: ~F.exists(
        F.slice(pairs, i + 2, F.size(pairs)), lambda later: later["key"] == pair["key"]))
    return F.map_from_entries(last)


def read_records(raw: DataFrame) -> DataFrame:
    """Parse one archive record per row of ``raw`` (record: string) into its fields.

    Returns record_id, kind, url, captured_at, status, headers (of the HTTP
    message) and body.
    """
    gap = _BREAK * 2
    rest = F.expr("substring(record, length(head) + 5)")
    return (
        raw.select("record", F.substring_index("record", gap, 1).alias("head")).withColumn("message", rest)
        .withColumn("http", F.substring_index("message", gap, 1)).withColumn("fields", _headers(F.col("head")))
        .select(F.col("fields")["warc-record-id"].alias("record_id"), F.col("fields")["warc-type"].alias("kind"),
                F.col("fields")["warc-target-uri"].alias("url"),
                F.try_to_timestamp(F.col("fields")["warc-date"]).alias("captured_at"),
                F.regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
                _headers(F.col("http")).alias("headers"),
                F.expr("substring(message, length(http) + 5)").alias("body"))
    )


def canonical_url(url: str = "url") -> Column:
    """Scheme and host in lower case, no default port, no fragment, and ``/`` for an empty path; null without a host."""
    bare = F.regexp_replace(url, "#.*$", "")
    start = F.lower(F.regexp_extract(bare, "^[^:/?#]+://[^/?#]*", 0))
    port = F.regexp_replace(F.regexp_replace(start, "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    path = F.regexp_replace(bare, "^[^:/?#]+://[^/?#]*", "")
    return F.when(start != "", F.concat(port, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))))


def resolve(records: DataFrame) -> DataFrame:
    """Resolve the revisits among ``records`` (as ``read_records`` returns them).

    Returns every record with canonical_url, outcome (full, resolved, changed: the
    validators differ, or missing: no earlier response), refers_to (the record
    that has the body), status, headers and body.  An unresolved revisit has no body.
    """
    full = F.col("kind") == "response"
    digest = F.when(F.col("kind") != "revisit", F.sha2("body", 256))
    seen = records.select(
        "record_id", "kind", "captured_at", "status", "headers", canonical_url().alias("canonical_url"),
        digest.alias("digest"),
        F.floor(F.unix_timestamp("captured_at") / SLOT_SECONDS).alias("slot"))
    success = F.col("status").between(200, 299) & (F.col("status") != 206)
    answer = F.when(full & success & F.col("captured_at").isNotNull() & F.col("canonical_url").isNotNull(), F.struct(
        "captured_at", "record_id", "status", "headers", "digest"))
    seen = seen.withColumn("answer", answer)
    # The last response of each slot, then of all earlier slots of the url.
    slots = seen.groupBy("canonical_url", "slot").agg(
        F.max_by("answer", F.when(F.col("answer").isNotNull(), F.struct("captured_at", "record_id"))).alias("latest"))
    earlier = Window.partitionBy("canonical_url").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(F.col("canonical_url").alias("of_url"), F.col("slot").alias("of_slot"),
                         F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    inside = (Window.partitionBy("canonical_url", "slot").orderBy("captured_at", F.col("answer").isNull(), "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    base = F.coalesce("within", "carried")
    own = F.col("headers")
    agrees = F.lit(True)
    for name in ("etag", "last-modified"):
        mine, theirs = (F.regexp_replace(h[name], "^W/", "") for h in (own, F.col("base.headers")))
        agrees = agrees & (mine.isNull() | mine.eqNullSafe(theirs))
    merged = F.map_concat(
        F.map_filter("base.headers", lambda k, _: ~F.map_contains_key(own, k) | k.isin(*FIXED_HEADERS)),
        F.map_filter("headers", lambda k, _: ~k.isin(*FIXED_HEADERS)))
    joined = (
        seen.withColumn("within", F.last("answer", ignorenulls=True).over(inside))
        .join(slots, F.col("canonical_url").eqNullSafe(F.col("of_url")) & F.col("slot").eqNullSafe(F.col("of_slot")))
        .withColumn("base", F.when(F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull(), base))
        .withColumn("outcome", F.when(F.col("kind") != "revisit", "full").when(F.col("base").isNull(), "missing")
                    .when(agrees, "resolved").otherwise("changed"))
    )
    solved = F.col("outcome") == "resolved"

    def pick(name: str) -> Column:
        return F.when(solved, F.col(f"base.{name}")).otherwise(F.col(name))

    light = joined.select(
        "record_id", "canonical_url", "captured_at", "outcome",
        F.when(solved, F.col("base.record_id")).when(F.col("outcome") == "full", F.col("record_id")).alias("refers_to"),
        pick("status").alias("status"), F.when(solved, merged).otherwise(own).alias("headers"),
        pick("digest").alias("digest"))
    # Records may be repeated, so each body is there once; the digest tells records that share an id.
    bodies = (records.select(F.coalesce("record_id", F.lit("")).alias("of_record"), digest.alias("of_digest"), "body")
              .where("of_digest IS NOT NULL").groupBy("of_record", "of_digest").agg(F.first("body").alias("body")))
    # Records without a body match nothing; their own ids keep them from sharing one key.
    wanted = F.when(F.col("digest").isNotNull(), F.coalesce("refers_to", F.lit(""))).otherwise(F.col("record_id"))
    same = (wanted == F.col("of_record")) & (F.col("digest") == F.col("of_digest"))
    return light.join(bodies.hint("merge"), same, "left").drop("digest", "of_record", "of_digest")
