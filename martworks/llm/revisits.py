"""Give not-modified captures of a web crawl the content of the earlier capture that they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields of a not-modified response that don't replace the stored ones:
# they describe the connection or a body that it doesn't have (RFC 9111, 3.2).
NOT_UPDATED = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
)
PERIOD_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """The URL without scheme, www., default port, fragment, tracking parameters and last slash; host in lower case."""
    plain = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?|#.*$", "")
    plain = F.regexp_replace(plain, r"(?<=[?&])utm_[^&]*(&|$)", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*(.*)$", 1), r"[?&/]+$", ""))


def header(headers: str | Column, name: str) -> Column:
    """The first value of a header field; null if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve each revisit to the latest earlier full response for the same canonical URL.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind``
    (``response`` or ``revisit``), ``headers`` (an array of name and value)
    and ``payload_digest``. A revisit names what it found unchanged by ETag,
    else Last-Modified, else digest; the response must have the same.

    Returns the captures with ``outcome`` (``full``, ``resolved``, ``changed``
    where the validators differ or there are none, ``no response`` without an earlier one),
    ``source_id``, the record with the content, and ``merged_headers``: the
    stored fields, updated by those that a not-modified response may change.

    A URL's captures are cut into hours; only the latest response of each hour
    meets in one window, so a URL may have any number of captures. A null URL
    or time has no earlier response; of responses at one time the one with the
    largest id counts. Null headers are none; a null kind is a revisit.
    Columns with the new names are replaced.
    """
    new = ("outcome", "source_id", "merged_headers")
    kept = [c for c in captures.columns if c.lower() not in new]
    at = captures["captured_at"].cast("timestamp")
    held = captures.select(
        F.struct(*(captures[c] for c in kept)).alias("row"),
        captures["record_id"].alias("record_id"),
        F.coalesce(captures["kind"] == "response", F.lit(False)).alias("full"),
        canonical_url(captures["url"]).alias("page"),
        F.unix_micros(at).alias("at"),
        F.floor(F.unix_seconds(at) / PERIOD_SECONDS).alias("period"),
        captures["headers"].alias("own"),
        captures["payload_digest"].alias("digest"),
    )
    found = F.when(F.col("full"), F.struct("at", "record_id"))
    keyed = held.select("record_id", "full", "page", "at", "period").where("page is not null and at is not null")
    within = Window.partitionBy("page", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        keyed.groupBy("page", "period")
        .agg(F.max(found).alias("latest"))
        .select("page", "period", F.max("latest").over(before).alias("carried"))
    )
    sources = (
        keyed.withColumn("near", F.max(found).over(within))
        .where(~F.col("full"))
        .join(carried, ["page", "period"])
        .select("record_id", F.coalesce("near", "carried")["record_id"].alias("source_id"))
        .where("source_id is not null")
        .dropDuplicates(["record_id"])
    )
    no_headers = F.array().cast(captures.schema["headers"].dataType)
    stored = held.where("full").select(
        F.col("record_id").alias("source_id"), F.coalesce("own", no_headers).alias("stored"), F.col("digest").alias("stored_digest")
    ).dropDuplicates(["source_id"])
    # Full responses need no source: only revisits are joined, each by its own id.
    revisits = held.where(~F.col("full")).join(sources.join(stored, "source_id"), "record_id", "left")
    etag, modified = header("own", "etag"), header("own", "last-modified")
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    same = (
        F.when(etag.isNotNull(), weak(etag) == weak(header("stored", "etag")))
        .when(modified.isNotNull(), modified == header("stored", "last-modified"))
        .otherwise(F.col("digest") == F.col("stored_digest"))
    )
    outcome = F.when(F.col("source_id").isNull(), "no response").when(same, "resolved").otherwise("changed")
    updates = F.filter(F.coalesce("own", no_headers), lambda h: ~F.lower(h["name"]).isin(*NOT_UPDATED))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("stored", lambda h: ~F.array_contains(names, F.lower(h["name"]))), updates)
    resolved = F.col("outcome") == "resolved"
    answered = revisits.withColumn("outcome", outcome).select(
        "row", "outcome", F.when(resolved, F.col("source_id")).alias("source_id"), F.when(resolved, merged).otherwise(F.col("own")).alias("merged_headers")
    )
    whole = held.where("full").select("row", F.lit("full").alias("outcome"), F.col("record_id").alias("source_id"), F.col("own").alias("merged_headers"))
    return answered.union(whole).select(*(F.col("row")[c].alias(c) for c in kept), *new)
