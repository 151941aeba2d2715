"""Give the headers and body back to captures a server answered with "not modified".

A crawler that asks again for a page it knows may get status 304: no body, only
the headers that changed. Such a revisit stands for the latest earlier full
response of the same page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import cut

#: Headers a "not modified" answer may not change: they describe the stored body or one connection.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
RESPONSE, REVISIT = "response", "revisit"


def canonical_url(url: Column) -> Column:
    """Host in lower case, port unless usual, path and query.

    Scheme, user, and fragment do not matter. Anything but an absolute URL
    stays as it is, without blanks around it.
    """
    trimmed = F.trim(url)
    part = lambda group: F.regexp_extract(  # the pieces of scheme://user@host:port/path?query#fragment
        trimmed, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::(\d*))?([^#]*)", group)
    port = F.when(part(2).isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), part(2)))
    path = F.when(part(3).startswith("/"), part(3)).otherwise(F.concat(F.lit("/"), part(3)))
    return F.when(part(1) == "", trimmed).otherwise(F.concat(F.lower(part(1)), port, path))


def _header_entries(headers: Column) -> Column:
    """Headers as entries with lower-case names; of names that then clash the last counts."""
    entries = F.transform(F.coalesce(F.map_entries(headers), F.array()), lambda e: F.struct(
        F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))


def _header(entries: Column, name: str) -> Column:
    return F.get(F.filter(entries, lambda e: e["key"] == name), F.lit(0))["value"]


def _merged(stored: Column, update: Column) -> Column:
    allowed = F.filter(update, lambda e: ~e["key"].isin(*KEPT_HEADERS))
    untouched = F.filter(stored, lambda e: ~F.exists(allowed, lambda x: x["key"] == e["key"]))
    return F.map_from_entries(F.concat(untouched, allowed))


def latest_response(captures: DataFrame) -> DataFrame:
    """``(record_id, response_id)`` of every revisit: the latest strictly earlier response of its page.

    Pages are cut into days. Only one day of a page is sorted at a time, and
    the last response of earlier days is carried over, so a page with very
    many captures spreads over tasks. Responses of the same moment tie to the
    larger record_id.
    """
    timed = captures.select("record_id", canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"),
                            (F.col("record_type") == RESPONSE).alias("full")).where("page is not null and at is not null")
    timed = cut(timed.withColumn("day", F.floor(F.col("at") / 86_400_000_000)))
    response = F.max(F.when(F.col("full"), F.struct("at", "record_id")))
    earlier_days = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = timed.groupBy("page", "day").agg(response.alias("latest")).select(
        "page", "day", F.max("latest").over(earlier_days).alias("carried"))
    earlier = Window.partitionBy("page", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = timed.join(carried, ["page", "day"]).withColumn("latest", F.coalesce(response.over(earlier), "carried"))
    return found.where("not full").select("record_id", F.col("latest.record_id").alias("response_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """What every revisit stands for: ``record_id, response_id, outcome, headers, body_digest``.

    ``captures`` has ``record_id, url, captured_at, record_type`` (response or
    revisit), ``headers`` (a map) and ``body_digest``. The outcome is

    * ``resolved``: the revisit's ETag, or else its Last-Modified, is that of
      the response, or it has neither. The headers are the response's, updated
      by those the revisit may change;
    * ``changed``: they differ, so the stored body is another one;
    * ``missing``: there is no earlier response, or url or time are null.

    Only a resolved revisit has headers and a digest. Bodies stay where they
    are; ``response_id`` says where. Rows that are no revisits are left out,
    and rows that repeat a record_id count once. Other columns play no part.
    """
    known = captures.where("record_id is not null").dropDuplicates(["record_id"]).select(
        "record_id", "url", "captured_at", "record_type", _header_entries(F.col("headers")).alias("entries"), "body_digest")
    answers = known.where(F.col("record_type") == RESPONSE).select(
        F.col("record_id").alias("response_id"), F.col("entries").alias("stored"), "body_digest")
    revisits = known.where(F.col("record_type") == REVISIT).select("record_id", F.col("entries").alias("update"))
    pairs = revisits.join(latest_response(known.where(F.col("record_type").isin(RESPONSE, REVISIT))), "record_id", "left").join(
        answers, "response_id", "left")

    strong = lambda entries: F.regexp_replace(_header(entries, "etag"), "^W/", "")  # compares weakly
    tag, date = strong(F.col("update")), _header(F.col("update"), "last-modified")
    same = (F.when(tag.isNotNull(), tag.eqNullSafe(strong(F.col("stored"))))
            .when(date.isNotNull(), date.eqNullSafe(_header(F.col("stored"), "last-modified"))).otherwise(True))
    outcome = F.when(F.col("stored").isNull(), "missing").when(same, "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return pairs.withColumn("outcome", outcome).select(
        "record_id", "response_id", "outcome", F.when(resolved, _merged(F.col("stored"), F.col("update"))).alias("headers"),
        F.when(resolved, F.col("body_digest")).alias("body_digest"))
