"""Web-archive captures: resolving not-modified revisits to the response they stand for.

A revisit record has no body; the server only said that an earlier response still holds. Each
revisit is joined as of its time to the latest earlier full response of the same canonical
address. If their validators agree, it gets that response's body and its headers, updated with
those headers that a not-modified answer may change.

A much-crawled address may hold a large share of all captures, so the join has two steps: within
blocks of an hour, and from block to block over one row per address and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.graph import stored

#: Headers that describe the stored body, which a not-modified answer must not change.
BODY_HEADERS = [
    "content-encoding", "content-length", "content-location", "content-md5", "content-range", "content-type",
    "digest", "trailer", "transfer-encoding",
]


def canonical_url(url: Column) -> Column:
    """The address without scheme, user, default port and fragment, its host in lower case.

    An address that does not read as ``scheme://host...`` stays as it is, without its fragment.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    form = r"^(?i:https?)://(?:[^/@?]*@)?([^/?:]+)(?::(?:80|443)?(?=[/?]|$))?(.*)$"
    host, rest = F.lower(F.regexp_extract(plain, form, 1)), F.regexp_extract(plain, form, 2)
    return F.when(plain.rlike(form), F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))).otherwise(plain)


def _header(headers: str, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, response_id, outcome, headers and body.

    ``captures`` has record_id, url, captured_at, kind (``response`` or ``revisit``), headers (a map
    with any letter case) and body. ``outcome`` is ``resolved``, ``changed`` (an entity tag or
    modification date differs from the response's) or ``missing`` (no earlier response, or a null
    address or time); only resolved revisits have a body. A response at the very time of a
    revisit counts as earlier, and of several at one time the largest record_id counts. Rows
    that repeat a record_id are one capture. Of headers whose names differ in letter case only, the
    largest value counts.
    """
    lower = F.expr("""map_from_entries(transform(
        array_distinct(transform(map_keys(coalesce(headers, map())), k -> lower(k))),
        name -> struct(name, array_max(map_values(map_filter(headers, (k, v) -> lower(k) = name))))))""")
    slim = captures.where("kind in ('response', 'revisit')").select(
        "record_id", "url", canonical_url(F.col("url")).alias("address"), "captured_at", "kind", lower.alias("headers"))
    slim = stored(slim.dropDuplicates(["record_id"]).withColumn("hour", F.date_trunc("hour", "captured_at")), "captures")

    usable = slim.where("address is not null and captured_at is not null")
    answer = F.when(F.col("kind") == "response", F.struct(
        "captured_at", "record_id", _header("headers", "etag").alias("etag"), _header("headers", "last-modified").alias("modified")))
    hours = usable.groupBy("address", "hour").agg(F.max(answer).alias("newest"))
    before = Window.partitionBy("address").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("address", "hour", F.last("newest", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("address", "hour").orderBy("captured_at", "kind", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    found = usable.withColumn("own", F.last(answer, ignorenulls=True).over(within)).where("kind = 'revisit'")
    found = found.join(hours, ["address", "hour"]).select("record_id", F.coalesce("own", "carried").alias("earlier"))

    revisits = slim.where("kind = 'revisit'").join(found, "record_id", "left")
    same = lambda name, own: F.coalesce(_header("headers", name) == F.col(own), F.lit(True))
    outcome = F.when(F.col("earlier").isNull(), "missing").when(
        same("etag", "earlier.etag") & same("last-modified", "earlier.modified"), "resolved").otherwise("changed")
    revisits = revisits.select("record_id", "url", "captured_at", F.col("earlier.record_id").alias("response_id"),
                               outcome.alias("outcome"), F.col("headers").alias("sent"))
    wanted = F.when(F.col("outcome") == "resolved", F.col("response_id"))
    responses = captures.where("kind = 'response'").select(
        F.col("record_id").alias("wanted"), lower.alias("kept"), "body").dropDuplicates(["wanted"])
    changed = F.map_filter("sent", lambda k, v: ~k.isin(BODY_HEADERS))
    merged = F.map_concat(F.map_filter("kept", lambda k, v: ~F.map_contains_key(changed, k)), changed)
    revisits = stored(revisits.withColumn("wanted", wanted), "revisits")
    columns = ["record_id", "url", "captured_at", "response_id", "outcome"]
    resolved = revisits.where("wanted is not null").join(responses, "wanted", "left").select(
        *columns, F.coalesce(merged, "sent").alias("headers"), "body")
    return resolved.unionByName(revisits.where("wanted is null").select(
        *columns, F.col("sent").alias("headers"), F.lit(None).cast(captures.schema["body"].dataType).alias("body")))
