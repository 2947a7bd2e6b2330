"""Resolution of not-modified revisits in crawl records.

A crawler that is told that a page has not changed stores the headers of that
answer only.  Each such revisit is matched with the latest earlier full
response of the same canonical URL, whose validator must agree, and gets that
response's headers with the permitted ones updated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers by which a 304 answer updates the stored response (HTTP caching).
PERMITTED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Query parameters that do not change what a page shows.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|ref|sessionid|sid)(=|$)"


def canonical_url(url: Column) -> Column:
    """A URL without what does not tell pages apart.

    Scheme, ``www.``, default ports, fragments, tracking parameters and a final
    slash go, the host is in lower case and parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1)), r"^www\d*\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _agrees(new: Column, stored: Column) -> Column:
    """Whether the validator of an answer fits the stored response: the entity
    tag, compared weakly, or else the date of last change.  No validator agrees
    with any response."""
    tag, stored_tag = (F.regexp_replace(_header(h, "etag"), "^W/", "") for h in (new, stored))
    changed, stored_changed = (_header(h, "last-modified") for h in (new, stored))
    return F.when(tag.isNotNull(), tag.eqNullSafe(stored_tag)).when(changed.isNotNull(), changed.eqNullSafe(stored_changed)).otherwise(True)


def _merged(new: Column, stored: Column) -> Column:
    update = F.filter(new, lambda h: F.lower(h["name"]).isin(*PERMITTED))
    names = F.transform(update, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), update)


def resolve(captures: DataFrame, period: str = "day") -> DataFrame:
    """Match every revisit with the response that it confirms.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` and
    ``headers`` (an array of ``name`` and ``value``); other columns are not
    read.  Status 200 is a full response, 304 a revisit.  Returns one row per
    revisit: ``record_id``, ``canonical_url``, ``outcome``, ``response_id`` and
    the merged ``headers``.  The outcome is ``resolved``, ``validator differs``
    (the headers are then the revisit's own) or ``no earlier response``, also
    for a null URL or time.  At equal times the record id tells the order.
    Null headers count as none, and repeated records are resolved each.

    The last response before a revisit is looked up inside its ``period`` and,
    failing that, in a table with one row per URL and period, so a URL with
    most captures is spread over as many tasks as it has periods.
    """
    entry = "array<struct<name:string,value:string>>"
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("key"), "captured_at", "status", F.coalesce(F.col("headers").cast(entry), F.array().cast(entry)).alias("headers"))
    rows = rows.where("status in (200, 304)").withColumn("period", F.date_trunc(period, "captured_at"))
    placed = rows.where("key is not null and captured_at is not null")
    response = F.when(F.col("status") == 200, F.struct("record_id", "headers"))

    newest = F.max_by(response, F.when(F.col("status") == 200, F.struct("captured_at", "record_id")))
    before = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = placed.groupBy("key", "period").agg(newest.alias("newest"))
    periods = periods.select("key", "period", F.last("newest", ignorenulls=True).over(before).alias("carried"))

    inside = Window.partitionBy("key", "period").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("found", F.last(response, ignorenulls=True).over(inside)).where("status = 304")
    found = found.join(periods, ["key", "period"]).withColumn("found", F.coalesce("found", "carried")).drop("carried")
    lost = rows.where("status = 304 and (key is null or captured_at is null)").withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    found = found.unionByName(lost)

    agrees = F.col("found").isNotNull() & _agrees(F.col("headers"), F.col("found.headers"))
    outcome = F.when(F.col("found").isNull(), "no earlier response").when(agrees, "resolved").otherwise("validator differs")
    return found.select(
        "record_id",
        F.col("key").alias("canonical_url"),
        outcome.alias("outcome"),
        F.when(agrees, F.col("found.record_id")).alias("response_id"),
        F.when(agrees, _merged(F.col("headers"), F.col("found.headers"))).otherwise(F.col("headers")).alias("headers"),
    )
