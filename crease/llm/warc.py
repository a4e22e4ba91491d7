"""Resolve "not modified" captures of a web crawl to the response they confirm.

A crawler that asks for a page it already has may get the answer 304, which has no
body. Such a revisit stands for the latest full response of the same canonical URL
before it, if the validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.tables import stored

# Header fields that a 304 answer may renew; all others describe the stored body.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Query parameters that track visitors and don't change the page.
TRACKING = "(?:utm_[a-z]+|gclid|fbclid|sessionid)"
# A URL captured very often is worked on in slices of time.
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Host and path in one spelling: no scheme, user, "www.", default port, tracking parameters, fragment or last slash."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(?:80|443)?$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&")
    query = F.array_join(F.array_sort(F.filter(query, lambda part: (part != "") & ~part.rlike(f"^(?i:{TRACKING})(?:=|$)"))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that then repeat, the last counts."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def _validator(headers: Column, name: str) -> Column:
    return F.regexp_replace(F.element_at(headers, F.lit(name)), "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find for every capture the full response it stands for.

    ``captures`` has record_id, url, captured_at (timestamp), status (int) and
    headers (map of strings). Added are ``canonical``, ``outcome``, ``source_id``
    (the record with the body) and ``merged`` (headers as a cache would hold them).
    Outcomes: "response" (status 200, its own source), "resolved" (a 304 with its
    source), "changed" (the latest earlier response has another ETag or, where an
    ETag is missing, another Last-Modified), "unverified" (no validator in common),
    "missing" (no earlier response) and "other" (any other status). Only the first two
    have a source. Of responses at the same instant the one with the largest id is
    the latest; a response never answers a revisit of the same instant. Captures
    without a time or URL are "missing" or "other" unless they are responses
    themselves. Rows and other columns stay; body columns are best left out and
    fetched with ``attach_bodies``.
    """
    added = ["canonical", "outcome", "source_id", "merged", "_slice", "_known", "_seen"]
    full = F.col("status") == 200
    rows = captures.drop(*added).withColumns({
        "canonical": canonical_url(F.col("url")),
        "_slice": F.floor(F.unix_timestamp(F.col("captured_at").cast("timestamp")) / SLICE_SECONDS),
        "merged": _lower_names(F.col("headers")),
    })
    response = F.when(full & F.col("captured_at").isNotNull(), F.struct("record_id", F.col("merged").alias("headers")))
    order = F.struct("captured_at", "record_id")
    rows = stored(rows, "captures")
    # The last response of each slice, and from it the last one before each slice.
    last = rows.where(full & F.col("captured_at").isNotNull() & F.col("canonical").isNotNull()).groupBy("canonical", "_slice").agg(F.max_by(response, order).alias("last"))
    slices = rows.select("canonical", "_slice").distinct().join(last, ["canonical", "_slice"], "left")
    earlier = Window.partitionBy("canonical").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    known = stored(slices.select("canonical", "_slice", F.last("last", ignorenulls=True).over(earlier).alias("_known")), "slices")
    # "Range" leaves out captures of the same instant.
    before = Window.partitionBy("canonical", "_slice").orderBy(F.unix_micros(F.col("captured_at").cast("timestamp"))).rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_seen", F.max_by(response, F.when(response.isNotNull(), order)).over(before)).join(known, ["canonical", "_slice"], "left")
    source = F.when(F.col("canonical").isNotNull() & F.col("captured_at").isNotNull(), F.coalesce("_seen", "_known"))
    found = found.withColumn("_seen", source)

    theirs = F.col("_seen.headers")
    etag = _validator(F.col("merged"), "etag") == _validator(theirs, "etag")
    modified = F.element_at("merged", F.lit("last-modified")) == F.element_at(theirs, F.lit("last-modified"))
    outcome = (
        F.when(full, "response").when(~F.coalesce(F.col("status") == 304, F.lit(False)), "other").when(F.col("_seen").isNull(), "missing")
        .when(F.coalesce(etag, modified), "resolved").when(F.coalesce(etag, modified).isNull(), "unverified").otherwise("changed")
    )
    renewed = F.map_filter("merged", lambda name, _: name.isin(*RENEWED))
    kept = F.map_filter(theirs, lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    found = found.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return found.select(
        *[F.col(f"`{c}`") for c in captures.columns if c not in added], "canonical", "outcome",
        F.when(resolved, F.col("_seen.record_id")).when(full, F.col("record_id")).alias("source_id"),
        F.when(resolved, F.map_concat(kept, renewed)).otherwise(F.col("merged")).alias("merged"),
    )


def attach_bodies(resolved: DataFrame, bodies: DataFrame) -> DataFrame:
    """Add the columns of ``bodies`` (by record_id, one row each) for the source of every capture; null without one."""
    return resolved.join(bodies.withColumnRenamed("record_id", "source_id"), "source_id", "left")
