"""Resolve "not modified" revisit records of a web archive.

A revisit says that a page had not changed since an earlier capture.  It is joined
to the latest earlier full response of the same canonical URL, its validators are
checked, and the stored response is completed with the headers that a 304 answer may
update.

The as-of join works on slices of time: each URL's last response per slice is
carried forward over slices, and inside a slice only its own records are sorted.
A URL with very many captures is so spread over tasks; pages' contents take no
part in the join and are fetched by record at the end.

Defined results: a revisit without an earlier response has ``status``
``unresolved``; one whose entity tag, modification date or digest contradicts the response found is ``mismatch``;
null validators are not compared; of responses at the same time the one with the largest record id counts, and a
response at the revisit's own time is not earlier; records with a null URL or time never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that describe the stored content and that a 304 answer may not change.
FIXED_HEADERS = ["content-length", "content-encoding", "content-type", "content-range", "transfer-encoding", "content-md5"]
SLICE_SECONDS = 30 * 86_400


def canonical_url(url: Column) -> Column:
    """Lower-case host without ``www.``, no scheme, default port, fragment or closing slash; sorted query."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(bare, r"^(?i)https?://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda x: x != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def merge_headers(stored: Column, update: Column) -> Column:
    """Stored headers with those of the revisit in their place, except fields fixed by the content."""
    lower = lambda headers: F.transform_keys(F.coalesce(headers, F.create_map().cast("map<string,string>")), lambda k, _: F.lower(k))
    new = F.map_filter(lower(update), lambda k, _: ~k.isin(FIXED_HEADERS))
    return F.map_concat(F.map_filter(lower(stored), lambda k, _: ~F.array_contains(F.map_keys(new), k)), new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit with the response it stands for.

    ``records`` has record_id, kind (``response`` or ``revisit``), url, captured_at,
    etag, last_modified, digest, headers (map) and payload.
    """
    light = records.select(
        "record_id", "kind", canonical_url(F.col("url")).alias("page"), "captured_at", "etag", "last_modified", "digest",
        F.floor(F.unix_timestamp("captured_at") / SLICE_SECONDS).alias("slice"),
    ).filter("page is not null and captured_at is not null")
    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id", "etag", "last_modified", "digest"))
    slices = light.groupBy("page", "slice").agg(F.max(response).alias("last"))
    carried = slices.withColumn("carried", F.max("last").over(Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))).drop("last")
    earlier = Window.partitionBy("page", "slice").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    seen = light.withColumn("in_slice", F.max(response).over(earlier)).filter("kind = 'revisit'")
    found = seen.join(carried, ["page", "slice"]).withColumn("found", F.coalesce("in_slice", "carried"))
    agrees = lambda c: F.coalesce(F.col(c) == F.col(f"found.{c}"), F.lit(True))
    status = F.when(F.col("found").isNull(), "unresolved").when(agrees("etag") & agrees("last_modified") & agrees("digest"), "resolved").otherwise("mismatch")
    matched = found.select("record_id", status.alias("status"), F.col("found.record_id").alias("response_id"))
    revisits = records.filter("kind = 'revisit'").select("record_id", "url", "captured_at", F.col("headers").alias("own_headers"))
    stored = records.filter("kind = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored_headers"), "payload")
    usable = F.when(F.col("status") == "resolved", F.col("response_id"))
    joined = revisits.join(matched, "record_id", "left").withColumn("response_id", usable).join(stored, "response_id", "left")
    return joined.select(
        "record_id", "url", "captured_at", F.coalesce("status", F.lit("unresolved")).alias("status"), "response_id",
        F.when(F.col("response_id").isNotNull(), merge_headers(F.col("stored_headers"), F.col("own_headers"))).alias("headers"), "payload",
    )
