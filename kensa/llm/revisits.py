"""Resolution of web-archive revisit records ("not modified") to full responses.

A crawler that is told that a page has not changed stores a record without a body.  To
read the page as of that time one needs the latest earlier full response of the same
address, proof that it is the one meant, and the headers as the newer answer updates
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that an answer without a body may not change: they describe the stored body or the connection.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection",
                 "te", "trailer", "transfer-encoding", "upgrade"]
#: Query parameters that do not choose a page.
TRACKING = r"(utm_[a-z]+|ref|fbclid|gclid|sessionid)"
#: An address's records are put in order within such spans of time.
SPAN = "hour"


def canonical_url(url: Column) -> Column:
    """Host in lower case without www. and the usual ports; no scheme, fragment, tracking
    parameters or closing slash; other parameters in order."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"(?i)^https?://(www\.)?", "")
    place, query = F.regexp_replace(bare, r"\?.*$", ""), F.regexp_extract(bare, r"\?(.*)$", 1)
    host = F.regexp_replace(F.lower(F.regexp_extract(place, r"^[^/]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(place, r"^[^/]*(.*)$", 1), r"/+$", "")
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.lower(p).rlike(f"^{TRACKING}(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case, the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(
        names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """What each revisit record refers to.

    ``records`` has record_id (long, unique), url, captured_at (timestamp), kind
    ("response" or "revisit"), headers (map) and payload_digest.  Returns one row per
    revisit: record_id, url, captured_at, refers_to (the latest response of the same
    canonical address before it; at the same time, the smaller record_id is earlier),
    outcome, headers and payload_digest.  The outcome is

    * resolved: entity tag, else modification date, else payload digest is the same;
    * changed: the first of these that both have differs;
    * unproven: they have none in common;
    * missing: there is no earlier response, or the revisit lacks its address or time.

    Headers are merged, and the digest is given, for resolved revisits only; others keep
    their own headers.  Bodies are never moved: refers_to names the record that has it.
    """
    slim = records.select("record_id", "url", "captured_at", "kind", canonical_url(F.col("url")).alias("page"),
                          F.date_trunc(SPAN, "captured_at").alias("span"))
    dated = slim.filter("page is not null and captured_at is not null and record_id is not null")
    is_full = F.col("kind") == "response"

    # An address with very many records is no single task's work: its records are ordered
    # per span, and only one row per span is ordered over all time.
    spans = dated.groupBy("page", "span").agg(
        F.max(F.when(is_full, F.struct("captured_at", "record_id")))["record_id"].alias("last_full"))
    carried = spans.select("page", "span", F.last("last_full", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    within = F.last(F.when(is_full, F.col("record_id")), ignorenulls=True).over(
        Window.partitionBy("page", "span").orderBy("captured_at", "record_id"))
    found = (dated.withColumn("within", within).filter("kind = 'revisit'").join(carried, ["page", "span"])
             .select("record_id", F.coalesce("within", "carried").alias("refers_to")))

    details = records.select("record_id", _lower_names(F.col("headers")).alias("headers"), "payload_digest", "kind")
    full = details.filter(is_full).select(F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"),
                                          F.col("payload_digest").alias("stored_digest"))
    joined = (slim.filter("kind = 'revisit'").select("record_id", "url", "captured_at")
              .join(details.filter("kind = 'revisit'").drop("kind"), "record_id")
              .join(found, "record_id", "left").join(full, "refers_to", "left"))

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], r"^W/", "")

    same = F.coalesce(tag("headers") == tag("stored"),
                      F.col("headers")["last-modified"] == F.col("stored")["last-modified"],
                      F.col("payload_digest") == F.col("stored_digest"))
    outcome = (F.when(F.col("refers_to").isNull(), "missing").when(same, "resolved")
               .when(~same, "changed").otherwise("unproven"))
    news = F.map_filter("headers", lambda name, _: ~name.isin(FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(news), name)), news)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "refers_to", "outcome",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("stored_digest")).alias("payload_digest"))
