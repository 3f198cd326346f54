"""Web archive records that say "not modified", resolved to the response they repeat.

A revisit record holds headers but no page.  The page is that of the latest
earlier full response for the same address, provided that the validators
agree.  Finding it is an as-of join.  It runs per address and day: inside a
day by a window, and across days by a window over one row per address and
day, so an address with very many captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the message itself and stay those of the full response.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer",
                "transfer-encoding", "upgrade")

#: Parts that revisits without a response are dealt to.
MISSING_PARTS = 1 << 16


def canonical_url(url: Column) -> Column:
    """An address without scheme, user, ``www.``, default port, fragment and final slash.

    The host is lower-cased and query parameters are sorted.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _plain_headers(headers: Column) -> Column:
    """Header names in lower case; of names that differ only by case the first one counts."""
    headers = F.coalesce(headers, F.create_map().cast("map<string,string>"))
    entries = F.map_entries(headers)
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    return F.map_from_arrays(names, F.transform(
        names, lambda n: F.filter(entries, lambda e: F.lower(e["key"]) == n)[0]["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Find the full response behind every revisit record.

    ``records`` has ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``kind`` (``response`` or ``revisit``), ``status`` and ``headers`` (map of
    strings).  Full responses are responses with status 200.  Returns a row
    per revisit: ``record_id``, ``url_key``, ``captured_at``, ``refers_to``,
    ``outcome`` and ``headers``.

    The outcome is ``resolved``; ``changed`` if the ETag, or without one on
    both sides the modification time, differs; or ``missing`` if there is no
    earlier response.  Without validators to compare a revisit is resolved.
    Resolved headers are those of the response, updated by the revisit except
    for headers that describe the message.  A response at the same time is
    earlier; of several the one with the largest id counts.  Records without
    a time or address are missing, and repeated revisits are resolved alike.
    """
    usable = records.select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at",
                            "kind", "status", _plain_headers(F.col("headers")).alias("headers"))
    is_full = (F.col("kind") == "response") & (F.col("status") == 200)
    events = (usable.where((F.col("kind") == "revisit") | is_full)
              .select("record_id", "url_key", "captured_at", "kind",
                      F.to_date("captured_at").alias("day"),
                      F.when(is_full, F.struct("captured_at", "record_id")).alias("full")))
    timed = events.where("url_key IS NOT NULL AND captured_at IS NOT NULL")
    days = timed.groupBy("url_key", "day").agg(F.max("full").alias("full"))
    before = Window.partitionBy("url_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("url_key", "day", F.last("full", ignorenulls=True).over(before).alias("carried"))
    so_far = (Window.partitionBy("url_key", "day").orderBy("captured_at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = (timed.withColumn("today", F.max("full").over(so_far)).where("kind = 'revisit'")
             .join(days, ["url_key", "day"])
             .select("record_id", "captured_at", "url_key",
                     F.coalesce("today", "carried")["record_id"].alias("refers_to")).distinct())
    # Revisits without a response have no id to join on; a number beside it spreads them over the tasks.
    part = F.when(F.col("refers_to").isNull(), F.pmod(F.xxhash64("record_id"), F.lit(MISSING_PARTS)) + 1).otherwise(0)
    responses = (usable.where(is_full).groupBy(F.struct(F.col("record_id").alias("id"), F.lit(0).cast("long").alias("part"))
                                               .alias("source")).agg(F.first("headers").alias("stored")))
    revisits = usable.where("kind = 'revisit'").select("record_id", "url_key", "captured_at", "headers")
    joined = (revisits.join(found, ["record_id", "url_key", "captured_at"], "left")
              .withColumn("source", F.struct(F.col("refers_to").alias("id"), part.cast("long").alias("part")))
              .join(responses, "source", "left"))
    return joined.select(
        "record_id", "url_key", "captured_at", "refers_to",
        F.when(F.col("refers_to").isNull(), "missing").when(_agree(), "resolved").otherwise("changed").alias("outcome"),
        F.when(F.col("refers_to").isNotNull() & _agree(), _merged()).otherwise(F.col("headers")).alias("headers"))


def _agree() -> Column:
    """Whether the validators that both sides have are equal (weak ETags compare like strong ones)."""
    old, new = (F.regexp_replace(F.try_element_at(c, F.lit("etag")), "^W/", "") for c in ("stored", "headers"))
    by_time = F.try_element_at("stored", F.lit("last-modified")) == F.try_element_at("headers", F.lit("last-modified"))
    return F.coalesce(old == new, by_time, F.lit(True))


def _merged() -> Column:
    new = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    old = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(new), name))
    return F.map_concat(old, new)
