"""Filtering of web captures by lists that change over time.

A list is a dated record of patterns added and removed. Each pattern's record becomes intervals in
which it was listed, and a capture is judged by the patterns listed at the moment it was fetched,
not by the list of today. Patterns are hosts, which also cover their subdomains, or hosts with the leading
parts of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^?#]*)"
#: Top-level domains that some list holds are remembered by hash slots, so that captures meet the lists under no others.
SLOTS = 4096


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without a closing dot; empty if there is none."""
    return F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))


def _plain_pattern(pattern: Column) -> Column:
    """A pattern as captures are compared with it: lower-case host without closing dots, no empty path parts."""
    parts = F.split(pattern, "/")
    host = F.rtrim(F.lower(parts[0]), F.lit("."))
    return F.array_join(F.concat(F.array(host), F.filter(F.slice(parts, F.lit(2), F.size(parts)), lambda part: part != "")), "/")


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Intervals in which each pattern was listed, from its dated additions and removals.

    `entries` has pattern, action ('add' or 'remove') and effective (timestamp). Of several entries for a
    pattern at one moment an addition wins. Case and closing dots of hosts and closing slashes do not matter. Rows with a null or another action are no entries. Returns
    pattern, listed_from and listed_to (exclusive; null: still listed).
    """
    changes = (entries.where(F.col("action").isin("add", "remove") & F.col("pattern").isNotNull() & F.col("effective").isNotNull())
               .withColumn("pattern", _plain_pattern(F.col("pattern"))).groupBy("pattern", "effective").agg(F.max(F.col("action") == "add").alias("listed")))
    following = F.lead("effective").over(Window.partitionBy("pattern").orderBy("effective"))
    return changes.withColumn("listed_to", following).where("listed").select(
        "pattern", F.col("effective").alias("listed_from"), "listed_to")


def _patterns(url: Column, depth: int) -> Column:
    """Every pattern that covers a URL, with paths of up to `depth` parts."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    parts = F.slice(F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda part: part != ""), 1, max(depth, 1))
    paths = F.transform(F.filter(F.sequence(F.lit(0), F.size(parts)), lambda k: k > 0),
                        lambda k: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), k), "/")))
    return F.when(host != "", F.array_distinct(F.concat(hosts, paths) if depth else hosts)).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture with the patterns that were listed when it was fetched.

    `captures` has page_id, url and fetched_at; other columns are ignored. Returns those three with host, patterns
    (sorted) and blocked. A capture without a host or a fetch time matches nothing. Repeated captures each
    return a row.
    """
    intervals = listed_intervals(entries)
    pattern = F.col("pattern")
    one_label = ~pattern.contains(".") & ~pattern.contains("/")
    slot = F.pmod(F.xxhash64(pattern), F.lit(SLOTS))
    depth, listed = intervals.agg(F.max(F.size(F.split("pattern", "/")) - 1), F.collect_set(F.when(one_label, slot))).first()
    captures = captures.select("page_id", "url", "fetched_at")
    judged = (captures.where("fetched_at is not null").distinct()
              .withColumn("pattern", F.explode(_patterns(F.col("url"), depth or 0)))
              .where(~one_label | slot.isin(listed))
              .join(intervals, "pattern")
              .where((F.col("fetched_at") >= F.col("listed_from"))
                     & (F.col("listed_to").isNull() | (F.col("fetched_at") < F.col("listed_to"))))
              .groupBy(F.col("page_id").alias("id"), F.col("url").alias("address"), F.col("fetched_at").alias("moment"))
              .agg(F.sort_array(F.collect_set("pattern")).alias("patterns")))
    same = (F.col("page_id").eqNullSafe(F.col("id")) & F.col("url").eqNullSafe(F.col("address"))
            & F.col("fetched_at").eqNullSafe(F.col("moment")))
    patterns = F.coalesce("patterns", F.array().cast("array<string>"))
    return captures.join(judged, same, "left").select(
        "page_id", "url", "fetched_at", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
        patterns.alias("patterns"), (F.size(patterns) > 0).alias("blocked"))
