"""Filtering web captures by dated block and allow lists.

A list is a log of changes: on a date, a pattern gets an action (``block``,
``allow``) or is taken off (``remove``). The log of each pattern becomes
validity intervals, and every capture is judged by the entries that were in
force when it was fetched, so a later change never rewrites older decisions.

A pattern is a domain (``example.com``, which covers its subdomains) or a host
with a path prefix of whole segments (``example.com/ads``). The longest
pattern in force decides; without one, a capture is kept.

NULL or malformed URLs and NULL fetch times match nothing. Of changes to one
pattern at the same instant, the alphabetically last action counts. Repeated
captures are judged each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"
PATH = "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """pattern, action, valid_from, valid_to (NULL: still in force), from
    change rows (pattern, action, changed_at)."""
    at_once = (changes.where(F.col("pattern").isNotNull() & F.col("changed_at").isNotNull())
               .groupBy(F.lower("pattern").alias("pattern"), "changed_at").agg(F.max("action").alias("action")))
    following = Window.partitionBy("pattern").orderBy("changed_at")
    return (at_once.withColumn("valid_to", F.lead("changed_at").over(following))
            .where(F.col("action").isin("block", "allow"))
            .select("pattern", "action", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host and parent domains, and the
    host with each path prefix."""
    labels = F.split(F.lower(F.regexp_extract(url, HOST, 1)), "\\.")
    segments = F.array_remove(F.split(F.lower(F.regexp_extract(url, PATH, 1)), "/"), "")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(segments) > 0, F.transform(
        F.sequence(F.lit(1), F.size(segments)),
        lambda i: F.concat_ws("/", F.array_join(labels, "."), F.array_join(F.slice(segments, 1, i), "/"))))
    return F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per capture (page_id, url, fetched_at): the same columns with
    pattern, action and valid_from of the entry that decided (NULL when none
    was in force) and kept."""
    rows = captures.select("page_id", "url", "fetched_at").withColumn("capture", F.monotonically_increasing_id())
    wanted = rows.select("capture", "page_id", "url", "fetched_at", F.explode_outer(url_patterns(F.col("url"))).alias("pattern"))
    in_force = validity_intervals(changes)
    matched = wanted.join(
        in_force, (wanted["pattern"] == in_force["pattern"]) & (wanted["fetched_at"] >= in_force["valid_from"])
        & (in_force["valid_to"].isNull() | (wanted["fetched_at"] < in_force["valid_to"])), "left")
    entry = F.when(in_force["pattern"].isNotNull(), F.struct(
        F.length(in_force["pattern"]).alias("size"), in_force["pattern"].alias("pattern"), "action", "valid_from"))
    return (matched.groupBy("capture", "page_id", "url", "fetched_at").agg(F.max(entry).alias("entry"))
            .select("page_id", "url", "fetched_at", "entry.pattern", "entry.action", "entry.valid_from",
                    F.coalesce(F.col("entry.action") != "block", F.lit(True)).alias("kept")))
