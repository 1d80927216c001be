"""URL filtering with dated lists: each capture is judged by the entries active when fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def list_intervals(entries: DataFrame) -> DataFrame:
    """Turns dated list entries into validity intervals per host.

    ``entries`` has host, listed_at (timestamp) and action, ``add`` or ``remove``. An entry
    holds from its time until the next entry of the same host; intervals of one host never
    overlap. Of entries at the same time ``remove`` wins. Entries with a NULL in any of the
    three columns, or with another action, are ignored; hosts compare in lower case.

    Returns host, valid_from, valid_to (NULL: still active).
    """
    dated = (entries.select(F.lower("host").alias("host"), F.col("listed_at").alias("valid_from"),
                            "action")
             .where("host is not null and valid_from is not null and action in ('add', 'remove')")
             .groupBy("host", "valid_from").agg(F.max("action").alias("action")))
    ordered = Window.partitionBy("host").orderBy("valid_from")
    return (dated.withColumn("valid_to", F.lead("valid_from").over(ordered))
            .where("action = 'add'").select("host", "valid_from", "valid_to"))


def url_host(url: Column) -> Column:
    """The host of an absolute http(s) URL in lower case without user, port or final dot.

    An IPv6 address keeps its brackets."""
    host = F.regexp_extract(F.btrim(url), r"^(?i:https?)://(?:[^/?#@]*@)?(\[[^\]/?#@]*\]|[^/?#:@]+)", 1)
    return F.rtrim(F.lower(host), F.lit("."))


def parent_domains(host: Column) -> Column:
    """The host and every parent domain of it: a.b.c gives a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(labels)),
                    lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Per capture whether a list entry for its host or a parent domain was active at fetch time.

    ``captures`` has page_id, url and fetched_at. The as-of join pairs a capture with the one
    interval of each of its domains that holds its fetch time (start included, end excluded),
    so it makes at most one row per domain; a host with a third of all captures is split by
    Spark's skew join. Distinct hosts and times are judged once.

    Captures without a readable host or fetch time are never blocked. Rows with equal page_id,
    url and time stay separate rows. Returns page_id, host, fetched_at, blocked, listed_domain
    (the longest active one, else NULL).
    """
    intervals = list_intervals(entries)
    seen = captures.select("page_id", url_host(F.col("url")).alias("host"), "fetched_at")
    probes = (seen.select("host", "fetched_at").where("host != '' and fetched_at is not null")
              .distinct().withColumn("domain", F.explode(parent_domains(F.col("host")))))
    active = (F.col("domain") == F.col("i.host")) & (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (probes.alias("p").join(intervals.alias("i"), active)
            .groupBy("p.host", "fetched_at")
            .agg(F.max_by("domain", F.length("domain")).alias("listed_domain")))
    return (seen.join(hits, ["host", "fetched_at"], "left")
            .select("page_id", "host", "fetched_at",
                    F.col("listed_domain").isNotNull().alias("blocked"), "listed_domain"))
