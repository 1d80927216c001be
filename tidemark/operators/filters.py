"""Relevance filters over feed rows.

Each filter is a plain ``where`` so Catalyst merges them into one predicate, pushes the
simple comparisons into the Parquet scan and evaluates the rest in generated code.
Repeated feed rows stay repeated: the output is a multiset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import keyword_match, parse_yyyymmdd
from tidemark.functions.exprs import watched_text
from tidemark.spec import DEFAULT_SPEC, EVENT_KEY, IndexSpec


def codes_predicate(spec: IndexSpec = DEFAULT_SPEC) -> Column:
    """Root code is one of the hostile codes, compared as exact strings; NULL fails."""
    return F.col("root_code").isin(list(spec.root_codes))


def dyad_predicate(spec: IndexSpec = DEFAULT_SPEC) -> Column:
    """Focal country on either side and a counterpart on either side; NULL matches nothing."""
    a1, a2 = F.col("a1_country"), F.col("a2_country")
    focal = (a1 == spec.focal) | (a2 == spec.focal)
    counterpart = a1.isin(list(spec.counterparts)) | a2.isin(list(spec.counterparts))
    return F.coalesce(focal & counterpart, F.lit(False))


def keywords_predicate(spec: IndexSpec = DEFAULT_SPEC) -> Column:
    """Place name or article URL mentions a watched sea area."""
    return keyword_match("action_geo", "source_url", spec.keywords)


def lateness_predicate(spec: IndexSpec = DEFAULT_SPEC) -> Column:
    """Event date is valid and 0 to ``max_lateness_days`` days before the row's own archive."""
    lag = F.datediff(F.col("file_date"), parse_yyyymmdd("sqldate"))
    return F.coalesce(lag.between(0, spec.max_lateness_days), F.lit(False))


def relevance_predicate(spec: IndexSpec = DEFAULT_SPEC) -> Column:
    """All four filters: cheap set tests first, then substring search, then date parsing."""
    return (codes_predicate(spec) & dyad_predicate(spec) & keywords_predicate(spec)
            & lateness_predicate(spec))


def filter_codes(feed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Feed rows whose root code is hostile."""
    return feed.where(codes_predicate(spec))


def filter_dyad(feed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Feed rows with the focal country facing a counterpart, in either direction."""
    return feed.where(dyad_predicate(spec))


def filter_keywords(feed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Feed rows placed in a watched sea area by place name or URL."""
    return feed.where(keywords_predicate(spec))


def filter_lateness(feed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Feed rows whose event date is plausible for their archive."""
    return feed.where(lateness_predicate(spec))


def extract_events(feed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The full relevance filter; order of the four tests does not change the result."""
    return feed.where(relevance_predicate(spec))


def filter_funnel(feed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Per archive day, rows surviving each filter in turn, from one scan and one aggregation."""
    c = codes_predicate(spec)
    d = c & dyad_predicate(spec)
    k = d & keywords_predicate(spec)
    lat = k & lateness_predicate(spec)
    return feed.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(c).alias("after_codes"),
        F.count_if(d).alias("after_dyad"),
        F.count_if(k).alias("after_keywords"),
        F.count_if(lat).alias("after_lateness"),
    )


# Lag buckets of the lateness profile: (column, lowest lag, highest lag), in days.
LAG_BUCKETS = (("same_day", 0, 0), ("days_1_2", 1, 2), ("days_3_7", 3, 7),
               ("days_8_30", 8, 30), ("days_31_60", 31, 60))


def lateness_profile(feed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Per archive month, relevant-but-for-lateness reports by how late their event date is.

    Reports pass the code, dyad and keyword filters; each is counted in one bucket of
    days between event date and archive day, in ``older`` beyond the last bucket, or in
    ``future_or_invalid`` when the date is after the archive day or unreadable. Buckets
    within the lateness bound sum to the rows the full filter keeps.
    """
    candidates = feed.where(codes_predicate(spec) & dyad_predicate(spec) & keywords_predicate(spec))
    lag = F.datediff(F.col("file_date"), parse_yyyymmdd("sqldate"))
    last = LAG_BUCKETS[-1][2]
    return candidates.groupBy(F.trunc("file_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        *[F.count_if(lag.between(lo, hi)).alias(name) for name, lo, hi in LAG_BUCKETS],
        F.count_if(lag > last).alias("older"),
        F.count_if(lag.isNull() | (lag < 0)).alias("future_or_invalid"))


def keyword_review(feed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """What each watched keyword contributes: keyword, reports, events, sole_events.

    Counts reports that pass the other three filters. ``sole_events`` are events that no other
    keyword finds, so they would be lost with the keyword. Keywords that find nothing have
    zeros. Reports are counted per event before the one shuffle of events.
    """
    rows = feed.where(codes_predicate(spec) & dyad_predicate(spec) & keywords_predicate(spec)
                      & lateness_predicate(spec))
    text = rows.select(*EVENT_KEY, watched_text("action_geo", "source_url").alias("_text"))
    events = text.groupBy(*EVENT_KEY).agg(*[
        F.count_if(F.col("_text").contains(k.lower())).alias(f"_n{i}")
        for i, k in enumerate(spec.keywords)])
    found = F.filter(F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"_n{i}").alias("n"))
                               for i, k in enumerate(spec.keywords)]), lambda x: x["n"] > 0)
    hits = events.select(found.alias("_found")).select(
        (F.size("_found") == 1).alias("_sole"), F.inline("_found"))
    counts = hits.groupBy("keyword").agg(
        F.sum("n").alias("reports"), F.count(F.lit(1)).alias("events"),
        F.count_if("_sole").alias("sole_events"))
    watched = feed.sparkSession.createDataFrame([(k,) for k in spec.keywords], "keyword string")
    return watched.join(counts, "keyword", "left").na.fill(0)
