"""The index under other evidence: as it stood at earlier times, and without single news outlets.

Rebuilding the index once per month or per outlet would collapse the events that many times.
Here every event is collapsed once into parts (per arrival month, or per outlet), and only the
changes that a part makes to the monthly totals are added up. The work grows with the number of
parts, and everything after the totals has at most one row per variant and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import event_month, parse_yyyymmdd, severity_of
from tidemark.operators import events as ev
from tidemark.plans.index import index_of_months
from tidemark.spec import DEFAULT_SPEC, EVENT_KEY, IndexSpec

# What an event adds to its month: itself, its severity, its score and its mentions.
ADDENDS = ("events", "severity", "score", "mentions")


def addends(root_code: Column, score_sum: Column, score_n: Column, mentions: Column,
            spec: IndexSpec = DEFAULT_SPEC) -> Column:
    """The event's ``ADDENDS`` as a struct, all zero while it has no score."""
    values = (F.lit(1.0), severity_of(root_code, spec.severity, spec.default_severity),
              F.try_divide(score_sum, score_n), mentions)
    return F.struct(*[F.when(score_n > 0, v).otherwise(F.lit(0.0)).alias(name)
                      for v, name in zip(values, ADDENDS)])


def parts_of_events(relevant: DataFrame, by: Column, name: str) -> DataFrame:
    """Partials of every event per value of ``by``, with the event's month as ``date``."""
    rows = ev.coerce_measures(relevant).withColumn(name, by)
    partials = ev.fold_partials(ev.as_partials(rows, carry=(name,)), (name,), keep=(name,))
    return partials.withColumn("date", event_month(parse_yyyymmdd("sqldate")))


def changes_over_time(parts: DataFrame, at: str, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """How the monthly totals change at every time ``at``: one row per time and event month.

    An event's parts are added up in order of time. Each report changes the month by the
    difference between the event's new values and those it had before.
    """
    event = Window.partitionBy(*EVENT_KEY).orderBy(at)
    so_far = event.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now = addends(F.min("first_root_code").over(so_far)["v"], F.sum("score_sum").over(so_far),
                  F.sum("score_n").over(so_far), F.sum("mentions").over(so_far), spec)
    versions = parts.select(*EVENT_KEY, "date", at, now.alias("now")).withColumn(
        "before", F.lag("now").over(event))
    return versions.groupBy(at, "date").agg(*[
        F.sum(F.col(f"now.{c}") - F.coalesce(F.col(f"before.{c}"), F.lit(0.0))).alias(c) for c in ADDENDS])


def monthly_totals(summed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Monthly totals in the form of ``series.monthly_aggregate`` from added-up ``ADDENDS``."""
    n = F.round("events").cast("long")
    return summed.where(n > 0).select(
        *by, "date", n.alias("conflict_events"), F.col("severity").alias("weighted_events"),
        (F.col("score") / n).alias("avg_goldstein"), F.col("mentions").alias("total_mentions"))


def index_vintages(relevant: DataFrame, ledger: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The index as it stood at the end of every month with archives, one vintage a month.

    Each vintage rests on the reports that had arrived by its last day alone: later re-reports
    change neither its scores nor its thresholds.
    """
    ends = [r[0] for r in ledger.select(F.last_day("date").alias("d")).distinct().orderBy("d").collect()]
    if not ends:
        ends = [None]
    parts = parts_of_events(relevant, F.last_day("file_date"), "vintage")
    # A change holds in its own vintage and all later ones: at most one row a month of the calendar.
    later = F.filter(F.array(*[F.lit(d).cast("date") for d in ends]), lambda d: d >= F.col("vintage"))
    changes = changes_over_time(parts, "vintage", spec).withColumn("vintage", F.explode(later))
    summed = changes.groupBy("vintage", "date").agg(*[F.sum(c).alias(c) for c in ADDENDS])
    index = index_of_months(monthly_totals(summed, ("vintage",)), ledger, spec, ("vintage",))
    return index.select("vintage", "date", "conflict_events", "feed_total", "index_value",
                        "index_smooth", "category")


def outlet_of(url: str = "source_url") -> Column:
    """The host of an article's address in lower case, NULL if there is none."""
    host = F.regexp_extract(F.col(url), "://([^/?#]*)", 1)
    return F.when(host != "", F.lower(host))


def index_without_outlet(relevant: DataFrame, ledger: DataFrame,
                         spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The index without each outlet in turn, to see which months rest on a single one.

    An event that others report too stays, with their scores and their first root code. Reports
    without an outlet always stay, and so does the feed's volume. An outlet without which no
    month is left has no rows.
    """
    parts = parts_of_events(relevant, outlet_of(), "outlet")
    event = Window.partitionBy(*EVENT_KEY)
    own, first = F.col("first_root_code"), F.min("first_root_code").over(event)
    parts = parts.withColumn("first", first).withColumn(
        "second", F.min(F.when(~own.eqNullSafe(F.col("first")), own)).over(event))
    sums = [F.sum(c).over(event) for c in ("score_sum", "score_n", "mentions")]
    rest = [total - F.col(c) for total, c in zip(sums, ("score_sum", "score_n", "mentions"))]
    other_first = F.when(own.eqNullSafe(F.col("first")), F.col("second")).otherwise(F.col("first"))
    both = parts.select(
        "outlet", "date", (F.row_number().over(event.orderBy("outlet")) == 1).alias("once"),
        addends(F.col("first.v"), *sums, spec).alias("all"),
        addends(other_first["v"], *rest, spec).alias("rest"))

    whole = both.where("once").groupBy("date").agg(*[F.sum(f"all.{c}").alias(c) for c in ADDENDS])
    # One row per month of the calendar, given to every outlet as a value instead of by a join.
    months = whole.agg(F.collect_list(F.struct("date", *ADDENDS))).scalar()
    less = both.where("outlet is not null").groupBy("outlet", "date").agg(
        *[F.sum(F.col(f"rest.{c}") - F.col(f"all.{c}")).alias(c) for c in ADDENDS])
    base = less.select("outlet").distinct().select("outlet", F.inline(months))
    summed = base.unionByName(less).groupBy("outlet", "date").agg(*[F.sum(c).alias(c) for c in ADDENDS])
    index = index_of_months(monthly_totals(summed, ("outlet",)), ledger, spec, ("outlet",))
    return index.select("outlet", "date", "conflict_events", "index_value", "category")
