"""Backlog and history statistics over the whole tracker.

Copied history rows are removed first, keyed by (``status_id``, ``res_id``):
the map-side partial step collapses copies before anything is shuffled, so
even a group of copies holding a large share of the table never lands in
one task. The per-issue aggregates that follow also combine map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqremind.functions import is_exactly, ts_literal
from dqremind.operators.issues import awaiting_flag, latest_entries

MICROS_PER_DAY = 86_400_000_000

# A task takes about this many history entries.
TASK_ROWS = 250_000


def by_issue(resolutions: DataFrame) -> DataFrame:
    """History with each issue's entries in one task, in more tasks the larger it is.

    What is worked out per issue afterwards takes about the same memory per task at any size.
    """
    return resolutions.repartition(resolutions.count() // TASK_ROWS + 1, "status_id")


def distinct_entries_by_issue(resolutions: DataFrame) -> DataFrame:
    """History with each entry once."""
    return resolutions.dropDuplicates(["status_id", "res_id"])


def project_backlog_counts(projects: DataFrame, statuses: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Per project: issues, open, open and assigned, without history, awaiting."""
    latest = latest_entries(resolutions, ["status_id", "res_id", "current_query_status", "response_requested"])
    per_issue = statuses.select("status_id", "project_id", "query_status", "assigned_user_id").join(
        latest, "status_id", "left"
    )
    is_open = is_exactly(F.col("query_status"), "OPEN")
    flags = per_issue.select(
        "project_id",
        is_open.cast("int").alias("open"),
        (is_open & F.col("assigned_user_id").isNotNull()).cast("int").alias("open_assigned"),
        F.col("res_id").isNull().cast("int").alias("no_history"),
        F.coalesce(
            awaiting_flag(F.col("current_query_status"), F.col("response_requested")), F.lit(False)
        ).cast("int").alias("awaiting"),
    )
    counts = flags.groupBy("project_id").agg(
        F.count("*").alias("issues"),
        F.sum("open").alias("open"),
        F.sum("open_assigned").alias("open_assigned"),
        F.sum("no_history").alias("no_history"),
        F.sum("awaiting").alias("awaiting"),
    )
    names = ["issues", "open", "open_assigned", "no_history", "awaiting"]
    return projects.select("project_id").join(counts, "project_id", "left").select(
        "project_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def issue_history_stats(resolutions: DataFrame) -> DataFrame:
    """Per issue with history: entries, authors, first and last ids and times, closing, reopening."""
    entries = distinct_entries_by_issue(resolutions)
    closed = is_exactly(F.col("current_query_status"), "CLOSED")
    opened = is_exactly(F.col("current_query_status"), "OPEN")
    stats = entries.groupBy("status_id").agg(
        F.count("*").alias("entries"),
        F.size(F.collect_set("user_id")).cast("bigint").alias("authors"),
        F.min("res_id").alias("first_res_id"),
        F.max("res_id").alias("last_res_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("ts", F.when(closed, F.col("res_id"))).alias("closed_ts"),
        F.max(F.when(opened, F.col("res_id"))).alias("last_open_id"),
        F.min(F.when(closed, F.col("res_id"))).alias("first_closed_id"),
    )
    return stats.select(
        "status_id",
        "entries",
        "authors",
        "first_res_id",
        "last_res_id",
        "first_ts",
        "last_ts",
        "closed_ts",
        F.coalesce(F.col("last_open_id") > F.col("first_closed_id"), F.lit(False)).alias("reopened"),
    )


def attributed_entries(resolutions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Entries of known issues with a known author, each once, with the issue's project."""
    known = resolutions.where(F.col("user_id").isNotNull()).join(
        statuses.select("status_id", "project_id"), "status_id"
    )
    return known.dropDuplicates(["status_id", "res_id"])


def author_activity(resolutions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per project and author: entries, issues, requested responses, last entry time."""
    entries = attributed_entries(by_issue(resolutions), statuses)
    # Issues are counted where their entries are, so only authors go through a second shuffle.
    of_issue = entries.groupBy("status_id", "project_id", "user_id").agg(
        F.count("*").alias("entries"),
        F.count(F.when(F.col("response_requested") == 1, True)).alias("requested"),
        F.max("ts").alias("last_ts"),
    )
    return of_issue.groupBy("project_id", "user_id").agg(
        F.sum("entries").alias("entries"),
        F.count("status_id").alias("issues"),
        F.sum("requested").alias("requested"),
        F.max("last_ts").alias("last_ts"),
    )


def status_transitions(resolutions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per project, counts of state changes between consecutive entries of an issue.

    Consecutive means by ``res_id``; every pair counts, equal states too, and
    a null state is a value of its own.
    """
    entries = distinct_entries_by_issue(resolutions).select("status_id", "res_id", "current_query_status")
    order = Window.partitionBy("status_id").orderBy("res_id")
    paired = entries.select(
        "status_id",
        F.lag("res_id").over(order).alias("previous_id"),
        F.lag("current_query_status").over(order).alias("from_status"),
        F.col("current_query_status").alias("to_status"),
    ).where(F.col("previous_id").isNotNull())
    with_project = paired.join(statuses.select("status_id", "project_id"), "status_id")
    return with_project.groupBy("project_id", "from_status", "to_status").agg(
        F.count("*").alias("transitions")
    )


def approx_distinct_authors(resolutions: DataFrame, statuses: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct authors per project (a HyperLogLog sketch, exact for small counts).

    Copies of an entry have the same author, so no de-duplication is needed:
    the sketch is merged map-side and only sketches are shuffled.
    """
    known = resolutions.where(F.col("user_id").isNotNull()).join(
        statuses.select("status_id", "project_id"), "status_id"
    )
    return known.groupBy("project_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).cast("double").alias("authors_estimate")
    )


def approx_frequent_authors(resolutions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Authors of at least ``min_share`` of all distinct entries, with entry counts.

    Counts are exact: entries are de-duplicated by ``res_id`` and counted per
    author with a map-side partial count; the total is a scalar subquery.
    """
    entries = resolutions.where(F.col("user_id").isNotNull()).dropDuplicates(["res_id"])
    total = entries.select(F.count("*")).scalar()
    counts = entries.groupBy("user_id").agg(F.count("*").alias("entries"))
    return counts.where(F.col("entries") >= total * F.lit(min_share)).select(
        "user_id", F.col("entries").cast("double").alias("entries_estimate")
    )


def open_age_quantiles(
    resolutions: DataFrame,
    statuses: DataFrame,
    as_of: str | _dt.datetime,
    accuracy: int = 100_000,
) -> DataFrame:
    """Per project: number of open issues and estimated median and 90th percentile age in days.

    An issue is open here when its latest entry is exactly ``OPEN``; its age
    counts from that entry's time. Quantiles come from a mergeable sketch
    (``percentile_approx``), so a project holding many issues is summarised
    without gathering its ages in one place.
    """
    latest = latest_entries(resolutions, ["status_id", "res_id", "ts", "current_query_status"])
    population = latest.where(is_exactly(F.col("current_query_status"), "OPEN") & F.col("ts").isNotNull())
    ages = population.join(statuses.select("status_id", "project_id"), "status_id").select(
        "project_id",
        (F.timestamp_diff("MICROSECOND", F.col("ts"), ts_literal(as_of)) / F.lit(MICROS_PER_DAY)).alias("age"),
    )
    q = ages.groupBy("project_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("project_id", "n", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))
