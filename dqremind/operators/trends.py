"""How issues and reminders develop over time.

States are read from the history: at any moment, an issue has the state of the entry with
the highest ``res_id`` among those written by then. Counts over time are sums of changes,
so no moment is ever paired with all issues, and changes are added up by project and day
or hour before one task puts them in order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqremind.functions import is_exactly, plus_days, trunc_hour, trunc_minute, ts_literal
from dqremind.operators.issues import awaiting_flag, latest_entries
from dqremind.operators.stats import MICROS_PER_DAY, by_issue, distinct_entries_by_issue

MICROS_PER_MINUTE = 60_000_000


def issue_age_buckets(
    projects: DataFrame, statuses: DataFrame, resolutions: DataFrame, as_of: str | _dt.datetime
) -> DataFrame:
    """Per project, issues awaiting a response by the age of their latest entry.

    Ages are compared to the minute, as grace days are; ``no_time`` counts entries without a time.
    """
    latest = latest_entries(resolutions, ["status_id", "res_id", "ts", "current_query_status", "response_requested"])
    waiting = latest.where(awaiting_flag(F.col("current_query_status"), F.col("response_requested")))
    ts = F.col("ts")

    def older(days: int) -> Column:
        return trunc_minute(ts_literal(as_of)) > trunc_minute(plus_days(ts, F.lit(days)))

    bucket = (
        F.when(ts.isNull(), "no_time")
        .when(older(30), "days_over_30")
        .when(older(7), "days_8_30")
        .when(older(3), "days_4_7")
        .otherwise("days_0_3")
    )
    names = ["days_0_3", "days_4_7", "days_8_30", "days_over_30", "no_time"]
    aged = waiting.join(statuses.select("status_id", "project_id"), "status_id").select("project_id", bucket.alias("bucket"))
    counts = aged.groupBy("project_id").agg(*[F.count_if(F.col("bucket") == n).alias(n) for n in names])
    return projects.select("project_id").join(counts, "project_id", "left").select(
        "project_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def response_times(resolutions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per project, how long requests for a response wait for the issue's next entry.

    Returns the number of requests, of those answered and of those with a known wait, and the
    exact median and 90th percentile wait in days.
    """
    order = Window.partitionBy("status_id").orderBy("res_id")
    entries = distinct_entries_by_issue(resolutions).select(
        "status_id",
        "ts",
        awaiting_flag(F.col("current_query_status"), F.col("response_requested")).alias("request"),
        F.lead("res_id").over(order).alias("next_id"),
        F.lead("ts").over(order).alias("next_ts"),
    )
    wait = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("next_ts"))
    requests = entries.where("request").join(statuses.select("status_id", "project_id"), "status_id").select(
        "project_id", F.col("next_id").isNotNull().alias("has_answer"), F.when(wait >= 0, wait).alias("wait")
    )
    counts = requests.groupBy("project_id").agg(
        F.count("*").alias("requests"), F.count_if("has_answer").alias("answered"), F.count("wait").alias("timed")
    )
    quantiles = _wait_quantiles(requests.where("wait IS NOT NULL"), [50, 90])
    return counts.join(quantiles, "project_id", "left").select(
        "project_id", "requests", "answered", "timed", "p50_days", "p90_days"
    )


def _wait_quantiles(waits: DataFrame, percents: list[int]) -> DataFrame:
    """Exact quantiles: first the minute that holds each, then the wait within that minute.

    Only counts per minute are put in order for a whole project, and they don't grow with its issues.
    """
    minute = F.floor(F.col("wait") / MICROS_PER_MINUTE).alias("minute")
    values = waits.groupBy("project_id", minute, "wait").agg(F.count("*").alias("n"))
    project = Window.partitionBy("project_id")
    minutes = values.groupBy("project_id", "minute").agg(F.sum("n").alias("n")).select(
        "project_id",
        "minute",
        "n",
        F.sum("n").over(project.orderBy("minute")).alias("up_to"),
        F.sum("n").over(project).alias("total"),
    )
    wanted = minutes.withColumn("percent", F.explode(F.array(*map(F.lit, percents)))).select(
        "project_id",
        "minute",
        "percent",
        "up_to",
        (F.col("up_to") - F.col("n")).alias("before"),
        F.ceil(F.col("total") * F.col("percent") / 100).alias("rank"),
    )
    wanted = wanted.where("before < rank AND rank <= up_to")
    within = Window.partitionBy("project_id", "percent").orderBy("wait")
    reached = values.join(wanted, ["project_id", "minute"]).withColumn("place", F.col("before") + F.sum("n").over(within))
    days = F.col("wait") / MICROS_PER_DAY
    return reached.where("place >= rank").groupBy("project_id").agg(
        *[F.min(F.when(F.col("percent") == p, days)).alias(f"p{p}_days") for p in percents]
    )


def backlog_history(
    projects: DataFrame, statuses: DataFrame, resolutions: DataFrame, start: _dt.date, end: _dt.date
) -> DataFrame:
    """Per project and day, issues with history, open ones and those awaiting a response at the day's end."""
    state = F.struct(
        "res_id",
        is_exactly(F.col("current_query_status"), "OPEN").cast("int").alias("open"),
        awaiting_flag(F.col("current_query_status"), F.col("response_requested")).cast("int").alias("awaiting"),
    )
    # All that lies before the period counts for its first day.
    day = F.greatest(F.col("ts").cast("date"), F.lit(start)).alias("day")
    daily = resolutions.where(F.col("ts").cast("date") <= F.lit(end)).groupBy("status_id", day).agg(F.max(state).alias("state"))
    order = Window.partitionBy("status_id").orderBy("day")
    states = daily.select("status_id", "day", F.max("state").over(order).alias("state"))
    before = F.lag("state").over(order)
    names = ["issues", "open", "awaiting"]
    changes = states.select(
        "status_id",
        "day",
        before.isNull().cast("int").alias("issues"),
        *[(F.col("state")[n] - F.coalesce(before[n], F.lit(0))).alias(n) for n in names[1:]],
    )
    by_project = changes.join(statuses.select("status_id", "project_id"), "status_id").groupBy("project_id", "day").agg(
        *[F.sum(n).alias(n) for n in names]
    )
    days = projects.select("project_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    so_far = Window.partitionBy("project_id").orderBy("day")
    return days.join(by_project, ["project_id", "day"], "left").select(
        "project_id", "day", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def reminder_response(
    send_log: DataFrame, statuses: DataFrame, resolutions: DataFrame, until: str | _dt.datetime, days: int = 7
) -> DataFrame:
    """For each logged send, issues awaiting a response then, and those with a new entry within ``days``.

    Sends whose ``days`` are not over at ``until`` are left out. Owner rules count assigned issues only.
    """
    key = ["as_of", "project_id", "kind", "rule_id"]
    sends = send_log.select(*key).distinct().where(plus_days(F.col("as_of"), F.lit(days)) <= ts_literal(until))
    sends = sends.withColumn("hour", trunc_hour(F.col("as_of")))
    changes = _waiting_changes(statuses, resolutions, days).withColumn("hour", trunc_hour(F.col("time")))
    names = ["awaiting", "answered", "own_awaiting", "own_answered"]
    sums = [F.sum(n).alias(n) for n in names]

    # Whole hours before a send come from running sums, the hour of the send itself from its changes.
    asked = sends.select("project_id", "hour", *[F.lit(0).alias(n) for n in names]).distinct()
    hourly = changes.groupBy("project_id", "hour").agg(*sums).unionByName(asked).groupBy("project_id", "hour").agg(*sums)
    earlier = Window.partitionBy("project_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hourly.select("project_id", "hour", *[F.sum(n).over(earlier).alias(n) for n in names])
    recent = sends.join(changes, ["project_id", "hour"]).where("time <= as_of").select(*key, *names)
    counted = sends.join(before, ["project_id", "hour"], "left").select(*key, *names).unionByName(recent).groupBy(*key).agg(*sums)

    def count(name: str) -> Column:
        own = F.when(F.col("kind") == "owner", F.col(f"own_{name}")).otherwise(F.col(name))
        return F.coalesce(own, F.lit(0)).cast("bigint").alias(name)

    return counted.select(*key, count("awaiting"), count("answered")).withColumn(
        "share", F.when(F.col("awaiting") > 0, F.col("answered") / F.col("awaiting"))
    )


def _waiting_changes(statuses: DataFrame, resolutions: DataFrame, days: int) -> DataFrame:
    """Times at which an issue starts or stops to await a response, or to be answered within ``days``."""
    waits = awaiting_flag(F.col("current_query_status"), F.col("response_requested")).alias("waits")
    moments = by_issue(resolutions).where("ts IS NOT NULL").groupBy("status_id", "ts").agg(F.max(F.struct("res_id", waits)).alias("state"))
    order = Window.partitionBy("status_id").orderBy("ts")
    spans = moments.select("status_id", "ts", F.lead("ts").over(order).alias("next_ts"), F.max("state").over(order)["waits"].alias("waits"))
    answered_from = F.when(F.col("next_ts").isNotNull(), F.greatest("ts", plus_days(F.col("next_ts"), F.lit(-days))))

    def change(time: Column, awaiting: int, answered: int) -> Column:
        return F.struct(time.alias("time"), F.lit(awaiting).alias("awaiting"), F.lit(answered).alias("answered"))

    steps = F.array(change(F.col("ts"), 1, 0), change(answered_from, 0, 1), change(F.col("next_ts"), -1, -1))
    changes = spans.where("waits").select("status_id", F.inline(steps)).where("time IS NOT NULL")
    own = F.col("assigned_user_id").isNotNull().cast("int")
    return changes.join(statuses.select("status_id", "project_id", "assigned_user_id"), "status_id").select(
        "project_id",
        "time",
        "awaiting",
        "answered",
        (F.col("awaiting") * own).alias("own_awaiting"),
        (F.col("answered") * own).alias("own_answered"),
    )
