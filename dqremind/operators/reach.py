"""Which issues reminders reach, and how often they did so in vain.

Rules are never paired with issues one by one: rules of a project that allow the same grace
days and speak about the same authors are taken together first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqremind.functions import nonempty, plus_days, trunc_minute
from dqremind.operators.rules import OWNER_RULE_ID

AUTHOR = ["project_id", "user_id"]


def _mailable_owners(roster: DataFrame) -> DataFrame:
    """Each roster member as a possible assignee, with whether mail can reach them."""
    return roster.groupBy("project_id", F.col("user_id").alias("assigned_user_id")).agg(
        F.bool_or(nonempty(F.col("email"))).alias("mailable")
    )


def unreminded_issues(
    issues: DataFrame,
    awaiting: DataFrame,
    roster: DataFrame,
    owner_rules: DataFrame,
    valid_rules: DataFrame,
    members: DataFrame,
    deliverable: DataFrame,
) -> DataFrame:
    """Open or awaiting issues that neither path can ever reach, with the first gap in each path."""
    rules = valid_rules.join(deliverable, ["project_id", "rule_id"], "left_semi").select("project_id", "rule_id", "condition")
    heard = members.join(rules.where("condition = 1"), ["project_id", "rule_id"], "left_semi").select(*AUTHOR)
    heard = heard.union(roster.join(rules.where("condition = 2"), "project_id", "left_semi").select(*AUTHOR)).distinct()
    waiting = awaiting.select("status_id", *AUTHOR, F.col("ts").isNotNull().alias("dated"))
    waiting = waiting.join(heard.withColumn("in_scope", F.lit(True)), AUTHOR, "left").select("status_id", "dated", "in_scope")
    switched_on = owner_rules.where("enabled").select("project_id").distinct().withColumn("owner_rule", F.lit(True))

    judged = (
        issues.join(waiting, "status_id", "left")
        .where(F.col("is_open") | F.col("dated").isNotNull())
        .join(_mailable_owners(roster), ["project_id", "assigned_user_id"], "left")
        .join(switched_on, "project_id", "left")
        .join(rules.select("project_id").distinct().withColumn("group_rule", F.lit(True)), "project_id", "left")
    )
    owner_gap = (
        F.when(~F.col("is_open"), "not_open")
        .when(F.col("assigned_user_id").isNull(), "no_owner")
        .when(F.col("mailable").isNull(), "not_member")
        .when(~F.col("mailable"), "no_email")
        .when(F.col("owner_rule").isNull(), "rule_off")
    )
    group_gap = (
        F.when(~F.coalesce("dated", F.lit(False)), "not_awaiting")
        .when(F.col("group_rule").isNull(), "no_rule")
        .when(F.col("in_scope").isNull(), "out_of_scope")
    )
    gaps = judged.select("status_id", "project_id", owner_gap.alias("owner_gap"), group_gap.alias("group_gap"))
    return gaps.where("owner_gap IS NOT NULL AND group_gap IS NOT NULL")


def _send_times(sends: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``: its run times with the number of sends at each. A schedule bounds how many there are."""
    at_once = sends.groupBy(*key, "as_of").agg(F.count("*").alias("n"))
    return at_once.groupBy(*key).agg(F.collect_list(F.struct("as_of", "n")).alias("times"))


def _count_after(entries: DataFrame, counts: Callable[[Column], Column]) -> DataFrame:
    """Adds the number of sends among ``times`` that ``counts`` holds for, and the last of them."""
    met = entries.withColumn("met", F.filter("times", counts))
    total = F.aggregate("met", F.lit(0).cast("bigint"), lambda n, t: n + t["n"])
    return met.select("status_id", total.alias("sends"), F.array_max("met.as_of").alias("last"))


def ignored_reminders(
    awaiting: DataFrame, issues: DataFrame, send_log: DataFrame, roster: DataFrame, valid_rules: DataFrame, members: DataFrame
) -> DataFrame:
    """Per issue awaiting a response: the reminders sent about it since its latest entry.

    Past sends are judged by today's rules and members. ``group_sends`` counts those of group
    rules that the issue is in the scope of, once their grace days are over; ``owner_sends``
    those to the project's owners while the issue is open and its owner can be mailed.
    """
    sends = send_log.select("as_of", "project_id", "kind", "rule_id").distinct()
    entries = awaiting.where("ts IS NOT NULL").select("status_id", *AUTHOR, "ts")
    rules = valid_rules.where("days IS NOT NULL").select("project_id", "rule_id", "condition", "days")
    of_rules = sends.where("kind = 'group'").select("as_of", "project_id", "rule_id").join(rules, ["project_id", "rule_id"])

    authors = members.join(entries, AUTHOR, "left_semi").select("rule_id", *AUTHOR).distinct()
    to_audience = _send_times(of_rules.where("condition = 1").join(authors, ["project_id", "rule_id"]), [*AUTHOR, "days"])
    to_project = _send_times(of_rules.where("condition = 2"), ["project_id", "days"])
    by_members = entries.join(roster, AUTHOR, "left_semi")
    asked = entries.join(to_audience, AUTHOR).unionByName(by_members.join(to_project, "project_id"))
    # A send counts from the minute after the one in which the grace days end.
    grace_over = F.timestamp_add("MINUTE", F.lit(1), trunc_minute(plus_days(F.col("ts"), F.col("days"))))
    asked = asked.withColumn("grace_over", grace_over)
    group = _count_after(asked, lambda t: (t["as_of"] > F.col("ts")) & (t["as_of"] >= F.col("grace_over")))
    group = group.groupBy("status_id").agg(F.sum("sends").alias("group_sends"), F.max("last").alias("group_last"))

    owned = issues.where("is_open").join(_mailable_owners(roster).where("mailable"), ["project_id", "assigned_user_id"], "left_semi")
    to_owners = _send_times(sends.where((F.col("kind") == "owner") & (F.col("rule_id") == OWNER_RULE_ID)), ["project_id"])
    told = entries.join(owned.select("status_id"), "status_id", "left_semi").join(to_owners, "project_id")
    owner = _count_after(told, lambda t: t["as_of"] > F.col("ts")).select("status_id", F.col("sends").alias("owner_sends"), F.col("last").alias("owner_last"))

    return awaiting.select("status_id", "project_id", "ts").join(group, "status_id", "left").join(owner, "status_id", "left").select(
        "status_id",
        "project_id",
        "ts",
        F.coalesce("group_sends", F.lit(0)).cast("bigint").alias("group_sends"),
        F.coalesce("owner_sends", F.lit(0)).cast("bigint").alias("owner_sends"),
        F.greatest("group_last", "owner_last").alias("last_reminder"),
    )
