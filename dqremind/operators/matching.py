"""Pairing group rules with the issues they remind about.

Condition 1 keeps issues whose latest entry was written by a member of the
rule's audience who is on the roster; condition 2 keeps issues whose latest
entry was written by any current project member. In both cases the entry's
author is tested, not the issue's assignee, and a null author matches
nobody. An issue is overdue for a rule when, to the minute, ``as_of`` is
strictly later than the latest entry's time plus the rule's grace days.

The large side here is the set of awaiting issues. It is joined to rules on
``project_id`` only after being narrowed to the roster, and the pairs stay
narrow (ids and one time) until a digest needs the issue's details. Whether a
rule fires is decided from counts; only rules with details need pairs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqremind.functions import clamp_days, plus_days, trunc_minute, ts_literal

PAIR_COLUMNS = ["project_id", "rule_id", "status_id", "res_id", "ts", "user_id"]


def scope_to_audience(awaiting: DataFrame, rules: DataFrame, members: DataFrame) -> DataFrame:
    """Condition-1 pairs: the latest entry's author is on the rule's member audience."""
    rule_ids = rules.where(F.col("condition") == 1).select("project_id", "rule_id")
    authors = members.join(rule_ids, ["project_id", "rule_id"], "left_semi").select(
        "project_id", "rule_id", "user_id"
    )
    return awaiting.join(authors, ["project_id", "user_id"]).select(*PAIR_COLUMNS)


def scope_to_project(awaiting: DataFrame, rules: DataFrame, roster: DataFrame) -> DataFrame:
    """Condition-2 pairs: the latest entry's author is a current project member."""
    by_members = awaiting.join(roster.select("project_id", "user_id"), ["project_id", "user_id"], "left_semi")
    rule_ids = rules.where(F.col("condition") == 2).select("project_id", "rule_id")
    return by_members.join(rule_ids, "project_id").select(*PAIR_COLUMNS)


def overdue_issues(
    pairs: DataFrame, due_rules: DataFrame, rules: DataFrame, as_of: str | _dt.datetime
) -> DataFrame:
    """Pairs of due rules whose latest entry is older than the rule's grace days."""
    grace = rules.select("project_id", "rule_id", "days").join(
        due_rules.select("project_id", "rule_id"), ["project_id", "rule_id"], "left_semi"
    )
    overdue = trunc_minute(ts_literal(as_of)) > trunc_minute(plus_days(F.col("ts"), F.col("days")))
    return (
        pairs.join(grace, ["project_id", "rule_id"])
        .where(F.col("ts").isNotNull() & overdue)
        .select("project_id", "rule_id", "status_id", "ts")
    )


def overdue_counts(
    awaiting: DataFrame, due_rules: DataFrame, members: DataFrame, roster: DataFrame, as_of: str | _dt.datetime
) -> DataFrame:
    """How many issues are overdue for each due rule (``n_matches``, 1 at least), without pairing them.

    Awaiting issues are counted by author and minute. A running total then tells how many
    entries of an author are older than some number of grace days, once for all rules of the
    project that allow as many, and a rule adds up its authors.
    """
    rules = due_rules.where(F.col("days").isNotNull()).select("project_id", "rule_id", "condition", "days")
    author, asked = ["project_id", "user_id"], ["project_id", "user_id", "days"]
    by_audience = members.join(rules.where(F.col("condition") == 1), ["project_id", "rule_id"]).select("rule_id", *asked)
    grace = rules.where(F.col("condition") == 2).select("project_id", "days").distinct()
    by_project = grace.join(roster.select(*author).distinct(), "project_id").select(*asked)

    entries = awaiting.where(F.col("ts").isNotNull()).groupBy(*author, trunc_minute(F.col("ts")).alias("minute")).agg(F.count("*").alias("entries"))
    limits = by_audience.select(*asked).union(by_project).distinct()
    limits = limits.withColumn("minute", plus_days(trunc_minute(ts_literal(as_of)), -clamp_days(F.col("days"))))
    # An entry at the limit itself isn't overdue yet, so limits come first within a minute.
    in_order = Window.partitionBy(*author).orderBy("minute", F.col("days").isNull())
    totals = entries.unionByName(limits, allowMissingColumns=True).withColumn("older", F.sum("entries").over(in_order))
    totals = totals.where("days IS NOT NULL AND older > 0").select(*asked, "older")

    n_matches = F.sum("older").alias("n_matches")
    of_audience = by_audience.join(totals, asked).groupBy("project_id", "rule_id").agg(n_matches)
    of_project = by_project.join(totals, asked).groupBy("project_id", "days").agg(n_matches)
    of_project = rules.where(F.col("condition") == 2).join(of_project, ["project_id", "days"])
    return of_audience.unionByName(of_project.select("project_id", "rule_id", "n_matches"))


def fired_rules(counts: DataFrame, due_rules: DataFrame, audience: DataFrame) -> DataFrame:
    """Due rules with at least one overdue match and a non-empty audience."""
    with_audience = audience.select("project_id", "rule_id")
    return (
        due_rules.select("project_id", "rule_id", "details")
        .join(counts, ["project_id", "rule_id"])
        .join(with_audience, ["project_id", "rule_id"], "left_semi")
        .select("project_id", "rule_id", "n_matches", "details")
    )


DIGEST_ITEM = ["status_id", "record", "field_name", "event_id", "instance", "comment"]


def rule_digest(fired: DataFrame, overdue: DataFrame, issue_details: DataFrame) -> DataFrame:
    """Matched issues of each fired rule with details on, sorted by issue id.

    ``issue_details`` carries, per issue, the issue's record, field, event
    and instance and its latest entry's comment.
    """
    detailed = fired.where("details").select("project_id", "rule_id")
    matches = overdue.join(detailed, ["project_id", "rule_id"], "left_semi").select(
        "project_id", "rule_id", "status_id"
    )
    items = matches.join(issue_details.select(*DIGEST_ITEM), "status_id")
    return items.groupBy("project_id", "rule_id").agg(
        F.array_sort(F.collect_list(F.struct(*DIGEST_ITEM))).alias("items")
    )


def digest_places(matches: DataFrame, size: int) -> DataFrame:
    """Adds ``page`` and ``pages`` to each rule's matches, ``size`` of them to a page in order of ``status_id``.

    ``matches`` has ``project_id``, ``rule_id``, ``status_id`` and ``part``, a number that rises with
    all three in this order. Rows are numbered within their part, after those that earlier
    parts hold of the same rule, so no task needs all rows of a rule.
    """
    rule = ["project_id", "rule_id"]
    counts = matches.groupBy(*rule, "part").agg(F.count("*").alias("n"))
    of_rule = Window.partitionBy(*rule)
    earlier = of_rule.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*rule, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(of_rule).alias("total"))
    place = F.row_number().over(Window.partitionBy(*rule, "part").orderBy("status_id")) - 1
    placed = matches.withColumn("place", place).join(before, [*rule, "part"])
    page = lambda at: (F.floor(at / F.lit(size)) + 1).cast("int")
    return placed.select(*rule, "status_id", page(F.col("before") + F.col("place")).alias("page"), page(F.col("total") - 1).alias("pages"))


def digest_pages(places: DataFrame, issue_details: DataFrame) -> DataFrame:
    """Each page of each rule's digest with its issues in order."""
    items = places.join(issue_details.select(*DIGEST_ITEM), "status_id")
    return items.groupBy("project_id", "rule_id", "page", "pages").agg(F.array_sort(F.collect_list(F.struct(*DIGEST_ITEM))).alias("items"))
