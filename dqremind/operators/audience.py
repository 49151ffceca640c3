"""Who a group rule speaks to.

A rule's audience is its listed usernames plus the members of its access
groups. Access groups select people, not records: a group may list people
outside the rule's project, and every recipient of a rule receives the same
message (including its issue details, which may hold sensitive data). The
roster check that decides who can actually be mailed comes afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqremind.functions import is_blank_token, nonempty


def expand_access_groups(group_rules: DataFrame, group_members: DataFrame) -> DataFrame:
    """Usernames of the members of each rule's access groups, kept as stored."""
    rule_groups = group_rules.select(
        "project_id", "rule_id", F.explode("group_ids").alias("group_id")
    )
    members = group_members.where(F.col("username").isNotNull()).select("group_id", "username")
    return (
        rule_groups.join(members, "group_id")
        .select("project_id", "rule_id", "username")
        .dropDuplicates(["project_id", "rule_id", "username"])
    )


def rule_audience(valid_rules: DataFrame, group_members: DataFrame) -> DataFrame:
    """Distinct audience of each valid rule: listed users plus group members, no blanks."""
    listed = valid_rules.select("project_id", "rule_id", F.explode("usernames").alias("username"))
    expanded = expand_access_groups(valid_rules, group_members)
    return (
        listed.unionByName(expanded)
        .where(~is_blank_token(F.col("username")))
        .dropDuplicates(["project_id", "rule_id", "username"])
    )


def member_audience(audience: DataFrame, roster: DataFrame) -> DataFrame:
    """Audience members on their project's roster, with user id and address."""
    return audience.join(roster, ["project_id", "username"]).select(
        "project_id", "rule_id", "username", "user_id", "email"
    )


def deliverable_recipients(members: DataFrame) -> DataFrame:
    """Audience members on the roster whose address is neither null nor empty."""
    return members.where(nonempty(F.col("email")))


def rule_reach(group_rules: DataFrame, group_members: DataFrame, roster: DataFrame, user_accounts: DataFrame) -> DataFrame:
    """Per stored group rule: people it names, those on the roster, those with an address, and listed names without an account."""
    rule = ["project_id", "rule_id"]
    people = rule_audience(group_rules, group_members).join(roster, ["project_id", "username"], "left")
    # A name that several accounts hold counts once.
    people = people.groupBy(*rule, "username").agg(
        F.bool_or(F.col("user_id").isNotNull()).alias("on_roster"), F.bool_or(nonempty(F.col("email"))).alias("mailable")
    )
    counts = people.groupBy(*rule).agg(
        F.count("*").alias("audience"), F.count_if("on_roster").alias("on_roster"), F.count_if("mailable").alias("mailable")
    )
    listed = group_rules.select(*rule, F.explode("usernames").alias("username"))
    unknown = listed.join(user_accounts.select("username"), "username", "left_anti")
    unknown = unknown.groupBy(*rule).agg(F.array_sort(F.collect_set("username")).alias("unknown_names"))
    return group_rules.select(*rule).join(counts, rule, "left").join(unknown, rule, "left").select(
        *rule,
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ("audience", "on_roster", "mailable")],
        F.coalesce("unknown_names", F.array().cast("array<string>")).alias("unknown_names"),
    )
