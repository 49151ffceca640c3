"""Project rosters and issue owners.

A project's roster is its membership rows whose username equals an
account's username exactly (case and blanks count), with that account's id
and address. Usernames are never trimmed or case-folded here; near matches
are reported separately by :func:`member_name_mismatches`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_roster(project_members: DataFrame, user_accounts: DataFrame) -> DataFrame:
    """Members with their account id and address, exact username match only."""
    accounts = user_accounts.select("username", "user_id", "email")
    return project_members.select("project_id", "username").join(accounts, "username").select(
        "project_id", "username", "user_id", "email"
    )


def issue_owners(assigned: DataFrame, roster: DataFrame) -> DataFrame:
    """Each assigned issue with its owner's roster entry in the same project.

    ``username`` and ``email`` are null when the assignee is not on that
    project's roster (an outside account or no account at all).
    """
    owners = roster.select(
        "project_id", F.col("user_id").alias("assigned_user_id"), "username", "email"
    )
    return assigned.select("status_id", "project_id", "assigned_user_id", "is_open").join(
        owners, ["project_id", "assigned_user_id"], "left"
    ).select("status_id", "project_id", "assigned_user_id", "is_open", "username", "email")


def owner_backlog(owned: DataFrame) -> DataFrame:
    """Open assigned issues grouped by owner: one row per project and owner.

    The ids are collected per (project, owner) with a map-side partial
    aggregation, so an owner's issues are combined before the shuffle.
    """
    return (
        owned.where(F.col("is_open"))
        .groupBy("project_id", "assigned_user_id")
        .agg(
            F.any_value("username", True).alias("username"),
            F.any_value("email", True).alias("email"),
            F.array_sort(F.collect_list("status_id")).alias("status_ids"),
            F.count("*").cast("int").alias("n_open"),
        )
    )


def _loose_name(col: Column) -> Column:
    """Username compared loosely: surrounding white space removed, lower case."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def member_name_mismatches(project_members: DataFrame, user_accounts: DataFrame) -> DataFrame:
    """Memberships that match no account exactly, with near-match candidates.

    A candidate is an account whose username equals the membership's after
    trimming white space and lower-casing both sides.
    """
    unmatched = (
        project_members.select("project_id", "username")
        .join(user_accounts.select("username"), "username", "left_anti")
        .dropDuplicates(["project_id", "username"])
    )
    accounts = user_accounts.select(_loose_name(F.col("username")).alias("loose"), "user_id").where(
        F.col("loose").isNotNull()
    )
    paired = unmatched.withColumn("loose", _loose_name(F.col("username"))).join(accounts, "loose", "left")
    grouped = paired.groupBy("project_id", "username").agg(
        F.array_sort(F.collect_set("user_id")).alias("candidates")
    )
    return grouped.select(
        "project_id",
        "username",
        F.when(F.size("candidates") > 0, F.lit("near_match")).otherwise(F.lit("unknown")).alias("reason"),
        "candidates",
    )
