"""New "last sent" stamps and the compacted send-log state."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqremind.functions import trunc_hour, trunc_minute, ts_literal
from dqremind.operators.rules import OWNER_RULE_ID


def owner_state_updates(due_owner: DataFrame, assigned: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Stamps each due owner rule whose project has any assigned issue, to the hour.

    The stamp advances even when every assigned issue is closed and nothing
    is sent.
    """
    stamp = ts_literal(as_of)
    return due_owner.join(assigned.select("project_id"), "project_id", "left_semi").select(
        stamp.alias("as_of"),
        "project_id",
        F.lit("owner").alias("kind"),
        F.lit(OWNER_RULE_ID).alias("rule_id"),
        trunc_hour(stamp).alias("sent"),
    )


def group_state_updates(fired: DataFrame, deliverable: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Stamps each fired group rule with at least one mailable recipient, to the minute."""
    stamp = ts_literal(as_of)
    reachable = deliverable.select("project_id", "rule_id")
    return fired.join(reachable, ["project_id", "rule_id"], "left_semi").select(
        stamp.alias("as_of"),
        "project_id",
        F.lit("group").alias("kind"),
        "rule_id",
        trunc_minute(stamp).alias("sent"),
    )


def send_log_snapshot(send_log: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """One row per rule with log rows before ``as_of``: last run and last send."""
    return (
        send_log.where(F.col("as_of") < ts_literal(as_of))
        .groupBy("project_id", "kind", "rule_id")
        .agg(F.max("as_of").alias("last_as_of"), F.max("sent").alias("sent"))
    )


def merge_send_state(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One row per rule with the later times of two states; merging one twice changes nothing."""
    return stored.unionByName(new).groupBy("project_id", "kind", "rule_id").agg(
        F.max("last_as_of").alias("last_as_of"), F.max("sent").alias("sent")
    )


RULE_CONTENT = ["usernames", "group_ids", "days", "frequency", "condition", "details"]


def continued_rules(old_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Where each group rule stands after an edit of the settings: ``project_id``, ``old_rule_id``, ``rule_id``.

    A rule goes on as one of its project with the same content, null or not. Of several alike,
    the first goes on as the first, the second as the second. Removed and changed rules have no row.
    """
    alike = Window.partitionBy("project_id", *RULE_CONTENT).orderBy("rule_id")

    def numbered(rules: DataFrame, name: str) -> DataFrame:
        # Structs are equal when their fields are, nulls included.
        content = F.struct(*RULE_CONTENT, F.row_number().over(alike).alias("place"))
        return rules.select("project_id", F.col("rule_id").alias(name), content.alias("content"))

    pairs = numbered(old_rules, "old_rule_id").join(numbered(new_rules, "rule_id"), ["project_id", "content"])
    return pairs.select("project_id", "old_rule_id", "rule_id")


def carry_over_send_log(send_log: DataFrame, continued: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The send log with group rules at their new positions, and the rows of rules that don't go on.

    Rows of other kinds stay. Repeated rows count once.
    """
    old = send_log.distinct().withColumnRenamed("rule_id", "old_rule_id")
    is_group = F.col("kind") == "group"
    of_groups, others = old.where(is_group), old.where(~is_group).withColumn("rule_id", F.col("old_rule_id"))
    key = ["project_id", "old_rule_id"]
    columns = ["as_of", "project_id", "kind", "rule_id", "old_rule_id", "sent"]
    kept = of_groups.join(continued, key).select(*columns).unionByName(others.select(*columns))
    left_out = of_groups.join(continued, key, "left_anti").withColumnRenamed("old_rule_id", "rule_id")
    return kept, left_out.select(*send_log.columns)
