"""Settings that can never produce a reminder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqremind.operators.audience import rule_audience
from dqremind.operators.issues import enabled_projects
from dqremind.operators.rules import OWNER_RULE_ID, is_complete_rule, parse_settings


def rule_problems(
    project_settings: DataFrame, group_rules: DataFrame, group_members: DataFrame, projects: DataFrame
) -> DataFrame:
    """Unreadable settings and unusable group rules of enabled projects, one reason each.

    Reasons, first that applies: ``bad_settings`` (null or not a JSON object,
    rule_id -1), ``no_condition``, ``no_frequency`` and ``no_audience`` (no
    listed user or group left after cleaning, or an audience that expands
    to nobody).
    """
    enabled = enabled_projects(projects).select("project_id")
    bad = (
        parse_settings(project_settings)
        .where(~F.col("parsed"))
        .join(enabled, "project_id", "left_semi")
        .select("project_id", F.lit(OWNER_RULE_ID).alias("rule_id"), F.lit("bad_settings").alias("reason"))
    )
    rules = group_rules.join(enabled, "project_id", "left_semi")
    complete = rules.where(is_complete_rule())
    reached = rule_audience(complete, group_members).select("project_id", "rule_id").distinct()
    flagged = rules.join(reached.withColumn("reached", F.lit(True)), ["project_id", "rule_id"], "left")
    reason = (
        F.when(F.col("condition").isNull(), F.lit("no_condition"))
        .when(F.col("frequency").isNull(), F.lit("no_frequency"))
        .when(F.col("reached").isNull(), F.lit("no_audience"))
    )
    unusable = flagged.select("project_id", "rule_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    return bad.unionByName(unusable)
