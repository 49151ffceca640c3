"""What became of reminders once they were handed to the mail system.

A send is a run's stamp for one rule: ``as_of``, ``project_id``, ``kind`` and ``rule_id``.
The mail system reports on each of its messages, often several times; of the reports to one
recipient, the one with the highest ``report_id`` holds. Reports may repeat and arrive in any
order, so everything here is a maximum or counts different ids.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqremind.functions import is_exactly, nonempty, ts_literal
from dqremind.operators.issues import enabled_projects, is_open
from dqremind.operators.rules import rule_last_sent

SEND = ["as_of", "project_id", "kind", "rule_id"]
RULE = ["project_id", "kind", "rule_id"]


def delivery_outcomes(send_log: DataFrame, delivery_reports: DataFrame) -> DataFrame:
    """Per send, logged or reported: how many recipients got it, and whether it reached anybody.

    ``state`` is ``reached`` when someone accepted it, else ``pending`` while some result is
    open, else ``failed``; ``no_report`` when no recipient is known.
    """
    latest = F.lower(F.max_by("result", "report_id")).alias("result")
    reported = delivery_reports.groupBy(*SEND, "recipient").agg(latest).withColumn("logged", F.lit(False))
    logged = send_log.select(*SEND, F.lit(None).cast("string").alias("recipient"), F.lit(None).cast("string").alias("result"), F.lit(True).alias("logged"))
    known = F.col("recipient").isNotNull()
    counts = reported.unionByName(logged).groupBy(*SEND).agg(
        F.bool_or("logged").alias("logged"),
        F.count("recipient").alias("recipients"),
        F.count_if(known & is_exactly(F.col("result"), "accepted")).alias("accepted"),
        F.count_if(known & is_exactly(F.col("result"), "bounced")).alias("bounced"),
    ).withColumn("pending", F.col("recipients") - F.col("accepted") - F.col("bounced"))
    state = (
        F.when(F.col("recipients") == 0, "no_report")
        .when(F.col("accepted") > 0, "reached")
        .when(F.col("pending") > 0, "pending")
        .otherwise("failed")
    )
    return counts.withColumn("state", state)


def failed_sends(send_log: DataFrame, delivery_reports: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """The sends logged before ``as_of`` that reached nobody, by their key."""
    outcomes = delivery_outcomes(send_log, delivery_reports)
    return outcomes.where(F.col("logged") & (F.col("state") == "failed") & (F.col("as_of") < ts_literal(as_of))).select(*SEND)


def released_rules(
    owner_rules: DataFrame, group_rules: DataFrame, send_log: DataFrame, failed: DataFrame, as_of: str | _dt.datetime
) -> DataFrame:
    """Each rule's last send before and after its failed sends are taken back.

    A rule falls back to its latest other logged send. Without one, the time in the settings
    holds only if it is older than every failed send, since a later one may stem from these.
    ``stored_sent`` is that time.
    """
    earlier = send_log.where(F.col("as_of") < ts_literal(as_of)).join(failed.withColumn("failed", F.lit(True)), SEND, "left")
    logged = earlier.groupBy(*SEND).agg(F.max("sent").alias("sent"), F.min("sent").alias("first"), F.bool_or("failed").alias("failed"))
    sends = logged.groupBy(*RULE).agg(
        F.count_if("failed").alias("failed"),
        F.min(F.when(F.col("failed"), F.col("first"))).alias("first_failed"),
        F.max(F.when(F.col("failed").isNull(), F.col("sent"))).alias("other_sent"),
    )
    stored = rule_last_sent(owner_rules, group_rules, send_log.limit(0), as_of).select(*RULE, F.col("sent").alias("stored_sent"))
    last = rule_last_sent(owner_rules, group_rules, send_log, as_of).select(*RULE, F.col("sent").alias("old_sent"))
    holds = F.col("first_failed").isNull() | (F.col("stored_sent") < F.col("first_failed"))
    return last.join(stored, RULE).join(sends, RULE, "left").select(
        *RULE,
        "old_sent",
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("other_sent", F.when(holds, F.col("stored_sent"))).alias("new_sent"),
        "stored_sent",
    )


def failing_addresses(
    delivery_reports: DataFrame, user_accounts: DataFrame, roster: DataFrame, projects: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Accounts whose address bounces: since when, and what depends on it in enabled projects."""
    result = F.lower("result")
    judged = delivery_reports.where(nonempty(F.col("recipient")) & result.isin("accepted", "bounced")).select(
        F.col("recipient").alias("email"), "report_id", "as_of", "detail", (result == "bounced").alias("bounced")
    )
    accepted = judged.where(~F.col("bounced")).groupBy("email").agg(F.max("report_id").alias("last_accepted"))
    # Only bounces after the last acceptance are left, so an address without any is fine.
    since = judged.where("bounced").join(accepted, "email", "left").where("last_accepted IS NULL OR report_id > last_accepted")
    failing = since.groupBy("email").agg(
        F.countDistinct("report_id").alias("bounces"),
        F.min_by("as_of", "report_id").alias("since"),
        F.max_by("detail", "report_id").alias("detail"),
    )
    accounts = user_accounts.select("user_id", "username", "email").join(failing, "email")
    seats = (
        roster.join(accounts.select("user_id"), "user_id", "left_semi")
        .join(enabled_projects(projects), "project_id", "left_semi")
        .select("project_id", "user_id")
        .distinct()
    )
    issues = statuses.where(is_open(F.col("query_status"))).select("project_id", F.col("assigned_user_id").alias("user_id"), "status_id")
    open_issues = issues.groupBy("project_id", "user_id").agg(F.count("*").alias("issues"))
    load = seats.join(open_issues, ["project_id", "user_id"], "left").groupBy("user_id").agg(
        F.count("*").alias("projects"), F.sum("issues").alias("issues")
    )
    return accounts.join(load, "user_id", "left").select(
        "user_id",
        "username",
        "email",
        "bounces",
        "since",
        "detail",
        F.coalesce("projects", F.lit(0)).cast("bigint").alias("projects"),
        F.coalesce("issues", F.lit(0)).cast("bigint").alias("open_issues"),
    )
