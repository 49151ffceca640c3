"""Issues, their history and each issue's latest history entry.

"Latest" always means the entry with the highest ``res_id``, never the
latest ``ts``: back-filled entries carry old times but new ids. The open and
response-requested tests are applied to that one entry only, after it has
been picked, so an issue closed by its last entry never looks open because
of an older entry.

Rows of ``resolutions`` that share a ``res_id`` are exact copies, so every
aggregate here is keyed so that copies cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqremind.functions import is_exactly
from dqremind.schemas import RESOLUTION_COLUMNS, STATUS_COLUMNS


def enabled_projects(projects: DataFrame) -> DataFrame:
    """Projects whose reminder module is switched on, titles exactly as stored."""
    return projects.where(F.coalesce(F.col("enabled"), F.lit(False))).select("project_id", "title")


def is_open(status: Column) -> Column:
    """An issue's own status is open only when it is exactly ``OPEN``."""
    return is_exactly(status, "OPEN")


def project_issues(statuses: DataFrame, projects: DataFrame) -> DataFrame:
    """Issues of enabled projects with ``is_open`` taken from the issue's own status."""
    enabled = enabled_projects(projects).select("project_id")
    return (
        statuses.join(enabled, "project_id", "left_semi")
        .select(*STATUS_COLUMNS, is_open(F.col("query_status")).alias("is_open"))
    )


def assigned_issues(issues: DataFrame) -> DataFrame:
    """Issues that have an assignee, whatever their status."""
    return issues.where(F.col("assigned_user_id").isNotNull())


def open_issues(issues: DataFrame) -> DataFrame:
    """Issues whose own status is open; their history is not consulted."""
    return issues.where(F.col("is_open"))


def project_history(resolutions: DataFrame, statuses: DataFrame, projects: DataFrame) -> DataFrame:
    """History entries of issues of enabled projects, each entry once."""
    issue_ids = project_issues(statuses, projects).select("status_id")
    kept = resolutions.join(issue_ids, "status_id", "left_semi")
    # Copies share res_id and therefore status_id; keying the de-duplication
    # on both reuses the join's partitioning on status_id.
    return kept.dropDuplicates(["status_id", "res_id"]).select(*RESOLUTION_COLUMNS)


def latest_resolution_id(resolutions: DataFrame) -> DataFrame:
    """Highest history entry id of every issue that has history."""
    return resolutions.groupBy("status_id").agg(F.max("res_id").alias("res_id"))


def latest_entries(resolutions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each issue's whole latest entry, restricted to ``columns``.

    One aggregation keyed by ``status_id``: ``max_by`` keeps the struct of the
    entry with the highest ``res_id``. It has a map-side partial step, so
    each issue's entries are reduced before the shuffle, and it also runs on
    a stream, where window functions are not allowed. Only the requested
    columns are packed, which keeps the shuffled rows narrow.
    """
    cols = list(columns or RESOLUTION_COLUMNS)
    if "status_id" not in cols:
        cols.insert(0, "status_id")
    if "res_id" not in cols:
        cols.append("res_id")
    packed = [c for c in cols if c != "status_id"]
    latest = resolutions.groupBy("status_id").agg(
        F.max_by(F.struct(*packed), "res_id").alias("latest")
    )
    return latest.select(
        *[F.col(c) if c == "status_id" else F.col(f"latest.{c}").alias(c) for c in cols]
    )


def latest_resolution(resolutions: DataFrame) -> DataFrame:
    """Every issue's latest history entry with all eight columns as stored."""
    return latest_entries(resolutions, RESOLUTION_COLUMNS)


def awaiting_flag(status: Column, requested: Column) -> Column:
    """A latest entry awaits a response when it is exactly ``OPEN`` and requests one."""
    return is_exactly(status, "OPEN") & F.coalesce(requested == F.lit(1), F.lit(False))


AWAITING_COLUMNS = ["status_id", "project_id", "res_id", "ts", "user_id", "comment"]


def awaiting_issues(resolutions: DataFrame, statuses: DataFrame, projects: DataFrame) -> DataFrame:
    """Issues of enabled projects whose latest entry is open and requests a response, without its comment.

    Comments make up most of the history. Only numbers and states go through the
    shuffle that finds each issue's latest entry.
    """
    latest = latest_entries(resolutions, ["status_id", "res_id", "ts", "user_id", "current_query_status", "response_requested"])
    waiting = latest.where(awaiting_flag(F.col("current_query_status"), F.col("response_requested")))
    issues = project_issues(statuses, projects).select("status_id", "project_id")
    return waiting.join(issues, "status_id").select(*[c for c in AWAITING_COLUMNS if c != "comment"])


def with_comments(entries: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Adds ``comment`` to different entries, given by ``status_id`` and ``res_id``."""
    key = ["status_id", "res_id"]
    wanted = resolutions.select(*key, "comment").join(entries.select(*key), key, "left_semi")
    return entries.join(wanted.dropDuplicates(key), key)


def awaiting_response(resolutions: DataFrame, statuses: DataFrame, projects: DataFrame) -> DataFrame:
    """Issues of enabled projects whose latest entry is open and requests a response."""
    waiting = awaiting_issues(resolutions, statuses, projects)
    return with_comments(waiting, resolutions).select(*AWAITING_COLUMNS)


def issue_status_snapshot(statuses: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Every issue's own state beside the state set by its latest entry."""
    latest = latest_entries(
        resolutions, ["status_id", "res_id", "current_query_status", "ts", "user_id", "response_requested"]
    )
    joined = statuses.select("status_id", "project_id", "query_status").join(latest, "status_id", "left")
    has_history = F.col("res_id").isNotNull()
    header_open = is_open(F.col("query_status"))
    latest_open = is_exactly(F.col("current_query_status"), "OPEN")
    return joined.select(
        "status_id",
        "project_id",
        "query_status",
        header_open.alias("header_open"),
        F.col("res_id").alias("latest_res_id"),
        F.col("current_query_status").alias("latest_status"),
        F.col("ts").alias("latest_ts"),
        F.col("user_id").alias("latest_user_id"),
        (has_history & awaiting_flag(F.col("current_query_status"), F.col("response_requested"))).alias(
            "awaiting"
        ),
        (has_history & (header_open != latest_open)).alias("disagree"),
    )


def status_drift(statuses: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Issues whose own status differs, exactly, from their latest entry's state."""
    latest = latest_entries(resolutions, ["status_id", "res_id", "current_query_status"])
    joined = statuses.select("status_id", "project_id", "query_status").join(latest, "status_id")
    return joined.where(~F.col("query_status").eqNullSafe(F.col("current_query_status"))).select(
        "status_id",
        "project_id",
        "query_status",
        F.col("current_query_status").alias("latest_status"),
        F.col("res_id").alias("latest_res_id"),
    )


def orphan_history(resolutions: DataFrame, statuses: DataFrame) -> DataFrame:
    """History entries whose issue is missing from the issue table, each once."""
    orphans = resolutions.join(statuses.select("status_id"), "status_id", "left_anti")
    return orphans.dropDuplicates(["status_id", "res_id"]).select(*RESOLUTION_COLUMNS)
