"""Whole issues, each with its history, for archives and hand-overs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY = ["res_id", "ts", "author", "current_query_status", "response_requested", "response", "comment"]


def issue_threads(statuses: DataFrame, resolutions: DataFrame, projects: DataFrame, user_accounts: DataFrame) -> DataFrame:
    """Every issue as one row, with all its history entries by ``res_id``, each once.

    Texts stay as stored. An issue without history has an empty list. One row holds an issue's
    whole history, so the longest history has to fit into a task's memory.
    """
    accounts = user_accounts.select("user_id", "username")
    signed = resolutions.join(accounts.withColumnRenamed("username", "author"), "user_id", "left")
    entries = signed.groupBy("status_id").agg(F.array_sort(F.collect_set(F.struct(*ENTRY))).alias("entries"))
    owners = accounts.select(F.col("user_id").alias("assigned_user_id"), F.col("username").alias("owner"))
    none = F.array().cast(entries.schema["entries"].dataType)
    return (
        statuses.join(projects.select("project_id", "title"), "project_id", "left")
        .join(owners, "assigned_user_id", "left")
        .join(entries, "status_id", "left")
        .select(
            "status_id", "project_id", "title", "record", "field_name", "event_id", "instance", "query_status", "owner",
            F.coalesce("entries", none).alias("entries"),
        )
    )


def write_archive(threads: DataFrame, path: str) -> None:
    """Writes a folder per project. A project with many issues is written by several tasks."""
    threads.repartitionByRange("project_id", "status_id").write.mode("overwrite").partitionBy("project_id").parquet(path)
