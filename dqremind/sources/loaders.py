"""Cleaning loaders: raw files in, a clean table and a quarantine table out.

Every loader reads with the declared schema and fails when the files lack a
column or store another type. Rows that cannot be used go to a quarantine
table with a reason instead of being dropped silently. Exact repeats
collapse to one row; a key whose rows differ is a conflict, and all of its
rows are quarantined, since there is no way to tell which one is right.

Exact repeats are removed first, merged map-side before any shuffle, so a
large group of copies never reaches one task; the remaining distinct
versions are then counted per key, those that are rejected for other reasons included.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqremind import schemas
from dqremind.operators.rules import parse_settings
from dqremind.sources.tables import read_declared


@dataclass(frozen=True)
class Loaded:
    """A cleaning loader's two results."""

    clean: DataFrame
    quarantine: DataFrame

    def combined(self) -> DataFrame:
        """Both results in one table, ``reason`` null for clean rows."""
        return self.clean.withColumn("reason", F.lit(None).cast("string")).unionByName(self.quarantine)


def _columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    reason = None
    for failed, name in checks:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def _split(
    df: DataFrame, cols: list[str], key: list[str] | None, checks: list[tuple[Column, str]]
) -> Loaded:
    """Quarantines rows failing ``checks`` and all rows of a key whose rows differ; collapses repeats."""
    flagged = df.withColumn("reason", _first_reason(checks)).select(*cols, "reason")
    # Repeats are merged map-side, so a key has only its distinct versions left when it is counted.
    distinct = flagged.dropDuplicates(cols)
    if key is not None:
        versions = F.count(F.lit(1)).over(Window.partitionBy(*key))
        conflict = F.when(F.col(key[0]).isNotNull() & (F.col("versions") > 1), F.lit("conflict"))
        distinct = distinct.withColumn("versions", versions).withColumn("reason", F.coalesce("reason", conflict))
    return Loaded(distinct.where("reason IS NULL").select(*cols), distinct.where("reason IS NOT NULL").select(*cols, "reason"))


def _missing(col: str) -> tuple[Column, str]:
    return F.col(col).isNull(), f"missing_{col}"


def clean_projects(raw: DataFrame) -> Loaded:
    """One row per project id; titles kept exactly as stored."""
    return _split(raw, _columns(schemas.PROJECTS), ["project_id"], [_missing("project_id"), _missing("enabled")])


def clean_statuses(raw: DataFrame) -> Loaded:
    """One row per issue; values kept as stored, status spellings not corrected."""
    return _split(raw, _columns(schemas.STATUSES), ["status_id"], [_missing("status_id"), _missing("project_id")])


def clean_resolutions(raw: DataFrame) -> Loaded:
    """One row per history entry; the response flag must be 0 or 1."""
    checks = [
        _missing("res_id"),
        _missing("status_id"),
        (~F.coalesce(F.col("response_requested").isin(0, 1), F.lit(False)), "bad_response_requested"),
    ]
    return _split(raw, schemas.RESOLUTION_COLUMNS, ["res_id"], checks)


def clean_user_accounts(raw: DataFrame) -> Loaded:
    """One row per account; usernames held by several accounts are ambiguous.

    Usernames are case-sensitive and kept as stored; addresses are kept as
    stored, empty and padded ones included.
    """
    cols = _columns(schemas.USER_ACCOUNTS)
    by_id = _split(raw, cols, ["user_id"], [_missing("user_id"), _missing("username")])
    # An account that is itself in conflict still holds its username.
    held = raw.where("user_id IS NOT NULL AND username IS NOT NULL").select("user_id", "username").distinct()
    holders = held.groupBy("username").agg(F.count("*").alias("holders"))
    marked = by_id.clean.join(holders, "username").select(*cols, "holders")
    ambiguous = marked.where(F.col("holders") > 1).select(*cols, F.lit("ambiguous_username").alias("reason"))
    clean = marked.where(F.col("holders") == 1).select(*cols)
    return Loaded(clean, by_id.quarantine.unionByName(ambiguous))


def clean_project_members(raw: DataFrame) -> Loaded:
    """One row per membership; usernames kept as stored, even without an account."""
    return _split(raw, _columns(schemas.PROJECT_MEMBERS), None, [_missing("project_id"), _missing("username")])


def clean_group_members(raw: DataFrame) -> Loaded:
    """One row per group and username; usernames kept as stored."""
    return _split(raw, _columns(schemas.GROUP_MEMBERS), None, [_missing("group_id"), _missing("username")])


def clean_project_settings(raw: DataFrame) -> Loaded:
    """Settings rows holding one JSON object, one per project."""
    parsed = parse_settings(raw)
    checks = [
        _missing("project_id"),
        (F.col("settings").isNull(), "null"),
        (F.col("doc").isNull(), "invalid_json"),
        (~F.col("parsed"), "not_object"),
    ]
    return _split(parsed, _columns(schemas.PROJECT_SETTINGS), ["project_id"], checks)


def clean_send_log(raw: DataFrame) -> Loaded:
    """Complete stamps of a known kind; owner rows use rule -1, group rows rules from 0."""
    cols = schemas.SEND_LOG_COLUMNS
    checks = [_missing(c) for c in cols] + [
        (~F.col("kind").isin("owner", "group"), "bad_kind"),
        ((F.col("kind") == "owner") & (F.col("rule_id") != -1), "bad_rule_id"),
        ((F.col("kind") == "group") & (F.col("rule_id") < 0), "bad_rule_id"),
    ]
    return _split(raw, cols, None, checks)


CLEANERS = {
    "projects": (schemas.PROJECTS, clean_projects),
    "statuses": (schemas.STATUSES, clean_statuses),
    "resolutions": (schemas.RESOLUTIONS, clean_resolutions),
    "user_accounts": (schemas.USER_ACCOUNTS, clean_user_accounts),
    "project_members": (schemas.PROJECT_MEMBERS, clean_project_members),
    "group_members": (schemas.GROUP_MEMBERS, clean_group_members),
    "project_settings": (schemas.PROJECT_SETTINGS, clean_project_settings),
    "send_log": (schemas.SEND_LOG, clean_send_log),
}


def load_table(spark: SparkSession, name: str, source: str, out_dir: str) -> Loaded:
    """Reads raw table ``name`` from ``source`` strictly and writes the clean and quarantined rows.

    Both land in one pass in ``out_dir/name``, partitioned by ``outcome``
    (``clean`` or ``quarantine``), overwritten so that a rerun replaces its
    own output. Returns the two parts as read back.
    """
    schema, cleaner = CLEANERS[name]
    loaded = cleaner(read_declared(spark, source, schema, strict=True))
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    path = os.path.join(out_dir, name)
    loaded.combined().withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored_schema = T.StructType(
        schema.fields + [T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())]
    )
    stored = spark.read.schema(stored_schema).parquet(path)
    cols = _columns(schema)
    return Loaded(
        stored.where(F.col("outcome") == "clean").select(*cols),
        stored.where(F.col("outcome") == "quarantine").select(*cols, "reason"),
    )
