"""Declared schemas of the input tables and of the run's outputs.

Tables are always read with these schemas, never inferred, so a file with
another layout fails early instead of producing silent nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROJECTS = T.StructType(
    [
        T.StructField("project_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

USER_ACCOUNTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

PROJECT_MEMBERS = T.StructType(
    [
        T.StructField("project_id", T.LongType()),
        T.StructField("username", T.StringType()),
    ]
)

GROUP_MEMBERS = T.StructType(
    [
        T.StructField("group_id", T.LongType()),
        T.StructField("username", T.StringType()),
    ]
)

STATUSES = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("instance", T.IntegerType()),
        T.StructField("assigned_user_id", T.LongType()),
        T.StructField("query_status", T.StringType()),
    ]
)

RESOLUTIONS = T.StructType(
    [
        T.StructField("res_id", T.LongType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("current_query_status", T.StringType()),
        T.StructField("response_requested", T.IntegerType()),
        T.StructField("response", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

PROJECT_SETTINGS = T.StructType(
    [
        T.StructField("project_id", T.LongType()),
        T.StructField("settings", T.StringType()),
    ]
)

SEND_LOG = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("sent", T.TimestampNTZType()),
    ]
)

# What the mail system says about sent messages; only the delivery jobs read it.
DELIVERY_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("reported", T.TimestampNTZType()),
        T.StructField("detail", T.StringType()),
    ]
)

OUTBOX = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("username", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

UNDELIVERABLE = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

INPUT_TABLES = {
    "projects": PROJECTS,
    "user_accounts": USER_ACCOUNTS,
    "project_members": PROJECT_MEMBERS,
    "group_members": GROUP_MEMBERS,
    "statuses": STATUSES,
    "resolutions": RESOLUTIONS,
    "project_settings": PROJECT_SETTINGS,
    "send_log": SEND_LOG,
}

OUTBOX_COLUMNS = [f.name for f in OUTBOX.fields]
UNDELIVERABLE_COLUMNS = [f.name for f in UNDELIVERABLE.fields]
SEND_LOG_COLUMNS = [f.name for f in SEND_LOG.fields]
RESOLUTION_COLUMNS = [f.name for f in RESOLUTIONS.fields]
STATUS_COLUMNS = [f.name for f in STATUSES.fields]

# Tables kept by the streaming jobs.
AWAITING_CHANGES = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("res_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("awaiting", T.BooleanType()),
    ]
)

ISSUE_DAYS = T.StructType(
    [
        T.StructField("project_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("entries", T.LongType()),
    ]
)

DAILY_ACTIVITY = T.StructType(
    [
        T.StructField("project_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("entries", T.LongType()),
        T.StructField("issues", T.LongType()),
    ]
)

SEND_STATE = T.StructType(
    [
        T.StructField("project_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("last_as_of", T.TimestampNTZType()),
        T.StructField("sent", T.TimestampNTZType()),
    ]
)

LATEST_STORE = T.StructType(RESOLUTIONS.fields + [T.StructField("bucket", T.IntegerType())])

# The settings store as runs write it back, one partition per run.
SAVED_SETTINGS = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("self_sent", T.StringType()),
        T.StructField("sent", T.ArrayType(T.StringType())),
        T.StructField("settings", T.StringType()),
    ]
)

# The last send of every rule, one partition per run.
RULE_STATE = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("last_as_of", T.TimestampNTZType()),
        T.StructField("sent", T.TimestampNTZType()),
    ]
)
