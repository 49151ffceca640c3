"""What runs write, what a later session finds, and which rows the loaders reject."""

import os

from pyspark.sql import functions as F

from dqremind import schemas
from dqremind.functions import plus_days, ts_literal
from dqremind.operators import stats
from dqremind.operators.rules import unpack_owner_rules
from dqremind.sources import loaders


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_history_is_dealt_to_more_tasks_as_it_grows(spark, monkeypatch):
    monkeypatch.setattr(stats, "TASK_ROWS", 100)
    day = "timestamp_ntz'2026-06-01 00:00:00' + make_interval(0, 0, 0, cast(id % 9 as int))"
    columns = ["id AS res_id", "id % 500 AS status_id", "id % 7 AS user_id", f"{day} AS ts", "'OPEN' AS current_query_status", "1 AS response_requested"]
    entries = spark.range(5000).selectExpr(*columns)
    issues = spark.range(500).selectExpr("id AS status_id", "id % 3 AS project_id", "id AS assigned_user_id")
    dealt = stats.by_issue(entries)
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 600
    assert dealt.select("status_id", F.spark_partition_id()).distinct().count() == 500
    got = stats.author_activity(entries.union(entries.limit(50)), issues)
    plain = entries.join(issues, "status_id").groupBy("project_id", "user_id").agg(
        F.count("*"), F.countDistinct("status_id"), F.sum("response_requested"), F.max("ts")
    )
    assert _rows(got) == _rows(plain)


def test_days_beyond_a_million_are_exact(spark):
    row = spark.range(1).select(plus_days(ts_literal("2026-01-01 00:00:00"), F.lit(2_000_000)).cast("string"), plus_days(ts_literal("2026-01-01 00:00:00"), F.lit(2_147_483_647)).isNotNull())
    assert row.first()[0].startswith("+7501-") or row.first()[0].startswith("7501-")
    assert row.first()[1]


def test_all_rows_of_a_conflict_are_rejected(spark):
    # Settings made up for the test, some of them deliberately damaged.
    rows = [(1, '{"a":1}'), (1, '{"a":1}'), (2, '{"a":1}'), (2, "{"), (3, '{"a":1} x'), (4, None), (None, "{}"), (5, "[1]"), (6, '{"a":1}'), (6, '{"a":2}')]
    loaded = loaders.clean_project_settings(spark.createDataFrame(rows, schemas.PROJECT_SETTINGS))
    assert _rows(loaded.clean) == [(1, '{"a":1}')]
    assert {(r.project_id, r.settings): r.reason for r in loaded.quarantine.collect()} == {
        (2, '{"a":1}'): "conflict", (2, "{"): "invalid_json", (3, '{"a":1} x'): "invalid_json", (4, None): "null",
        (None, "{}"): "missing_project_id", (5, "[1]"): "not_object", (6, '{"a":1}'): "conflict", (6, '{"a":2}'): "conflict",
    }


def test_owner_switch_takes_booleans_only(spark):
    values = ["true", "[true]", "false", '"true"', "1", "[1]", '["yes"]', "null", "[true,true]"]
    rows = [(i, f'{{"self_send":{v}}}') for i, v in enumerate(values)]
    on = unpack_owner_rules(spark.createDataFrame(rows, schemas.PROJECT_SETTINGS)).where("switch")
    assert sorted(r.project_id for r in on.collect()) == [0, 1, 8]
