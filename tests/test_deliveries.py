"""Reports of the mail system and what follows from them. All addresses and reports are made up for the tests."""

import json
import os

from dqremind import schemas
from dqremind.operators import delivery
from dqremind.operators.rules import (
    normalize_group_rules,
    normalize_owner_rules,
    rule_last_sent,
    unpack_group_rules,
    unpack_owner_rules,
    without_send_times,
)

from .handmade import ts

RUN = ts("2026-01-01 08:00:00")


def _reports(spark, rows):
    """Reports of one send, from (report_id, recipient, result)."""
    full = [(i, RUN, 1, "group", 0, who, result, None, f"note {i}") for i, who, result in rows]
    return spark.createDataFrame(full, schemas.DELIVERY_REPORTS)


def _state(spark, rows):
    (row,) = delivery.delivery_outcomes(spark.createDataFrame([], schemas.SEND_LOG), _reports(spark, rows)).collect()
    return row.recipients, row.accepted, row.bounced, row.pending, row.state


def test_the_last_report_to_a_recipient_holds(spark):
    assert _state(spark, [(2, "a@x", "BOUNCED"), (1, "a@x", "accepted"), (2, "a@x", "BOUNCED")]) == (1, 0, 1, 0, "failed")
    assert _state(spark, [(1, "a@x", "bounced"), (2, "b@x", None)]) == (2, 0, 1, 1, "pending")
    assert _state(spark, [(1, "a@x", "bounced"), (2, "b@x", "Accepted"), (3, "", "lost")]) == (3, 1, 1, 1, "reached")
    assert _state(spark, [(1, None, "accepted")]) == (0, 0, 0, 0, "no_report")


def test_stored_times_are_taken_out_and_all_else_stays(spark):
    rich = {"self_sent": ["2026-01-01 08:00"], "sent": ["2026-01-01 08:00", None, "2025-12-01 08:00"], "note": {"a": [1, None]}}
    rows = [(1, json.dumps(rich)), (2, '{"self_sent":  "n/a"}'), (3, '{"cut')]
    store = spark.createDataFrame(rows, schemas.PROJECT_SETTINGS)
    rules = spark.createDataFrame([(1, "owner", -1), (1, "group", 0), (3, "group", 0)], "project_id long, kind string, rule_id int")
    got = {r.project_id: r.settings for r in without_send_times(store, rules).collect()}
    assert json.loads(got.pop(1)) == {"sent": [None, None, "2025-12-01 08:00"], "note": {"a": [1, None]}}
    assert got == dict(rows[1:])
