"""The hand-written tracker's run, checked against results worked out by hand."""

import datetime as dt

import pytest

from dqremind.plans.reminders import ReminderRun
from tests import handmade


@pytest.fixture(scope="module")
def run(spark):
    return ReminderRun(handmade.tables(spark), handmade.AS_OF)


def keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_awaiting_issues(run):
    assert keys(run.awaiting, "status_id") == [(101,), (102,), (105,), (106,), (107,)]


def test_overdue_matches(run):
    got = keys(run.overdue, "rule_id", "status_id")
    assert got == [(0, 107), (1, 101), (1, 106), (2, 101), (2, 102), (2, 106), (2, 107),
                   (3, 101), (3, 102), (3, 106), (3, 107)]


def test_outbox(run):
    got = keys(run.outbox, "project_id", "kind", "rule_id", "username", "recipient")
    assert got == [
        (1, "group", 0, "ana", "ana@example.org"),
        (1, "group", 1, "ben", "ben@example.org"),
        (1, "group", 1, "eli", "eli@example.org"),
        (1, "group", 2, "ana", "ana@example.org"),
        (1, "owner", -1, "ana", "ana@example.org"),
    ]


def test_undeliverable(run):
    # A person off the roster has no id in the project (group path, known by
    # name) or no username there (owner path, known by id).
    got = keys(run.undeliverable, "project_id", "kind", "rule_id", "user_id", "username", "reason")
    assert got == [
        (1, "group", 1, None, "dee", "not_member"),
        (1, "group", 3, 3, "cy", "no_email"),
        (1, "owner", -1, 3, "cy", "no_email"),
        (1, "owner", -1, 4, None, "not_member"),
    ]


def test_state_updates(run):
    got = keys(run.state_updates, "project_id", "kind", "rule_id", "sent")
    hour = dt.datetime(2024, 3, 15, 12, 0)
    minute = dt.datetime(2024, 3, 15, 12, 30)
    assert got == [
        (1, "group", 0, minute),
        (1, "group", 1, minute),
        (1, "group", 2, minute),
        (1, "owner", -1, hour),
        (2, "owner", -1, hour),
    ]


def test_detail_body_is_escaped_and_ordered(run):
    bodies = {(r.rule_id, r.username): r.body for r in run.group_outbox.collect()}
    body = bodies[(1, "ben")]
    assert body == bodies[(1, "eli")]
    assert "a &lt; b &amp; c" in body
    assert body.index("<td>R101</td>") < body.index("<td>R106</td>")
    assert "<th>Record</th><th>Field</th><th>Event</th><th>Instance</th><th>Comment</th>" in body
    assert "<table" not in bodies[(2, "ana")]
    assert 'href="https://tracker.example.org/issues?pid=1&amp;status=OPEN">Alpha</a>' in body


def test_a_minute_later_only_rule_4_sends(spark):
    first = ReminderRun(handmade.tables(spark), handmade.AS_OF)
    log = [tuple(r) for r in first.state_updates.collect()]
    later = ReminderRun(handmade.tables(spark, send_log=log), "2024-03-15 12:31:45")
    # Rule 3 reached nobody, so it kept its old state and is still due.
    assert keys(later.due_group, "project_id", "rule_id") == [(1, 3), (1, 4)]
    assert keys(later.outbox, "project_id", "kind", "rule_id", "username") == [(1, "group", 4, "ana")]


def test_retry_with_same_as_of_ignores_its_own_stamps(spark):
    first = ReminderRun(handmade.tables(spark), handmade.AS_OF)
    log = [tuple(r) for r in first.state_updates.collect()]
    again = ReminderRun(handmade.tables(spark, send_log=log), handmade.AS_OF)
    cols = ["project_id", "kind", "rule_id", "username", "body"]
    assert keys(again.outbox, *cols) == keys(first.outbox, *cols)
