"""State that one run writes and later runs start from."""

import json
import os
from dqremind.operators.rules import with_send_times
from dqremind.plans import run as runs


def test_new_times_go_into_the_settings_and_all_else_stays(spark):
    rich = {"self_sent": "old", "frequency": ["1", "7", ""], "sent": [None, "2020-01-01 00:00"], "note": {"a": [1, 2.5, None, True]}}
    rows = [(1, json.dumps(rich)), (2, '{"self_sent":  "n/a"}'), (3, '{"cut'), (4, None)]
    store = spark.createDataFrame(rows, "project_id long, settings string")
    new = [(1, "owner", -1, "2026-07-01 12:00:00"), (1, "group", 0, "2026-07-01 12:30:00")]
    times = spark.createDataFrame(new, "project_id long, kind string, rule_id int, sent string").selectExpr(
        "project_id", "kind", "rule_id", "cast(sent as timestamp_ntz) as sent"
    )
    got = {r.project_id: r for r in with_send_times(store, times).collect()}
    assert got[1].self_sent == "2026-07-01 12:00"
    assert got[1].sent == ["2026-07-01 12:30", "2020-01-01 00:00", None]
    assert json.loads(got[1].settings) == rich | {"self_sent": got[1].self_sent, "sent": got[1].sent}
    assert (got[2].self_sent, got[2].sent, got[2].settings) == ("n/a", [], rows[1][1])
    assert (got[3].self_sent, got[3].sent, got[3].settings) == (None, None, '{"cut')
    assert (got[4].self_sent, got[4].sent, got[4].settings) == (None, None, None)
