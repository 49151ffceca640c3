"""A small hand-written tracker whose reminder run is worked out by hand.

All names, addresses and comments are made up for the tests. The run is
evaluated at ``AS_OF`` with an empty send log.
"""

from __future__ import annotations

import datetime as dt
import json

from dqremind import schemas
from dqremind.sources.tables import TrackerTables

AS_OF = "2024-03-15 12:30:45"


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


PROJECTS = [(1, "Alpha", True), (2, "Beta", True), (3, "Gamma", False), (4, "Delta", True)]

USERS = [
    (1, "ana", "ana@example.org"),
    (2, "ben", "ben@example.org"),
    (3, "cy", None),
    (4, "dee", "dee@example.org"),
    (5, "eli", "eli@example.org"),
]

PROJECT_MEMBERS = [(1, "ana"), (1, "ben"), (1, "cy"), (1, "eli"), (2, "ana"), (3, "ana"), (4, "dee")]

GROUP_MEMBERS = [(10, "ben"), (10, "eli"), (10, "dee"), (11, "cy")]

# status_id, project_id, assigned_user_id, query_status
_ISSUES = [
    (101, 1, 1, "OPEN"),
    (102, 1, 1, "OPEN"),
    (103, 1, 2, "CLOSED"),
    (104, 1, 3, "OPEN"),
    (105, 1, 4, "OPEN"),
    (106, 1, None, "OPEN"),
    (107, 1, 5, "CLOSED"),
    (108, 1, 5, "open"),
    (201, 2, 1, "CLOSED"),
    (301, 3, 1, "OPEN"),
    (401, 4, 4, "OPEN"),
]
STATUSES = [(sid, pid, f"R{sid}", "weight", 1, 1, uid, qs) for sid, pid, uid, qs in _ISSUES]

RESOLUTIONS = [
    (1, 101, ts("2024-03-01 08:00:00"), 2, "OPEN", 1, None, "a < b & c"),
    (2, 102, ts("2024-03-01 08:00:00"), 1, "OPEN", 1, None, "first"),
    (3, 102, ts("2024-03-12 12:30:10"), 1, "OPEN", 1, None, "again"),
    (4, 103, ts("2024-03-02 08:00:00"), 2, "OPEN", 1, None, "check"),
    (5, 103, ts("2024-03-01 08:00:00"), 2, "CLOSED", 0, None, "done"),
    (6, 104, ts("2024-03-01 08:00:00"), 3, "OPEN", 0, None, "replied"),
    (7, 105, ts("2024-03-01 08:00:00"), 4, "OPEN", 1, None, "left"),
    (8, 106, ts("2024-03-12 12:29:59"), 5, "OPEN", 1, None, None),
    (9, 107, ts("2024-03-01 08:00:00"), 1, "CLOSED", 0, None, "done"),
    (10, 107, ts("2024-03-05 08:00:00"), 1, "OPEN", 1, None, "reopened"),
    (11, 301, ts("2024-03-01 08:00:00"), 1, "OPEN", 1, None, "ignored"),
]

SETTINGS = {
    1: {
        "self_send": [True],
        "self_frequency": [None],
        "self_hour": [None],
        "self_sent": None,
        "user": [["ana"], ["ben", None, "ben"], ["ana"], [None], ["ana"], ["ana"], [None, "", "0"]],
        "dag": [[], ["10"], [], [11], [], [], [None]],
        "days": ["3", "3", "", "0", "0", "0", "0"],
        "frequency": ["7", "1", "30", "1", "1", "1", "1"],
        "condition": ["1", "1", "2", "2", "2", None, "2"],
        "details": [True, True, False, False, False, False, False],
        "sent": [None, "2024-03-14 12:30", None, None, "2024-03-14 12:31", None, None],
    },
    2: {"self_send": True, "self_frequency": ["1"], "self_hour": ["25"], "self_sent": "2024-03-14 20:00"},
    3: {
        "self_send": [True],
        "self_frequency": ["1"],
        "self_hour": ["9"],
        "self_sent": None,
        "user": [["ana"]],
        "dag": [[]],
        "days": ["0"],
        "frequency": ["1"],
        "condition": ["2"],
        "details": [False],
        "sent": [None],
    },
    4: {"self_send": [True], "self_frequency": "1", "self_hour": ["9"], "self_sent": "2024-03-14 10:00"},
}


def settings_rows():
    return [(pid, json.dumps(doc)) for pid, doc in SETTINGS.items()]


def tables(spark, send_log=None, resolutions=None) -> TrackerTables:
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    return TrackerTables(
        projects=frame(PROJECTS, schemas.PROJECTS),
        user_accounts=frame(USERS, schemas.USER_ACCOUNTS),
        project_members=frame(PROJECT_MEMBERS, schemas.PROJECT_MEMBERS),
        group_members=frame(GROUP_MEMBERS, schemas.GROUP_MEMBERS),
        statuses=frame(STATUSES, schemas.STATUSES),
        resolutions=frame(resolutions if resolutions is not None else RESOLUTIONS, schemas.RESOLUTIONS),
        project_settings=frame(settings_rows(), schemas.PROJECT_SETTINGS),
        send_log=frame(send_log or [], schemas.SEND_LOG),
    )
