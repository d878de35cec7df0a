"""A nine-issue tracker extract with hand-derived expected marts.

All rows are made up for the tests. Each issue exercises one or more rules:
two components, re-entered statuses, a type override, half-even rounding,
positional sprint pairing, open issues, an issue without changes, the
look-back cutoff day, an issue without components, a canceled issue, unknown
component ids and an epic lookup.
"""

from __future__ import annotations

import datetime as dt

from flowmetrics import schemas
from flowmetrics.sources.tables import Tracker

AS_OF = dt.datetime(2024, 7, 1, 12, 0, tzinfo=dt.timezone.utc)


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


ISSUES = [
    # id, key, type, status, components, labels, sprints, created, done, epic, summary
    (1, "BC-1", "Ad-hoc", "Done", [1, 2], ["xl", "S"], ["Core.S9", "Core.S10"], "2024-03-01 00:00", "2024-03-11 00:00", "BC-9", None),
    (2, "BC-4286", "Задача", "Done", [1], ["m"], ["Core.S9", "Core.S10"], "2024-03-04 00:00", "2024-03-08 03:00", None, None),
    (3, "BC-3", "Подзадача", "In Progress", [1], ["Xl"], [], "2024-03-10 00:00", None, None, None),
    (4, "BC-4", "Ошибка", "In Progress", [2], [], [], "2024-04-01 00:00", None, None, None),
    (5, "BC-5", "Задача", "Done", [3], ["XS"], [], "2024-01-03 18:00", "2024-01-05 18:00", None, None),
    (6, "BC-6", "Задача", "Done", [], ["L"], ["Core.S10"], "2024-03-01 00:00", "2024-03-02 00:00", None, None),
    (7, "BC-7", "Задача", "Canceled", [3], [], ["Core.S10"], "2024-03-01 00:00", None, None, None),
    (8, "BC-8", "Новый отчет", "To Do", [4, 98, 99], [], [], "2024-06-30 12:00", None, None, None),
    (9, "BC-9", "Epic", "To Do", [3], [], [], "2024-01-01 00:00", None, None, "Platform"),
]

CHANGES = [
    # issue_id, field, from, to, created
    (1, "status", "Backlog", "To Do", "2024-03-02 00:00"),
    (1, "status", "To Do", "In Progress", "2024-03-03 00:00"),
    (1, "status", "In Progress", "Backlog", "2024-03-05 00:00"),
    (1, "status", "Backlog", "In Progress", "2024-03-06 00:00"),
    (1, "assignee", "Bo", "Ann", "2024-03-07 00:00"),
    (1, "status", "In Progress", "In Review", "2024-03-09 00:00"),
    (1, "status", "In Review", "Done", "2024-03-11 00:00"),
    (2, "status", "Backlog", "In Progress", "2024-03-05 00:00"),
    (2, "status", "In Progress", "Reporter Review", "2024-03-07 00:00"),
    (2, "status", "Reporter Review", "Done", "2024-03-08 03:00"),
    (3, "status", "Backlog", "In Progress", "2024-03-11 00:00"),
    (3, "status", "In Progress", "To Do", "2024-03-14 00:00"),
    (3, "status", "To Do", "In Progress", "2024-03-15 00:00"),
    (4, "status", "To Do", "In Progress", "2024-04-02 00:00"),
]


def tracker(spark) -> Tracker:
    issues = spark.createDataFrame(
        [
            (i, k, "BC", typ, st, "Medium", summ, epic, "u1", "u2", comps, sprints, labels,
             ts(created), ts(created), ts(done))
            for i, k, typ, st, comps, labels, sprints, created, done, epic, summ in ISSUES
        ],
        schemas.ISSUES,
    )
    changelog = spark.createDataFrame(
        [
            (iid, 100 + n, "u1", field, frm, to, ts(created), ts(created))
            for n, (iid, field, frm, to, created) in enumerate(CHANGES)
        ],
        schemas.CHANGELOG,
    )
    users = spark.createDataFrame([("u1", "Ann", None, True), ("u2", "Bo", None, True)], schemas.TRACKER_USERS)
    components = spark.createDataFrame(
        [(1, "SMB", "BC", False), (2, "Продажи", "BC", False), (3, "Core", "BC", False), (4, "Misc", "BC", False)],
        schemas.COMPONENTS,
    )
    sprints = spark.createDataFrame([], schemas.SPRINTS)
    calendar = spark.createDataFrame([], schemas.CALENDAR)
    return Tracker(issues, changelog, users, components, sprints, calendar)


# key, component, issue_type, epic_name, team, sp, year_week_created, ct, lt, in_progress, in_review, reporter_review, to_do
EXPECTED_DETAIL = [
    ("BC-1", "SMB", "Ad-hoc", "Platform", "sales", 8, "2024-08", 9.0, 10.0, 5.0, 2.0, None, 1.0),
    ("BC-1", "Продажи", "Ad-hoc", "Platform", "sales", 8, "2024-08", 9.0, 10.0, 5.0, 2.0, None, 1.0),
    ("BC-4286", "SMB", "Fail", None, "sales", 3, "2024-09", 3.12, 4.12, 2.0, None, 1.125, None),
    ("BC-3", "SMB", "Подзадача", None, "sales", None, "2024-10", 112.5, 113.5, 3.0, None, None, 1.0),
    ("BC-4", "Продажи", "Ошибка", None, "sales", None, "2024-13", None, 91.5, 0.0, None, None, None),
    ("BC-5", "Core", "Задача", None, "core", 1, "2024-00", None, 2.0, None, None, None, None),
    ("BC-8", "Misc", "Новый отчет", None, None, None, "2024-26", None, 1.0, None, None, None, None),
    ("BC-8", None, "Новый отчет", None, None, None, "2024-26", None, 1.0, None, None, None, None),
]

EXPECTED_MEDIAN = [
    ("sales", "Ad-hoc", 9.0, 5.0, 10.0),
    ("sales", "Задача", 3.12, 2.0, 4.12),
    ("sales", "Ошибка", None, 0.0, 91.5),
    ("sales", "Подзадача", 112.5, 3.0, 113.5),
]

EXPECTED_SALES = [
    ("2024", "03", "", 3.0, 15.0, 20.0),
    ("2024", "03", "Ad-hoc и выгрузки", 9.1, 15.0, 60.67),
    ("2024", "03", "Бизнесовая операционка", 0.9, 15.0, 6.0),
    ("2024", "03", "Техническая операционка", 2.0, 15.0, 13.33),
    ("2024", "04", "Техническая операционка", 0.0, 0.0, None),
]

EXPECTED_SPRINT = [
    ("BC-1", "Done", 2, "Продажи"),
    ("BC-4286", "Done", None, None),
    ("BC-6", "Done", None, None),
    ("BC-7", "Canceled", 3, "Core"),
]
