"""Declared schemas of the tracker sources and of the published marts.

Sources are always read with these schemas, so a drifting file fails loudly
instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, TS, D, I, DBL, B = (
    T.StringType(), T.LongType(), T.TimestampType(), T.DateType(),
    T.IntegerType(), T.DoubleType(), T.BooleanType(),
)

ISSUES = _struct(
    ("id", L), ("key", S), ("project_key", S), ("issue_type", S), ("status", S),
    ("priority", S), ("summary", S), ("epic", S), ("assignee_key", S),
    ("reporter_key", S), ("components", T.ArrayType(L)), ("sprints", T.ArrayType(S)),
    ("labels", T.ArrayType(S)), ("created", TS), ("updated", TS), ("done", TS),
)

CHANGELOG = _struct(
    ("issue_id", L), ("change_id", L), ("author_key", S), ("field_id", S),
    ("from_string", S), ("to_string", S), ("created", TS), ("loaded_at", TS),
)

TRACKER_USERS = _struct(("key", S), ("name", S), ("email", S), ("active", B))

COMPONENTS = _struct(("id", L), ("name", S), ("project_key", S), ("archived", B))

SPRINTS = _struct(
    ("name", S), ("board", S), ("state", S), ("start_at", TS), ("end_at", TS),
    ("completed_at", TS), ("goal", S),
)

CALENDAR = _struct(("dt", D), ("day_type", S), ("start_week_dt", D), ("end_week_dt", D))

SOURCES = {
    "issues": ISSUES,
    "changelog": CHANGELOG,
    "tracker_users": TRACKER_USERS,
    "components": COMPONENTS,
    "sprints": SPRINTS,
    "calendar": CALENDAR,
}

STATS_DETAILED = _struct(
    ("key", S), ("epic", S), ("epic_name", S), ("issue_type", S), ("assignee", S),
    ("reporter", S), ("component", S), ("status", S), ("issue_created", D), ("done", D),
    ("sp", I), ("team", S), ("week_created", S), ("month_created", S),
    ("year_created", S), ("year_week_created", S), ("ct_days", DBL), ("lt_days", DBL),
    ("in_progress_days", DBL), ("in_review_days", DBL), ("reporter_review_days", DBL),
    ("to_do_days", DBL),
)

STATS_MEDIAN = _struct(
    ("team", S), ("issue_type", S), ("ct_days", DBL), ("in_progress_days", DBL),
    ("lt_days", DBL),
)

SALES_EFFICIENCY = _struct(
    ("year_created", S), ("month_created", S), ("load_type", S),
    ("in_progress_days", DBL), ("in_progress_days_month", DBL), ("percentage", DBL),
)

ISSUE_FACTS = _struct(
    ("key", S), ("epic", S), ("epic_name", S), ("issue_type", S), ("assignee", S),
    ("reporter", S), ("component", S), ("status", S), ("sprints", T.ArrayType(S)),
    ("labels", T.ArrayType(S)), ("issue_created", TS), ("done_or_now", TS), ("done", TS),
)

STATUS_TRANSITIONS = _struct(
    ("key", S), ("from_string", S), ("to_string", S), ("log_created", TS),
    ("rank", I), ("status_ended", TS),
)

SPRINT_ISSUES = _struct(
    ("key", S), ("status", S), ("done", TS), ("labels", T.ArrayType(S)),
    ("component_id", L), ("sprint", S), ("component_name", S),
)

MARTS = {
    "stats_detailed": STATS_DETAILED,
    "stats_median": STATS_MEDIAN,
    "sales_efficiency": SALES_EFFICIENCY,
}
