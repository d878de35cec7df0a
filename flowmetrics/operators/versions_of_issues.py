"""Every issue as a table of versions: which status, priority, assignee and summary it had when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.operators.issues import spread_nulls
from flowmetrics.operators.sequence import HOT_ROWS, by_heat, filled_forward, with_neighbours
from flowmetrics.operators.transitions import unique_items

FIELDS = ["status", "priority", "assignee", "summary"]
# Stands before every change: what held from the beginning.
_BEGINNING = "0001-01-02 00:00:00"


def _states(issues: DataFrame, changelog: DataFrame, users: DataFrame) -> DataFrame:
    """(issue_id, at, one struct per field): what each instant of change set, and what held before the first.

    A struct holds the value, which may be NULL; a field the instant did not change has no struct.
    """
    items = unique_items(
        changelog.where(F.col("field_id").isin(FIELDS)),
        ["issue_id", "change_id", "field_id", "from_string", "to_string", "created"],
    )

    def of(field: str, value: str):
        return F.when(F.col("field_id") == field, F.struct(F.col(value).alias("value")))

    def order(field: str, *by: str):
        return F.when(F.col("field_id") == field, F.struct(*by))

    changed = items.groupBy("issue_id", F.col("created").alias("at")).agg(
        *[F.max_by(of(f, "to_string"), order(f, "change_id")).alias(f) for f in FIELDS]
    )
    first = items.groupBy(F.col("issue_id").alias("id")).agg(
        *[F.min_by(of(f, "from_string"), order(f, "created", "change_id")).alias(f"_first_{f}") for f in FIELDS]
    )
    names = users.select(F.col("key").alias("_user"), F.col("name").alias("assignee"))
    stored = issues.select("id", "status", "priority", "summary", "assignee_key").join(
        names, spread_nulls(F.col("assignee_key"), F.col("id")) == F.col("_user"), "left"
    )
    beginning = stored.join(first, "id", "left").select(
        F.col("id").alias("issue_id"), F.lit(_BEGINNING).cast("timestamp").alias("at"),
        *[F.coalesce(f"_first_{f}", F.struct(F.col(f).alias("value"))).alias(f) for f in FIELDS],
    )
    return changed.unionByName(beginning)


def issue_versions(
    issues: DataFrame, changelog: DataFrame, users: DataFrame, *, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """One row per longest stretch in which an issue's status, priority, assignee and summary stay the same.

    Versions start with the issue's creation and leave no gap; the last one is open. Changes
    dated before the creation count as made by then. Issues with very long histories are
    worked on day by day.
    """

    def versions(states: DataFrame, bucketed: bool) -> DataFrame:
        held = filled_forward(states, ["issue_id"], "at", FIELDS, bucketed=bucketed)
        spans = with_neighbours(held, ["issue_id"], "at", seq=None, bucketed=bucketed)
        lasting = spans.where(F.col("next_at").isNull() | (F.col("next_at") > F.col("_created"))).select(
            "issue_id", "key", F.greatest("at", "_created").alias("valid_from"), *[F.col(f)["value"].alias(f) for f in FIELDS]
        )
        beside = with_neighbours(
            lasting, ["issue_id"], "valid_from", carry=FIELDS, following=False, preceding=True, bucketed=bucketed
        )
        differs = reduce(lambda a, b: a | b, (~F.col(f).eqNullSafe(F.col(f"prev_{f}")) for f in FIELDS))
        changed = beside.where((F.col("seq") == 1) | differs).select("issue_id", "key", "valid_from", *FIELDS)
        return with_neighbours(changed, ["issue_id"], "valid_from", seq="version", bucketed=bucketed)

    scope = issues.select(F.col("id").alias("issue_id"), "key", F.col("created").alias("_created"))
    counted = changelog.where(F.col("field_id").isin(FIELDS)).select("issue_id")
    found = by_heat(_states(issues, changelog, users), ["issue_id"], versions, hot_rows, counted, scope)
    return found.select(
        F.col("issue_id").alias("id"), "key", "version", *FIELDS, "valid_from", F.col("next_valid_from").alias("valid_to")
    )
