"""Change-log operators: deduplication, validation, lateness, field history,
reconciliation with the issue snapshot, and who makes the changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions import time as tm
from flowmetrics.operators.sequence import by_heat, with_neighbours
from flowmetrics.operators.transitions import STATUS_FIELD, status_rows, unique_items
from flowmetrics.rules import Rules

CHANGELOG_COLUMNS = [
    "issue_id", "change_id", "author_key", "field_id", "from_string", "to_string", "created", "loaded_at",
]

HOUR = tm.MICROS_PER_HOUR
DAY = tm.MICROS_PER_DAY


def changelog_dedup(changelog: DataFrame) -> DataFrame:
    """One row per change item, values of its first delivery."""
    return unique_items(changelog).select(*CHANGELOG_COLUMNS)


def quarantine_reason(rules: Rules):
    """First rule a deduplicated change item breaks, or NULL; needs ``_issue_created``."""
    known = list(rules.known_statuses)
    is_status = F.col("field_id") == F.lit(STATUS_FIELD)
    return (
        F.when(F.col("_issue_created").isNull(), F.lit("orphan"))
        .when(F.col("created") < F.col("_issue_created"), F.lit("before_created"))
        .when(is_status & (F.col("from_string").isNull() | F.col("to_string").isNull()), F.lit("null_value"))
        .when(is_status & (~F.col("from_string").isin(known) | ~F.col("to_string").isin(known)), F.lit("unknown_status"))
    )


def classify_changes(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicated change items with a ``reason`` column, NULL for clean items."""
    owners = issues.select(F.col("id").alias("issue_id"), F.col("created").alias("_issue_created"))
    items = changelog_dedup(changelog).join(owners, "issue_id", "left")
    return items.withColumn("reason", quarantine_reason(rules)).select(*CHANGELOG_COLUMNS, "reason")


def split_changes(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean items unchanged, quarantined items with their reason) from :func:`classify_changes`."""
    clean = classified.where(F.col("reason").isNull()).select(*CHANGELOG_COLUMNS)
    quarantined = classified.where(F.col("reason").isNotNull()).select("change_id", "field_id", "issue_id", "reason")
    return clean, quarantined


def late_arrivals(changelog: DataFrame) -> DataFrame:
    """Per UTC month of the change: items and how many arrived later than 1 h, 1 d, 7 d."""
    items = unique_items(changelog, ["created", "loaded_at"]).select(
        tm.month_label("created").alias("month"), tm.micros_between("loaded_at", "created").alias("_late")
    )
    return items.groupBy("month").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("_late") > HOUR).alias("late_1h"),
        F.count_if(F.col("_late") > DAY).alias("late_1d"),
        F.count_if(F.col("_late") > 7 * DAY).alias("late_7d"),
        (F.max("_late") / F.lit(float(HOUR))).alias("max_lateness_hours"),
    )


def field_history(changelog: DataFrame) -> DataFrame:
    """Validity interval of every field value of every issue, from deduplicated items."""
    items = changelog_dedup(changelog)
    entity = ["issue_id", "field_id"]
    ordered = by_heat(
        items, entity,
        lambda part, bucketed: with_neighbours(part, entity, "created", ["change_id"], bucketed=bucketed),
        counted=changelog.select(*entity),
    )
    return ordered.select(
        "issue_id", "field_id", "seq", "change_id", F.col("to_string").alias("value"),
        F.col("from_string").alias("previous"), F.col("created").alias("valid_from"),
        F.col("next_created").alias("valid_to"), F.col("next_created").isNull().alias("is_current"),
    )


def last_status_items(changelog: DataFrame) -> DataFrame:
    """Per issue, its last status item by (created, change_id): log_status, last_change_at."""
    items = unique_items(status_rows(changelog))
    last = F.max(F.struct("created", "change_id", "to_string"))
    return items.groupBy("issue_id").agg(last.alias("_last")).select(
        "issue_id", F.col("_last.to_string").alias("log_status"), F.col("_last.created").alias("last_change_at")
    )


def status_reconciliation(issues: DataFrame, changelog: DataFrame) -> DataFrame:
    """Issues whose stored status differs from the last status in their history."""
    last = last_status_items(changelog)
    joined = issues.select(F.col("id").alias("issue_id"), "key", "status").join(last, "issue_id", "inner")
    return joined.where(~F.col("status").eqNullSafe(F.col("log_status"))).select(
        F.col("issue_id").alias("id"), "key", F.col("status").alias("stored_status"), "log_status", "last_change_at"
    )


def status_as_of(issues: DataFrame, changelog: DataFrame, at: datetime) -> DataFrame:
    """Each issue's status at instant ``at``, rebuilt from its status history.

    Last change at or before ``at``; before the first change, that change's
    from_string; with no change at all, the stored status.
    """
    at_ts = tm.instant(at)
    items = unique_items(status_rows(changelog))
    per_issue = items.groupBy("issue_id").agg(
        F.max(F.when(F.col("created") <= at_ts, F.struct("created", "change_id", "to_string"))).alias("_last"),
        F.min(F.struct("created", "change_id", "from_string")).alias("_first"),
    )
    existing = issues.where(F.col("created") <= at_ts).select(F.col("id").alias("issue_id"), "key", "status")
    joined = existing.join(per_issue, "issue_id", "left")
    status_at = (
        F.when(F.col("_last").isNotNull(), F.col("_last.to_string"))
        .when(F.col("_first").isNotNull(), F.col("_first.from_string"))
        .otherwise(F.col("status"))
    )
    return joined.select(F.col("issue_id").alias("id"), "key", status_at.alias("status_at"))


def _owned_items(issues: DataFrame, changelog: DataFrame) -> DataFrame:
    owners = issues.select(F.col("id").alias("issue_id"), "project_key")
    return unique_items(changelog, ["issue_id", "author_key", "created"]).join(owners, "issue_id", "inner").withColumn(
        "month", tm.month_label("created")
    )


def change_authors_monthly(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Changes per project and month: automation, system and distinct human authors."""
    bot = F.lit(rules.automation_user)
    items = _owned_items(issues, changelog)
    return items.groupBy("project_key", "month").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("author_key") == bot).alias("automation"),
        F.count_if(F.col("author_key").isNull()).alias("system"),
        F.count_distinct(F.when(F.col("author_key") != bot, F.col("author_key"))).alias("authors"),
    )


def distinct_contributors_approx(issues: DataFrame, changelog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact change counts and HyperLogLog++ distinct authors per project and month."""
    items = _owned_items(issues, changelog).where(F.col("author_key").isNotNull())
    return items.groupBy("project_key", "month").agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("author_key", rsd).alias("authors_approx"),
    )
