"""Data-quality checks of the issue snapshot and a summary of broken rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.operators.changelog import quarantine_reason
from flowmetrics.operators.transitions import STATUS_FIELD
from flowmetrics.rules import Rules

DAY = 86_400_000_000


def size_conflict(labels, rules: Rules):
    """Labels hold whole-label sizes worth different points."""
    mapping = F.create_map(
        *[x for spellings, pts in rules.size_points for s in spellings for x in (F.lit(s), F.lit(pts))]
    )
    points = F.transform(
        F.filter(labels, lambda l: l.isin([s for spellings, _ in rules.size_points for s in spellings])),
        lambda l: F.try_element_at(mapping, l),
    )
    return F.coalesce(F.size(F.array_distinct(points)) > 1, F.lit(False))


def issue_validation(issues: DataFrame, components: DataFrame, users: DataFrame, rules: Rules) -> DataFrame:
    """(id, key, rule) for every rule each issue breaks."""
    base = issues.select(
        "id", "key", "status", "issue_type", "done", "created", "labels", "epic", "assignee_key", "components"
    )
    known = list(rules.known_statuses)
    local = F.array_compact(
        F.array(
            F.when(F.col("status").isNull(), F.lit("null_status")),
            F.when(F.col("issue_type").isNull(), F.lit("null_type")),
            F.when(F.col("status").isNotNull() & ~F.col("status").isin(known), F.lit("odd_status")),
            F.when(F.col("done") < F.col("created"), F.lit("done_before_created")),
            F.when(size_conflict(F.col("labels"), rules), F.lit("size_conflict")),
        )
    )
    row_rules = base.select("id", "key", F.explode(local).alias("rule"))

    comp_ids = components.select(F.col("id").alias("_cid"), F.lit(True).alias("_known"))
    bad_component = (
        base.select("id", "key", F.explode("components").alias("_cid"))
        .join(comp_ids, "_cid", "left")
        .where(F.col("_known").isNull())
        .select("id", "key")
        .distinct()
        .withColumn("rule", F.lit("unknown_component"))
    )
    keys = issues.select(F.col("key").alias("epic"))
    bad_epic = (
        base.where(F.col("epic").isNotNull())
        .join(keys, "epic", "left_anti")
        .select("id", "key", F.lit("unknown_epic").alias("rule"))
    )
    user_keys = users.select(F.col("key").alias("assignee_key"))
    bad_assignee = (
        base.where(F.col("assignee_key").isNotNull())
        .join(user_keys, "assignee_key", "left_anti")
        .select("id", "key", F.lit("unknown_assignee").alias("rule"))
    )
    return reduce(DataFrame.unionByName, [row_rules, bad_component, bad_epic, bad_assignee])


def change_rule_counts(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Change items per broken rule, repeated deliveries and late items, from one pass over the log.

    Values are carried for status changes only, the one field whose values are checked.
    """
    is_status = F.col("field_id") == F.lit(STATUS_FIELD)
    values = [F.when(is_status, F.col(c)).alias(c) for c in ("from_string", "to_string")]
    first = F.min_by(F.struct("issue_id", "created", "loaded_at", *values), F.col("loaded_at"))
    items = changelog.groupBy("change_id", "field_id").agg(first.alias("_item"), F.count(F.lit(1)).alias("_times"))
    owners = issues.select(F.col("id").alias("issue_id"), F.col("created").alias("_issue_created"))
    late = (F.unix_micros("loaded_at") - F.unix_micros("created")) > DAY
    found = F.array(
        F.struct(quarantine_reason(rules).alias("rule"), F.lit(1).cast("long").alias("n")),
        F.struct(F.lit("repeated").alias("rule"), (F.col("_times") - 1).alias("n")),
        F.struct(F.lit("late").alias("rule"), late.cast("long").alias("n")),
    )
    return (
        items.select("field_id", "_item.*", "_times").join(owners, "issue_id", "left")
        .select(F.inline(found)).where(F.col("rule").isNotNull() & (F.col("n") > 0))
        .groupBy("rule").agg(F.sum("n").alias("rows"))
        .select(F.lit("changelog").alias("table_name"), "rule", "rows")
    )


def data_quality_summary(
    issues: DataFrame, changelog: DataFrame, components: DataFrame, users: DataFrame, rules: Rules
) -> DataFrame:
    """Counts of broken rules per source table; zero counts are left out."""
    issue_rules = (
        issue_validation(issues, components, users, rules)
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("issues").alias("table_name"), "rule", "rows")
    )
    out = issue_rules.unionByName(change_rule_counts(issues, changelog, rules))
    return out.where(F.col("rows") > 0)
