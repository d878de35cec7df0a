"""Issue-level operators: scope, resolved facts, sizes, labels, teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions import labels as lab
from flowmetrics.functions import time as tm
from flowmetrics.rules import Rules


def scope_condition(rules: Rules) -> Column:
    """Exact-text analysis scope: one project, no canceled issues, no epics or stories."""
    return (
        (F.col("project_key") == F.lit(rules.project))
        & F.col("status").isNotNull()
        & ~F.col("status").isin(list(rules.excluded_statuses))
        & F.col("issue_type").isNotNull()
        & ~F.col("issue_type").isin(list(rules.excluded_types))
    )


def in_scope(issues: DataFrame, rules: Rules) -> DataFrame:
    """Issues inside the analysis scope."""
    return issues.where(scope_condition(rules))


def issue_scope(issues: DataFrame, rules: Rules) -> DataFrame:
    """id and key of in-scope issues."""
    return in_scope(issues, rules).select("id", "key")


def spread_nulls(key: Column, row_id: Column) -> Column:
    """Join key whose NULLs become distinct values that match nothing.

    NULL foreign keys are common (unassigned issues, issues without an epic);
    left as NULL they all hash to one shuffle partition.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), row_id.cast("string")))


def _named(lookup: DataFrame, key_col: str, name_col: str, alias: str) -> DataFrame:
    return lookup.select(F.col(key_col).alias(f"_{alias}_key"), F.col(name_col).alias(alias))


def issue_facts(
    issues: DataFrame, users: DataFrame, components: DataFrame, rules: Rules, epics_from: DataFrame | None = None,
    *, with_id: bool = False,
) -> DataFrame:
    """One row per component element of each in-scope issue, names resolved.

    An issue with NULL or empty components has no row. Unknown ids and NULL
    elements give a NULL component name. Epic names are looked up in
    ``epics_from`` (all issues by default). Users and epics are joined per
    issue, before the component list is exploded.
    """
    epics = (issues if epics_from is None else epics_from).where(F.col("issue_type") == F.lit(rules.epic_type)).select(
        F.col("key").alias("_epic_key"), F.col("summary").alias("epic_name")
    )
    scoped = in_scope(issues, rules).where(F.size("components") > 0).select(
        "id", "key", "epic", "issue_type", "assignee_key", "reporter_key", "status",
        "sprints", "labels", "created", "done", "components",
    )
    named = (
        scoped.join(
            _named(users, "key", "name", "assignee"),
            spread_nulls(F.col("assignee_key"), F.col("id")) == F.col("_assignee_key"),
            "left",
        )
        .join(
            _named(users, "key", "name", "reporter"),
            spread_nulls(F.col("reporter_key"), F.col("id")) == F.col("_reporter_key"),
            "left",
        )
        .join(epics, spread_nulls(F.col("epic"), F.col("id")) == F.col("_epic_key"), "left")
    )
    comp = components.select(F.col("id").alias("_component_id"), F.col("name").alias("component"))
    facts = named.select("*", F.explode("components").alias("_component_id")).join(comp, "_component_id", "left")
    return facts.select(
        *(["id"] if with_id else []),
        "key", "epic", "epic_name", "issue_type", "assignee", "reporter", "component", "status",
        "sprints", "labels", F.col("created").alias("issue_created"),
        F.coalesce(F.col("done"), tm.instant(rules.as_of)).alias("done_or_now"), "done",
    )


def story_points(issues: DataFrame, rules: Rules) -> DataFrame:
    """Numeric story points of every issue from its size labels."""
    return issues.select("id", "key", lab.story_points(F.col("labels"), rules).alias("sp"))


def sunday_week_labels(issues: DataFrame) -> DataFrame:
    """Creation week ('00'-'53', Sunday weeks), month and year labels of every issue."""
    c = F.col("created")
    week = tm.sunday_week(c)
    year = tm.year_label(c)
    return issues.select(
        "id", "key", week.alias("week_created"), tm.month_of_year(c).alias("month_created"),
        year.alias("year_created"), F.concat(year, F.lit("-"), week).alias("year_week_created"),
    )


def component_teams(components: DataFrame, rules: Rules) -> DataFrame:
    """Team of each component by exact name."""
    return components.select("id", "name", lab.team_of(F.col("name"), rules).alias("team"))


def issue_teams(issues: DataFrame, components: DataFrame, rules: Rules) -> DataFrame:
    """(id, team): the distinct non-NULL teams of each in-scope issue's component names.

    An in-scope issue with no team, including one without components, gets a
    single row with team NULL. One grouping per issue; the per-issue team set
    holds at most the number of teams.
    """
    names = components.select(F.col("id").alias("_cid"), lab.team_of(F.col("name"), rules).alias("_team"))
    per_issue = (
        in_scope(issues, rules)
        .select("id", F.explode_outer("components").alias("_cid"))
        .join(names, "_cid", "left")
        .groupBy("id")
        .agg(F.collect_set("_team").alias("_teams"))
    )
    return per_issue.select("id", F.explode_outer("_teams").alias("team"))
