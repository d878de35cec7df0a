"""The three published marts and their composition.

``stats_detailed`` is flow metrics per issue and component name,
``stats_median`` recent medians per team and type, ``sales_efficiency`` the
monthly workload mix of the sales team.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics import schemas
from flowmetrics.functions import labels as lab
from flowmetrics.functions import time as tm
from flowmetrics.operators.issues import in_scope, issue_facts
from flowmetrics.operators.flow import month_pieces
from flowmetrics.operators.stats import exact_medians
from flowmetrics.operators.transitions import issue_flow, status_transitions
from flowmetrics.operators.workload import load_categories, month_shares, workload_mix
from flowmetrics.rules import Rules
from flowmetrics.sources.tables import Tracker

DETAIL_COLUMNS = [f.name for f in schemas.STATS_DETAILED.fields]


def issue_columns(rules: Rules) -> list:
    """What a stats_detailed row says about its issue without the change log, from ``issue_facts`` rows."""
    created = F.col("issue_created")
    week = tm.sunday_week(created)
    year = tm.year_label(created)
    return [
        "key", "epic", "epic_name", "issue_type", "assignee", "reporter", "component", "status",
        tm.utc_date("issue_created").alias("issue_created"),
        tm.utc_date("done").alias("done"),
        lab.story_points(F.col("labels"), rules).alias("sp"),
        lab.team_of(F.col("component"), rules).alias("team"),
        week.alias("week_created"),
        tm.month_of_year(created).alias("month_created"),
        year.alias("year_created"),
        F.concat(year, F.lit("-"), week).alias("year_week_created"),
        tm.days_between("done_or_now", "issue_created", 2).alias("lt_days"),
    ]


def detail_rows(t: Tracker, rules: Rules, epics_from: DataFrame | None = None) -> DataFrame:
    """Distinct stats_detailed rows with the issue type as stored (before the override)."""
    facts = issue_facts(t.issues, t.users, t.components, rules, epics_from, with_id=True)
    flow = issue_flow(t.issues, t.changelog, rules).drop("key").withColumnRenamed("issue_id", "id")
    # id is kept through the distinct: it is one-to-one with key and lets the
    # deduplication reuse the join's partitioning by issue
    rows = facts.join(flow, "id", "left").select(
        "id", *issue_columns(rules), tm.days_between("done_or_now", "cycle_start", 2).alias("ct_days"),
        "in_progress_days", "in_review_days", "reporter_review_days", "to_do_days",
    )
    return rows.distinct().drop("id")


def with_reported_type(rows: DataFrame, rules: Rules) -> DataFrame:
    """Apply the 'Fail' type override by key."""
    return rows.withColumn("issue_type", lab.reported_type(F.col("key"), F.col("issue_type"), rules))


def stats_detailed(t: Tracker, rules: Rules) -> DataFrame:
    """Flow metrics per in-scope issue and component name, types as reported."""
    return with_reported_type(detail_rows(t, rules), rules).select(*DETAIL_COLUMNS).to(schemas.STATS_DETAILED)


def recent_medians(rows: DataFrame, rules: Rules) -> DataFrame:
    """Exact medians of cycle, in-progress and lead days per team and type.

    Rows count if their creation date's midnight is at or after as_of minus
    the look-back; NULL teams and types are dropped, and so are groups whose
    three medians are all NULL. Each group holds a third or more of the data at
    scale, so the medians are selected inside a sketch bracket rather than from
    every distinct value.
    """
    cutoff = tm.instant(rules.as_of) - F.make_dt_interval(F.lit(rules.lookback_days))
    recent = rows.where(
        (F.col("issue_created").cast("timestamp") >= cutoff)
        & F.col("team").isNotNull()
        & F.col("issue_type").isNotNull()
    )
    out = exact_medians(recent, ["team", "issue_type"], ["ct_days", "in_progress_days", "lt_days"])
    return out.where(
        F.col("ct_days").isNotNull() | F.col("in_progress_days").isNotNull() | F.col("lt_days").isNotNull()
    )


def stats_median(t: Tracker, rules: Rules) -> DataFrame:
    """Recent medians; sees issue types before the 'Fail' override."""
    cutoff = tm.instant(rules.as_of) - F.make_dt_interval(F.lit(rules.lookback_days))
    recent = replace(t, issues=t.issues.where(F.col("created") >= cutoff))
    return recent_medians(detail_rows(recent, rules, epics_from=t.issues), rules).to(schemas.STATS_MEDIAN)


def workload_components(t: Tracker, rules: Rules) -> DataFrame:
    """(id, component) for each component of an issue that belongs to the workload team."""
    own = t.components.where(lab.team_of(F.col("name"), rules) == F.lit(rules.workload_team))
    named = own.select(F.col("id").alias("_component_id"), F.col("name").alias("component"))
    pairs = t.issues.select("id", F.explode("components").alias("_component_id"))
    return pairs.join(named, "_component_id", "inner").select("id", "component")


def sales_efficiency(t: Tracker, rules: Rules) -> DataFrame:
    """Monthly in-progress days of the workload team by load type and creation month."""
    own = replace(t, issues=t.issues.join(workload_components(t, rules), "id", "left_semi"))
    rows = with_reported_type(detail_rows(own, rules, epics_from=t.issues), rules)
    detailed = rows.where(F.col("team") == F.lit(rules.workload_team))
    return workload_mix(detailed, rules, "year_created", "month_created", "in_progress_days").to(
        schemas.SALES_EFFICIENCY
    )


MART_NAMES = ("stats_detailed", "stats_median", "sales_efficiency")


def marts_from_detail(base: DataFrame, rules: Rules) -> dict[str, DataFrame]:
    """The three marts from detail rows with types as stored, each in its declared schema."""
    detailed = with_reported_type(base, rules).select(*DETAIL_COLUMNS)
    median = recent_medians(base, rules)
    sales = workload_mix(
        detailed.where(F.col("team") == F.lit(rules.workload_team)), rules,
        "year_created", "month_created", "in_progress_days",
    )
    out = {"stats_detailed": detailed, "stats_median": median, "sales_efficiency": sales}
    return {name: df.to(schemas.MARTS[name]) for name, df in out.items()}


def all_marts(t: Tracker, rules: Rules) -> dict[str, DataFrame]:
    """The three marts from one shared detail plan."""
    return marts_from_detail(detail_rows(t, rules), rules)


def sales_efficiency_by_spent_month(t: Tracker, rules: Rules) -> DataFrame:
    """Workload mix with in-progress time assigned to the months it was spent in."""
    named = workload_components(t, rules).distinct()
    sales_rows = with_reported_type(in_scope(t.issues, rules).join(named, "id", "inner"), rules).select("key", "issue_type")
    own = t.issues.join(named, "id", "left_semi")
    intervals = status_transitions(own, t.changelog, rules, ranked=False).where(
        (F.col("to_string") == F.lit("In Progress"))
        & F.col("status_ended").isNotNull()
        & (F.col("status_ended") > F.col("log_created"))
    )
    pieces = intervals.select("key", F.explode(month_pieces("log_created", "status_ended")).alias("p")).where(
        F.col("p.piece_end") > F.col("p.piece_start")
    )
    rows = pieces.join(sales_rows, "key", "inner").select(
        F.date_format("p.month_start", "yyyy").alias("year_spent"),
        F.date_format("p.month_start", "MM").alias("month_spent"),
        tm.days_between("p.piece_end", "p.piece_start").alias("_days"),
        F.inline(load_categories(F.col("issue_type"), rules)),
    )
    per_type = rows.groupBy("year_spent", "month_spent", "load_type").agg(
        F.sum(F.col("_days") * F.col("weight")).alias("in_progress_days")
    )
    return month_shares(per_type, "year_spent", "month_spent")
