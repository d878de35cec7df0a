"""Runnable jobs: each takes a Spark session and the folder holding the tracker
extract (``issues.parquet``, ``changelog.parquet``, ...) and returns a DataFrame.

Jobs that write tables put them in a new folder under the session's shared
checkpoint folder unless a location is given.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.operators import changelog as chg
from flowmetrics.operators import epics as epc
from flowmetrics.operators import flow as flw
from flowmetrics.operators import handovers as hnd
from flowmetrics.operators import holders as hld
from flowmetrics.operators import issues as iss
from flowmetrics.operators import markov as mkv
from flowmetrics.operators import model as mdl
from flowmetrics.operators import planning as pln
from flowmetrics.operators import quality as qa
from flowmetrics.operators import reports as rep
from flowmetrics.operators import sprints as spr
from flowmetrics.operators import team_model as tmm
from flowmetrics.operators import transitions as trn
from flowmetrics.operators import versions_of_issues as ver
from flowmetrics.plans import contributors as ctr
from flowmetrics.plans import marts
from flowmetrics.plans import incremental as inc
from flowmetrics.plans import refresh as rf
from flowmetrics import schemas
from flowmetrics.rules import DEFAULT_RULES, Rules
from flowmetrics.session import checkpoint_root, run_folder
from flowmetrics.streaming import changelog_stream as cs
from flowmetrics.sources import sinks, versions
from flowmetrics.sources.tables import load_tracker, read_calendar

# Instant the status snapshot job rebuilds by default.
SNAPSHOT_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
# Issues finished before this instant train the lead-time model; those created before it, the team model.
MODEL_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def stats_detailed(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flow metrics per in-scope issue and component name."""
    return marts.stats_detailed(load_tracker(spark, source_dir), rules)


def stats_median(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Median cycle, in-progress and lead days per team and type over the look-back."""
    return marts.stats_median(load_tracker(spark, source_dir), rules)


def sales_efficiency(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly in-progress days of the workload team by load type, with shares."""
    return marts.sales_efficiency(load_tracker(spark, source_dir), rules)


def refresh_marts(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES, location: str | None = None
) -> DataFrame:
    """Replace the three published marts; rows per published table."""
    t = load_tracker(spark, source_dir)
    return rf.refresh_marts(spark, t, rules, location or run_folder(spark, "marts"))


def publish_table(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES, location: str | None = None,
    name: str = "stats_median",
) -> DataFrame:
    """Replace one named table with the recent medians; the table read back."""
    t = load_tracker(spark, source_dir)
    return rf.publish(spark, marts.stats_median(t, rules), location or run_folder(spark, "published"), name)


def source_row_counts(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows read from each source and kept after scoping."""
    return rf.source_row_counts(load_tracker(spark, source_dir), rules)


def issue_facts(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-scope issues, one row per component element, names resolved."""
    t = load_tracker(spark, source_dir)
    return iss.issue_facts(t.issues, t.users, t.components, rules).to(schemas.ISSUE_FACTS)


def issue_scope(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """id and key of in-scope issues."""
    return iss.issue_scope(load_tracker(spark, source_dir).issues, rules)


def story_points(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Story points of every issue from its size labels."""
    return iss.story_points(load_tracker(spark, source_dir).issues, rules)


def sunday_week_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sunday-week, month and year creation labels of every issue."""
    return iss.sunday_week_labels(load_tracker(spark, source_dir).issues)


def component_teams(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Team of every component."""
    return iss.component_teams(load_tracker(spark, source_dir).components, rules)


def calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The working-day calendar with its declared schema."""
    load_tracker(spark, source_dir)
    return read_calendar(spark, source_dir)


def status_transitions(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Status changes of in-scope issues with rank and end time."""
    t = load_tracker(spark, source_dir)
    return trn.status_transitions(t.issues, t.changelog, rules).drop("issue_id").to(schemas.STATUS_TRANSITIONS)


def status_visits(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stays of in-scope issues in each status, once per change item."""
    t = load_tracker(spark, source_dir)
    return trn.status_visits(t.issues, t.changelog, rules).select(
        "key", "seq", "status", "entered_at", "left_at", "days"
    )


def time_in_status(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days each in-scope issue spent in each tracked status."""
    t = load_tracker(spark, source_dir)
    return trn.time_in_status(t.issues, t.changelog, rules)


def cycle_start(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First exit from Backlog of each in-scope issue."""
    t = load_tracker(spark, source_dir)
    return trn.cycle_start(t.issues, t.changelog, rules)


def lead_and_cycle_days(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lead and cycle days of each in-scope issue."""
    t = load_tracker(spark, source_dir)
    return trn.lead_and_cycle_days(t.issues, t.changelog, rules)


def sprint_issues(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Issues listed in the sprint, sprints and components paired by position."""
    t = load_tracker(spark, source_dir)
    return spr.sprint_issues(t.issues, t.components, rules.sprint, rules.project).to(schemas.SPRINT_ISSUES)


def sprint_preview(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First ten rows of the sprint listing in key order."""
    t = load_tracker(spark, source_dir)
    return spr.sprint_preview(t.issues, t.components, rules.sprint, rules.project)


def status_as_of(spark: SparkSession, source_dir: str, at: datetime = SNAPSHOT_AT) -> DataFrame:
    """Each issue's status at a past instant."""
    t = load_tracker(spark, source_dir)
    return chg.status_as_of(t.issues, t.changelog, at)


def working_days_cycle_time(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cycle and lead time in working days."""
    t = load_tracker(spark, source_dir)
    return flw.working_days_cycle_time(t.issues, t.changelog, t.calendar, rules)


def changelog_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per change item, first delivery."""
    return chg.changelog_dedup(load_tracker(spark, source_dir).changelog)


def changelog_validation(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES, location: str | None = None
) -> DataFrame:
    """Writes clean and quarantined change items; returns the quarantined ones."""
    t = load_tracker(spark, source_dir)
    target = location or run_folder(spark, "changelog_validation")
    checkpoint_root(spark)
    clean, quarantined = chg.split_changes(chg.classify_changes(t.issues, t.changelog, rules).checkpoint())
    sinks.replace_table(clean, target, "changelog_clean")
    sinks.replace_table(quarantined, target, "changelog_quarantine")
    return sinks.read_back(spark, target, "changelog_quarantine")


def issue_validation(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES, location: str | None = None
) -> DataFrame:
    """Writes the problem list as a table and returns it."""
    t = load_tracker(spark, source_dir)
    target = location or run_folder(spark, "issue_validation")
    sinks.replace_table(qa.issue_validation(t.issues, t.components, t.users, rules), target, "issue_problems")
    return sinks.read_back(spark, target, "issue_problems")


def data_quality_summary(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Broken-rule counts per source table."""
    t = load_tracker(spark, source_dir)
    return qa.data_quality_summary(t.issues, t.changelog, t.components, t.users, rules)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change items per month and how late they arrived."""
    return chg.late_arrivals(load_tracker(spark, source_dir).changelog)


def status_counts_daily(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-scope issues per status at the end of each day."""
    t = load_tracker(spark, source_dir)
    return flw.status_counts_daily(t.issues, t.changelog, rules)


def cumulative_flow_weekly(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-scope issues per team and status at the end of each week."""
    t = load_tracker(spark, source_dir)
    return flw.cumulative_flow_weekly(t.issues, t.changelog, t.components, t.calendar, rules)


def weekly_throughput(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Finished issues and points per team and week."""
    t = load_tracker(spark, source_dir)
    return flw.weekly_throughput(t.issues, t.components, t.calendar, rules)


def created_vs_resolved(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly arrivals, completions and running backlog."""
    return flw.created_vs_resolved(load_tracker(spark, source_dir).issues, rules)


def aging_wip(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Age and idle time of open in-scope issues."""
    t = load_tracker(spark, source_dir)
    return flw.aging_wip(t.issues, t.changelog, rules)


def rework_counts(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reopenings, returns to Backlog and review rejections per issue."""
    t = load_tracker(spark, source_dir)
    return flw.rework_counts(t.issues, t.changelog, rules)


def flow_efficiency(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of lead time finished issues spent in active statuses."""
    t = load_tracker(spark, source_dir)
    return flw.flow_efficiency(t.issues, t.changelog, rules)


def transition_matrix(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Moves between statuses with the median stay before moving."""
    t = load_tracker(spark, source_dir)
    return flw.transition_matrix(t.issues, t.changelog, rules)


def top_status_paths(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The twenty most common status paths of finished issues."""
    t = load_tracker(spark, source_dir)
    return flw.top_status_paths(t.issues, t.changelog, rules)


def handoffs(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reassignments and distinct assignees per in-scope issue."""
    t = load_tracker(spark, source_dir)
    return flw.handoffs(t.issues, t.changelog, rules)


def first_response(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Time from creation to the first status change."""
    t = load_tracker(spark, source_dir)
    return flw.first_response(t.issues, t.changelog, rules)


def review_sla_breaches(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Review stays longer than the allowed days."""
    t = load_tracker(spark, source_dir)
    return flw.review_sla_breaches(t.issues, t.changelog, rules)


def sales_efficiency_by_spent_month(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Workload mix with in-progress time in the months it was spent."""
    return marts.sales_efficiency_by_spent_month(load_tracker(spark, source_dir), rules)


def monthly_lead_time_trend(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Median lead and cycle time per team and completion month."""
    t = load_tracker(spark, source_dir)
    return rep.monthly_lead_time_trend(t.issues, t.changelog, t.components, rules)


def rolling_cycle_time(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rolling twelve-week median cycle time per team."""
    t = load_tracker(spark, source_dir)
    return rep.rolling_cycle_time(t.issues, t.changelog, t.components, t.calendar, rules)


def top_slowest_issues(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ten longest cycle times per team."""
    t = load_tracker(spark, source_dir)
    return rep.top_slowest_issues(t.issues, t.changelog, t.components, rules)


def lead_time_distribution(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lead-time histogram per team and issue type."""
    t = load_tracker(spark, source_dir)
    return rep.lead_time_distribution(t.issues, t.changelog, t.components, rules)


def assignee_workload(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open issues and recent output per assignee."""
    t = load_tracker(spark, source_dir)
    return rep.assignee_workload(t.issues, t.changelog, t.users, rules)


def reporter_review_by_reporter(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Time issues wait in Reporter Review, per reporter."""
    t = load_tracker(spark, source_dir)
    return rep.reporter_review_by_reporter(t.issues, t.changelog, t.users, rules)


def component_lead_times(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flow figures per component name."""
    return rep.component_lead_times(marts.stats_detailed(load_tracker(spark, source_dir), rules), rules)


def sprint_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """(sprint, issue) pairs from the issues' sprint lists."""
    t = load_tracker(spark, source_dir)
    return spr.sprint_membership(t.issues, t.sprints)


def sprint_velocity(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Committed versus completed issues and points per closed sprint."""
    t = load_tracker(spark, source_dir)
    return spr.sprint_velocity(t.issues, t.sprints, rules)


def sprint_burndown(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily remaining issues and points of one sprint with the ideal line."""
    t = load_tracker(spark, source_dir)
    return spr.sprint_burndown(t.issues, t.sprints, rules.sprint, rules)


def sprint_scope_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issues added to or removed from sprints after they started."""
    t = load_tracker(spark, source_dir)
    return spr.sprint_scope_change(t.changelog, t.sprints)


def sprint_carryover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sprint members carried into a later sprint of the same board."""
    t = load_tracker(spark, source_dir)
    return spr.sprint_carryover(t.issues, t.sprints)


def epic_rollup(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Children, progress and points of every epic."""
    return epc.epic_rollup(load_tracker(spark, source_dir).issues, rules)


def epic_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level ancestor of every issue linked to an epic."""
    return epc.epic_roots(load_tracker(spark, source_dir).issues)


def change_authors_monthly(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Changes per project and month by people, automation and system."""
    t = load_tracker(spark, source_dir)
    return chg.change_authors_monthly(t.issues, t.changelog, rules)


def throughput_anomalies(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weeks where a team's finished count departs from its recent norm."""
    t = load_tracker(spark, source_dir)
    return rep.throughput_anomalies(t.issues, t.components, t.calendar, rules)


def points_vs_cycle_time(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cycle time per team and story-point value."""
    t = load_tracker(spark, source_dir)
    return rep.points_vs_cycle_time(t.issues, t.changelog, t.components, rules)


def completion_cohorts(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of each creation month finished within 7, 30 and 90 days."""
    return rep.completion_cohorts(load_tracker(spark, source_dir).issues, rules)


def lead_time_quantiles_approx(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate lead-time percentiles per team and type."""
    t = load_tracker(spark, source_dir)
    return rep.lead_time_quantiles_approx(t.issues, t.changelog, t.components, rules)


def status_dwell_quantiles_approx(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate stay-length distribution per status."""
    t = load_tracker(spark, source_dir)
    return rep.status_dwell_quantiles_approx(t.issues, t.changelog, rules)


def distinct_contributors_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct authors per project and month."""
    t = load_tracker(spark, source_dir)
    return chg.distinct_contributors_approx(t.issues, t.changelog)


def absorbing_time_to_done(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Expected days until Done from each status."""
    t = load_tracker(spark, source_dir)
    return mkv.absorbing_time_to_done(spark, t.issues, t.changelog, rules)


def field_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of every field value."""
    return chg.field_history(load_tracker(spark, source_dir).changelog)


def status_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issues whose stored status disagrees with their history."""
    t = load_tracker(spark, source_dir)
    return chg.status_reconciliation(t.issues, t.changelog)


def status_days_by_team_month(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days per status, team and calendar month."""
    t = load_tracker(spark, source_dir)
    return flw.status_days_by_team_month(t.issues, t.changelog, t.components, rules)


def priority_response_times(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Response and resolution times per priority."""
    t = load_tracker(spark, source_dir)
    return rep.priority_response_times(t.issues, t.changelog, rules)


def ingest_arrivals(spark: SparkSession, landing: str, pattern: str = "*.parquet", work: str | None = None) -> DataFrame:
    """Stream change rows from ``landing`` into a deduplicated history; returns the history."""
    work = work or run_folder(spark, "changelog_ingest")
    cs.ingest_changelog(spark, cs.read_changelog_stream(spark, landing, pattern, None), f"{work}/history", f"{work}/checkpoint")
    return cs.read_history(spark, f"{work}/history")


def changelog_incremental_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the extract's change log into a deduplicated history."""
    load_tracker(spark, source_dir)
    return ingest_arrivals(spark, source_dir, "changelog.parquet")


def stream_time_in_status(
    spark: SparkSession, source_dir: str, landing: str, pattern: str = "*.parquet",
    rules: Rules = DEFAULT_RULES, work: str | None = None,
) -> DataFrame:
    """Stream change rows from ``landing`` and keep time in status current; returns the current result."""
    t = load_tracker(spark, source_dir)
    work = work or run_folder(spark, "time_in_status_stream")
    stream = cs.read_changelog_stream(spark, landing, pattern, None)
    cs.maintain_time_in_status(spark, stream, t.issues, rules, work, f"{work}/checkpoint")
    return cs.current_time_in_status(spark, work, rules)


def streaming_time_in_status(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stream the extract's change log and keep time in status current."""
    return stream_time_in_status(spark, source_dir, source_dir, "changelog.parquet", rules)


def stream_daily_status_entries(
    spark: SparkSession, landing: str, pattern: str = "*.parquet", work: str | None = None
) -> DataFrame:
    """Stream change rows from ``landing`` and keep daily status entries current."""
    work = work or run_folder(spark, "daily_entries_stream")
    stream = cs.read_changelog_stream(spark, landing, pattern, None)
    cs.maintain_daily_entries(spark, stream, work, f"{work}/checkpoint")
    return cs.current_daily_entries(spark, work)


def streaming_daily_status_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the extract's change log and keep daily status entries current."""
    load_tracker(spark, source_dir)
    return stream_daily_status_entries(spark, source_dir, "changelog.parquet")


def refresh_stats_detailed(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES, location: str | None = None
) -> DataFrame:
    """Refresh the stats_detailed published in ``location`` incrementally; publish it if it isn't there yet."""
    t = load_tracker(spark, source_dir)
    return inc.refresh_detailed(spark, t, rules, location or run_folder(spark, "incremental"))


def lead_time_model(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES, cutoff: datetime = MODEL_CUTOFF,
    location: str | None = None,
) -> DataFrame:
    """Train on issues done before ``cutoff``, save the model and the candidates' scores, write and return predictions."""
    t = load_tracker(spark, source_dir)
    checkpoint_root(spark)
    target = location or run_folder(spark, "lead_time_model")
    saved = f"{target}/lead_time_model/{uuid.uuid4().hex}"
    predictions, best, scores = mdl.lead_time_model(t.issues, t.changelog, t.components, rules, cutoff, saved)
    summary = spark.createDataFrame(
        [(name, float(score), name == best, f"{saved}/model" if name == best else None) for name, score in scores.items()],
        "candidate string, validation_mae double, chosen boolean, saved_in string",
    )
    sinks.replace_table(summary, target, "lead_time_model_candidates")
    sinks.replace_table(predictions, target, "lead_time_predictions")
    return sinks.read_back(spark, target, "lead_time_predictions")


def throughput_forecast(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Forecast of weekly finished issues per team."""
    t = load_tracker(spark, source_dir)
    return mdl.throughput_forecast(t.issues, t.components, t.calendar, rules)


def reopen_rate_by_team(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Finished issues per team and month and how many were reopened."""
    t = load_tracker(spark, source_dir)
    return rep.reopen_rate_by_team(t.issues, t.changelog, t.components, rules)


def blocked_issues(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open issues currently blocked, since when and how often."""
    t = load_tracker(spark, source_dir)
    return rep.blocked_issues(t.issues, t.changelog, rules)


def working_days_time_in_status(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Working days each in-scope issue spent in each tracked status."""
    t = load_tracker(spark, source_dir)
    return flw.working_days_time_in_status(t.issues, t.changelog, t.calendar, rules)


def blocked_time(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days each in-scope issue spent blocked, per team and calendar month."""
    t = load_tracker(spark, source_dir)
    return flw.blocked_time(t.issues, t.changelog, t.components, rules)


def lead_time_survival(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of issues still unfinished after each number of days."""
    t = load_tracker(spark, source_dir)
    return rep.lead_time_survival(t.issues, t.components, rules)


def in_progress_by_holder(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In Progress time per month of whoever held the issue at that moment."""
    t = load_tracker(spark, source_dir)
    return hld.in_progress_by_holder(t.issues, t.changelog, t.users, rules)


def backlog_forecast(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """When each team will have finished its open issues, with 50, 85 and 95 % chance."""
    t = load_tracker(spark, source_dir)
    return pln.backlog_forecast(t.issues, t.components, t.calendar, rules)


def throughput_shifts(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """When each team's weekly output settled at a new level, and by how much it changed."""
    t = load_tracker(spark, source_dir)
    return pln.throughput_shifts(t.issues, t.components, t.calendar, rules)


def contributors_rollup(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Distinct people changing issues per quarter and year, from records stored per project and day."""
    t = load_tracker(spark, source_dir)
    target = location or run_folder(spark, "contributors")
    ctr.record_contributors(spark, t, target)
    return ctr.contributors_rollup(versions.read(spark, target, ctr.NAME))


def handoff_network(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How central each person is among the people who pass issues to each other."""
    t = load_tracker(spark, source_dir)
    return hnd.handoff_network(t.issues, t.changelog, rules)


def issue_versions(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Write every issue's versions with their validity times as a table, and return it."""
    t = load_tracker(spark, source_dir)
    target = location or run_folder(spark, "issue_versions")
    sinks.replace_table(ver.issue_versions(t.issues, t.changelog, t.users), target, "issue_versions")
    return sinks.read_back(spark, target, "issue_versions")


def team_suggestions(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES, cutoff: datetime = MODEL_CUTOFF,
    location: str | None = None,
) -> DataFrame:
    """Learn teams from issues created before ``cutoff``, save the model, write and return the suggestions."""
    t = load_tracker(spark, source_dir)
    target = location or run_folder(spark, "team_suggestions")
    saved = f"{target}/team_model/{uuid.uuid4().hex}"
    suggestions = tmm.team_suggestions(t.issues, t.components, t.sprints, rules, cutoff, saved)
    sinks.replace_table(suggestions, target, "team_suggestions")
    return sinks.read_back(spark, target, "team_suggestions")
