"""Team and issue reports built on the flow operators: trends, distributions,
rankings, workloads and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions import labels as lab
from flowmetrics.functions import time as tm
from flowmetrics.operators.flow import finished, first_response, weekly_throughput
from flowmetrics.operators.issues import in_scope, issue_teams
from flowmetrics.operators.transitions import (
    lead_and_cycle_days, status_rows, status_visits, time_in_status, unique_items,
)
from flowmetrics.operators.stats import with_medians
from flowmetrics.rules import Rules

DAY = tm.MICROS_PER_DAY

# Lead-time histogram buckets: (label, lower bound in days, upper bound or None).
LEAD_TIME_BUCKETS = (
    ("<1", None, 1), ("1-3", 1, 3), ("3-7", 3, 7), ("7-14", 7, 14), ("14-30", 14, 30), ("30+", 30, None),
)


def _finished_by_team(issues, changelog, components, rules: Rules) -> DataFrame:
    """Finished in-scope issues, once per team, with sp, lt_days and ct_days."""
    done = finished(issues, rules).select(
        "id", "key", "issue_type", "done", lab.story_points(F.col("labels"), rules).alias("sp")
    )
    times = lead_and_cycle_days(issues, changelog, rules)
    teams = issue_teams(issues, components, rules)
    return done.join(times, "key", "inner").join(teams, "id", "inner")


def monthly_lead_time_trend(issues, changelog, components, rules: Rules) -> DataFrame:
    """Median lead and cycle time of finished issues per team and completion month."""
    rows = _finished_by_team(issues, changelog, components, rules)
    rows = rows.withColumn("done_month", tm.month_label("done"))
    return with_medians(
        rows, ["team", "done_month"],
        {"median_lt_days": F.col("lt_days"), "median_ct_days": F.col("ct_days")},
        [F.count_distinct("id").alias("issues")],
    ).select("team", "done_month", "issues", "median_lt_days", "median_ct_days")


def rolling_cycle_time(issues, changelog, components, calendar, rules: Rules, weeks: int = 12) -> DataFrame:
    """Median cycle time per team over the ``weeks`` weeks ending with each week.

    Every finished issue is copied into the windows that contain its week, so
    each (team, week) is an ordinary grouped aggregate and no team's whole
    history has to sit in one window partition.
    """
    week_of = calendar.select(F.col("dt").alias("_dt"), F.col("start_week_dt").alias("_week"))
    rows = _finished_by_team(issues, changelog, components, rules).withColumn("_dt", F.to_date("done")).join(
        week_of, "_dt", "inner"
    )
    spread = rows.select(
        "team", "ct_days", "_week",
        F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("_k"),
    ).select("team", "ct_days", F.date_add("_week", F.col("_k") * 7).alias("week_start"))
    windows = with_medians(
        spread, ["team", "week_start"], {"median_ct_days": F.col("ct_days")}, [F.count(F.lit(1)).alias("issues")]
    )
    span = rows.groupBy("team").agg(F.min("_week").alias("_a"), F.max("_week").alias("_b"))
    grid = span.select("team", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    stats = windows.select(F.col("team").alias("_t"), F.col("week_start").alias("_w"), "issues", "median_ct_days")
    cond = [F.col("team").eqNullSafe(F.col("_t")), F.col("week_start") == F.col("_w")]
    return grid.join(stats, cond, "left").select(
        "team", "week_start", F.coalesce(F.col("issues"), F.lit(0)).cast("long").alias("issues"), "median_ct_days"
    )


def top_slowest_issues(issues, changelog, components, rules: Rules, n: int = 10, spread: int = 64) -> DataFrame:
    """The ``n`` in-scope issues with the longest cycle time in each team.

    Ranks first within (team, hash slice) and then among the survivors, so a
    team holding most issues is still ranked by many tasks.
    """
    times = lead_and_cycle_days(issues, changelog, rules).where(F.col("ct_days").isNotNull())
    scoped = in_scope(issues, rules).select("id", "key", "status")
    teams = issue_teams(issues, components, rules).where(F.col("team").isNotNull())
    rows = scoped.join(times, "key", "inner").join(teams, "id", "inner")
    order = [F.col("ct_days").desc(), F.col("key").asc()]
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64("key"), F.lit(spread)))
    local = sliced.withColumn("_r", F.row_number().over(Window.partitionBy("team", "_slice").orderBy(*order)))
    survivors = local.where(F.col("_r") <= n)
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("team").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select("team", F.col("rank").cast("int"), "key", "ct_days", "status")


def lead_time_bucket(days: Column) -> Column:
    expr = None
    for label, lo, hi in LEAD_TIME_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= F.lit(float(lo)))
        if hi is not None:
            cond = cond & (days < F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def lead_time_distribution(issues, changelog, components, rules: Rules) -> DataFrame:
    """Histogram of lead times of finished issues per team and issue type."""
    rows = _finished_by_team(issues, changelog, components, rules)
    return rows.groupBy("team", "issue_type", lead_time_bucket(F.col("lt_days")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("issues")
    )


def assignee_workload(issues, changelog, users, rules: Rules, days: int = 90) -> DataFrame:
    """Open issues and output of the last ``days`` days per assignee."""
    as_of = tm.instant(rules.as_of)
    since = as_of - F.make_dt_interval(F.lit(days))
    scoped = in_scope(issues, rules).where(F.col("assignee_key").isNotNull()).select(
        "key", "assignee_key", "status", "done"
    )
    tis = time_in_status(issues, changelog, rules).select("key", "in_progress_days")
    lt = lead_and_cycle_days(issues, changelog, rules).select("key", "lt_days")
    rows = scoped.join(tis, "key", "left").join(lt, "key", "left")
    recent = (F.col("done") > since) & (F.col("done") <= as_of)
    per = with_medians(
        rows, ["assignee_key"], {"median_lt_days_90d": F.when(recent, F.col("lt_days"))},
        [
            F.count_if(F.col("done").isNull() & (F.col("status") != F.lit(rules.done_status))).alias("open_issues"),
            F.count_if(recent).alias("done_90d"),
            F.coalesce(F.sum(F.when(recent, F.coalesce("in_progress_days", F.lit(0.0)))), F.lit(0.0)).alias(
                "in_progress_days_90d"
            ),
        ],
    )
    names = users.select(F.col("key").alias("assignee_key"), "name")
    return per.join(names, "assignee_key", "left").select(
        "assignee_key", "name", "open_issues", "done_90d", "in_progress_days_90d", "median_lt_days_90d"
    )


def reporter_review_by_reporter(issues, changelog, users, rules: Rules) -> DataFrame:
    """Time issues wait in Reporter Review, per reporter."""
    tis = time_in_status(issues, changelog, rules).where(F.col("reporter_review_days").isNotNull())
    rows = in_scope(issues, rules).select("key", "reporter_key").join(tis, "key", "inner")
    per = with_medians(
        rows, ["reporter_key"], {"median_days": F.col("reporter_review_days")},
        [
            F.count(F.lit(1)).alias("issues"),
            F.sum("reporter_review_days").alias("total_days"),
            F.max("reporter_review_days").alias("max_days"),
        ],
    )
    names = users.select(F.col("key").alias("_rk"), F.col("name").alias("reporter"))
    return per.join(names, per["reporter_key"] == names["_rk"], "left").select(
        "reporter_key", "reporter", "issues", "total_days", "median_days", "max_days"
    )


def component_lead_times(detailed: DataFrame, rules: Rules) -> DataFrame:
    """Flow figures per component name over stats_detailed rows."""
    return with_medians(
        detailed, ["component"], {"median_lt_days": F.col("lt_days"), "median_ct_days": F.col("ct_days")},
        [F.count_distinct("key").alias("issues"), F.avg("in_progress_days").alias("mean_in_progress_days")],
    ).select(
        "component", lab.team_of(F.col("component"), rules).alias("team"), "issues", "median_lt_days",
        "median_ct_days", "mean_in_progress_days",
    )


def points_vs_cycle_time(issues, changelog, components, rules: Rules) -> DataFrame:
    """Cycle time of finished issues per team and story-point value."""
    rows = _finished_by_team(issues, changelog, components, rules)
    return with_medians(
        rows, ["team", "sp"], {"median_ct_days": F.col("ct_days")},
        [F.count(F.lit(1)).alias("issues"), F.count("ct_days").alias("with_cycle"), F.avg("ct_days").alias("mean_ct_days")],
    ).select("team", "sp", "issues", "with_cycle", "median_ct_days", "mean_ct_days")


def completion_cohorts(issues, rules: Rules) -> DataFrame:
    """Share of each creation month's issues finished within 7, 30 and 90 days."""
    scoped = in_scope(issues, rules)
    took = tm.micros_between("done", "created")
    ok = (F.col("status") == F.lit(rules.done_status)) & F.col("done").isNotNull() & (took >= 0)
    per = scoped.groupBy(tm.month_label("created").alias("cohort")).agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(ok & (took <= 7 * DAY)).alias("done_7d"),
        F.count_if(ok & (took <= 30 * DAY)).alias("done_30d"),
        F.count_if(ok & (took <= 90 * DAY)).alias("done_90d"),
    )
    return per.withColumn("share_30d", tm.round_half_even(F.col("done_30d") / F.col("issues"), 4))


def lead_time_quantiles_approx(issues, changelog, components, rules: Rules, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p85 and p95 lead time of finished issues per team and type."""
    rows = _finished_by_team(issues, changelog, components, rules)
    q = F.percentile_approx("lt_days", [0.5, 0.85, 0.95], accuracy)
    return rows.groupBy("team", "issue_type").agg(F.count(F.lit(1)).alias("issues"), q.alias("_q")).select(
        "team", "issue_type", "issues", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p85"),
        F.col("_q")[2].alias("p95"),
    )


def status_dwell_quantiles_approx(issues, changelog, rules: Rules, accuracy: int = 10_000) -> DataFrame:
    """Count, mean and approximate p50, p90, p99 of closed stays per status."""
    visits = status_visits(issues, changelog, rules).where(F.col("days").isNotNull())
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return visits.groupBy("status").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("days").alias("mean_days"), q.alias("_q")
    ).select(
        "status", "stays", "mean_days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def _array_median(arr: Column) -> Column:
    s = F.array_sort(arr)
    n = F.size(s)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return (lo + hi) / 2.0


def throughput_anomalies(issues, components, calendar, rules: Rules, history: int = 12, k: float = 3.0) -> DataFrame:
    """Weeks where a team's finished count departs from the median of its previous weeks.

    baseline: median of the previous ``history`` weekly counts; mad: median of
    their absolute deviations from baseline; flagged when
    |issues − baseline| > k × max(mad, 1).
    """
    weekly = weekly_throughput(issues, components, calendar, rules).select("team", "week_start", "issues")
    span = weekly.groupBy("team").agg(F.min("week_start").alias("_a"), F.max("week_start").alias("_b"))
    grid = span.select("team", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    counts = weekly.select(F.col("team").alias("_t"), F.col("week_start").alias("_w"), F.col("issues").alias("_n"))
    cond = [F.col("team").eqNullSafe(F.col("_t")), F.col("week_start") == F.col("_w")]
    series = grid.join(counts, cond, "left").select(
        "team", "week_start", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("issues")
    )
    w = Window.partitionBy("team").orderBy("week_start")
    prev = F.collect_list("issues").over(w.rowsBetween(-history, -1))
    with_prev = series.withColumn("_prev", prev).where(F.size("_prev") == history)
    with_base = with_prev.withColumn("baseline", _array_median(F.col("_prev")))
    with_mad = with_base.withColumn(
        "mad", _array_median(F.transform("_prev", lambda x: F.abs(x - F.col("baseline"))))
    )
    dev = F.abs(F.col("issues") - F.col("baseline"))
    flagged = with_mad.where(dev > F.lit(k) * F.greatest(F.col("mad"), F.lit(1.0)))
    return flagged.select(
        "team", "week_start", F.col("issues").cast("long").alias("issues"), "baseline", "mad",
        F.when(F.col("issues") > F.col("baseline"), F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    )


def priority_response_times(issues, changelog, rules: Rules) -> DataFrame:
    """Response and resolution times of in-scope issues per priority."""
    scoped = in_scope(issues, rules).select("key", "priority", "status", "done")
    resp = first_response(issues, changelog, rules).select("key", "response_hours")
    lt = lead_and_cycle_days(issues, changelog, rules).select("key", "lt_days")
    rows = scoped.join(resp, "key", "left").join(lt, "key", "left")
    resolved = (F.col("status") == F.lit(rules.done_status)) & F.col("done").isNotNull()
    return with_medians(
        rows, ["priority"],
        {"median_response_hours": F.col("response_hours"), "median_resolution_days": F.when(resolved, F.col("lt_days"))},
        [
            F.count(F.lit(1)).alias("issues"),
            F.count_if(resolved).alias("resolved"),
            F.count_if(F.col("done").isNull() & (F.col("status") != F.lit(rules.done_status))).alias("open"),
        ],
    ).select("priority", "issues", "median_response_hours", "resolved", "median_resolution_days", "open")


def reopen_rate_by_team(issues, changelog, components, rules: Rules) -> DataFrame:
    """Finished issues per team and completion month, and how many were ever reopened.

    Reopened: the issue has a status change item out of Done into another
    status. Each finished issue counts once under each of its teams.
    """
    done = F.lit(rules.done_status)
    items = unique_items(status_rows(changelog))
    reopened = items.where((F.col("from_string") == done) & (F.col("to_string") != done)).select(
        F.col("issue_id").alias("id")
    ).distinct().withColumn("_reopened", F.lit(True))
    rows = (
        finished(issues, rules).select("id", tm.month_label("done").alias("done_month"))
        .join(issue_teams(issues, components, rules), "id", "inner")
        .join(reopened, "id", "left")
    )
    per = rows.groupBy("team", "done_month").agg(
        F.count(F.lit(1)).alias("finished"), F.count_if(F.col("_reopened")).alias("reopened")
    )
    return per.withColumn("reopen_rate", tm.round_half_even(F.col("reopened") / F.col("finished"), 4))


def blocked_issues(issues, changelog, rules: Rules, blocked: str = "Blocked") -> DataFrame:
    """Open in-scope issues whose status is Blocked: since when, for how long, how often.

    blocked_since: when the issue last entered the blocked status (NULL if its
    history never shows it); blocked_days: from then to as_of, 2 decimals;
    times_blocked: entries into the blocked status.
    """
    now = tm.instant(rules.as_of)
    current = in_scope(issues, rules).where(
        (F.col("status") == F.lit(blocked)) & F.col("done").isNull()
    ).select(F.col("id").alias("issue_id"), "key", "assignee_key")
    entries = status_visits(issues, changelog, rules).where(F.col("status") == F.lit(blocked)).groupBy(
        "issue_id"
    ).agg(F.max("entered_at").alias("blocked_since"), F.count(F.lit(1)).alias("_times"))
    return current.join(entries, "issue_id", "left").select(
        "key", "assignee_key", "blocked_since", tm.days_between(now, "blocked_since", 2).alias("blocked_days"),
        F.coalesce(F.col("_times"), F.lit(0)).cast("int").alias("times_blocked"),
    )


def lead_time_survival(issues: DataFrame, components: DataFrame, rules: Rules) -> DataFrame:
    """Share of issues still unfinished after each number of days, per team and issue type.

    The Kaplan-Meier estimate: an open issue counts as at risk up to its age at
    as_of and never as finished, so young open issues do not pass for quick
    ones. The windows run over one row per age in days, not over issues.
    """
    end = F.coalesce(F.col("done"), tm.instant(rules.as_of))
    age = F.greatest(F.floor(tm.micros_between(end, "created") / F.lit(tm.MICROS_PER_DAY)), F.lit(0)).cast("int")
    aged = in_scope(issues, rules).select("id", "issue_type", age.alias("day"), F.col("done").isNotNull().alias("_done"))
    per_day = aged.join(issue_teams(issues, components, rules), "id", "inner").groupBy("team", "issue_type", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_done").alias("finished")
    )
    group = Window.partitionBy("team", "issue_type").orderBy("day")
    at_risk = F.sum("_n").over(Window.partitionBy("team", "issue_type")) - F.sum("_n").over(group) + F.col("_n")
    survived = F.product(1 - F.col("finished") / F.col("at_risk")).over(group)
    return per_day.withColumn("at_risk", at_risk).withColumn("unfinished_share", survived).where(
        F.col("finished") > 0
    ).select("team", "issue_type", "day", "at_risk", "finished", "unfinished_share")
