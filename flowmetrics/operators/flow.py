"""Flow operators over issues and their status histories: status counts over
time, throughput, arrivals, ageing, rework, transitions, paths and stays."""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions import labels as lab
from flowmetrics.functions import time as tm
from flowmetrics.operators.issues import in_scope, issue_teams
from flowmetrics.operators.stats import exact_median
from flowmetrics.operators.transitions import (
    STATUS_FIELD, lead_and_cycle_days, scoped_status_rows, status_rows, status_visits, time_in_status,
    unique_items,
)
from flowmetrics.rules import Rules

DAY = tm.MICROS_PER_DAY


def finished(issues: DataFrame, rules: Rules) -> DataFrame:
    """In-scope issues with status exactly Done and a completion time."""
    return in_scope(issues, rules).where(
        (F.col("status") == F.lit(rules.done_status)) & F.col("done").isNotNull()
    )


# ---------------------------------------------------------------- status over time

def _day_segments(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Per in-scope issue, the status it holds at the end of each day, as segments.

    Columns id, start_day, end_day, status: from start_day until the day before
    end_day (NULL for the last segment) the issue counts under status. An issue
    appears on the day it is created; before its first change it holds that
    change's from_string, and with no change its stored status. Changes dated
    before the issue appears fold into its first day. Changes are reduced to one
    row per issue and day before they meet the issues, so no task holds a long
    history; a row dated before all changes stands for the issue's start, so one
    ordered pass gives all segments.
    """
    scoped = in_scope(issues, rules).select("id", F.to_date("created").alias("_appear"), "status")
    items = unique_items(status_rows(changelog), ["issue_id", "change_id", "from_string", "to_string", "created"])
    changes = items.select(
        "issue_id", F.to_date("created").alias("_day"),
        F.struct("created", "change_id", "to_string").alias("_last"),
        F.struct("created", "change_id", "from_string").alias("_first"),
    )
    before_all = F.lit("0001-01-01").cast("date")
    starts = scoped.select(F.col("id").alias("issue_id"), before_all.alias("_day"))
    days = (
        changes.unionByName(starts, allowMissingColumns=True)
        .groupBy("issue_id", "_day")
        .agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))
        .select(
            F.col("issue_id").alias("id"), "_day",
            F.col("_last.to_string").alias("_to"), F.col("_first.from_string").alias("_from"),
        )
    )
    w = Window.partitionBy("id").orderBy("_day")
    rows = days.join(scoped, "id", "inner").select(
        "id", "_day", "_to", "status", F.greatest("_day", "_appear").alias("start_day"),
        F.lead("_from").over(w).alias("_next_from"),
        F.when(F.lead("_day").over(w).isNotNull(), F.greatest(F.lead("_day").over(w), "_appear")).alias("end_day"),
    )
    at_start = F.when(F.col("end_day").isNull(), F.col("status")).otherwise(F.col("_next_from"))
    return rows.where(F.col("end_day").isNull() | (F.col("end_day") > F.col("start_day"))).select(
        "id", "start_day", "end_day",
        F.when(F.col("_day") == before_all, at_start).otherwise(F.col("_to")).alias("status"),
    )


def _counts_at_day_ends(
    segments: DataFrame, groups: list[str], last_day: Column, *, sundays_only: bool = False
) -> DataFrame:
    """Running counts per (groups, status, day) from segment starts up to ``last_day``.

    Each segment adds one at its start day and removes one at its end day. The
    net change per (groups, status, day) is accumulated along each series with
    one window, and every change day is expanded to the days before the series'
    next change, so each (groups, status) series is a handful of rows per
    calendar day at most.
    """
    keys = [*groups, "status"]
    moves = F.array(
        F.struct(F.col("start_day").alias("day"), F.lit(1).alias("d")),
        F.when(F.col("end_day").isNotNull(), F.struct(F.col("end_day").alias("day"), F.lit(-1).alias("d"))),
    )
    deltas = (
        segments.select(*keys, F.explode(F.array_compact(moves)).alias("_m"))
        .groupBy(*keys, F.col("_m.day").alias("day"))
        .agg(F.sum("_m.d").alias("_d"))
    )
    w = Window.partitionBy(*keys).orderBy("day")
    series = deltas.select(
        *keys, "day",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("issues"),
        F.lead("day").over(w).alias("_next"),
    ).where(F.col("day") <= last_day)
    until = F.least(F.coalesce(F.date_sub("_next", 1), last_day), last_day)
    start = F.col("day")
    step = F.expr("INTERVAL 1 DAY")
    if sundays_only:
        start = F.date_add(start, F.pmod(F.lit(8) - F.dayofweek(start), F.lit(7)))
        step = F.expr("INTERVAL 7 DAYS")
    days = F.when(start <= until, F.sequence(start, until, step)).otherwise(F.array().cast("array<date>"))
    return series.select(*keys, F.explode(days).alias("day"), "issues").select(*keys, "day", "issues")


def status_counts_daily(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """In-scope issues in each status at the end of each UTC day up to as_of's date."""
    segments = _day_segments(issues, changelog, rules)
    counts = _counts_at_day_ends(segments, [], F.to_date(tm.instant(rules.as_of)))
    return counts.where(F.col("issues") > 0).select("day", "status", F.col("issues").cast("long"))


def cumulative_flow_weekly(
    issues: DataFrame, changelog: DataFrame, components: DataFrame, calendar: DataFrame, rules: Rules
) -> DataFrame:
    """In-scope issues per team and status at the end of each calendar week (Sunday)."""
    segments = _day_segments(issues, changelog, rules).join(
        issue_teams(issues, components, rules), "id", "inner"
    )
    first_created = in_scope(issues, rules).agg(F.to_date(F.min("created"))).first()[0]
    as_of_day = rules.as_of.astimezone(timezone.utc).date()
    ends = {
        row["dt"]: row["end_week_dt"]
        for row in calendar.where(F.col("dt").isin([d for d in (first_created, as_of_day) if d is not None]))
        .select("dt", "end_week_dt").collect()
    }
    first_end = ends.get(first_created, first_created)
    last_end = ends.get(as_of_day, as_of_day)
    week_ends = (
        calendar.select(F.col("end_week_dt").alias("week_end"))
        .where((F.col("week_end") >= F.lit(first_end)) & (F.col("week_end") <= F.lit(last_end)))
        .distinct()
    )
    last = F.lit(last_end)
    counts = _counts_at_day_ends(segments, ["team"], last, sundays_only=True)
    return (
        counts.join(week_ends, counts["day"] == week_ends["week_end"], "inner")
        .where(F.col("issues") > 0)
        .select("week_end", "team", "status", F.col("issues").cast("long"))
    )


# ---------------------------------------------------------------- throughput and arrivals

def weekly_throughput(issues: DataFrame, components: DataFrame, calendar: DataFrame, rules: Rules) -> DataFrame:
    """Finished issues and story points per team and calendar week of completion."""
    done = finished(issues, rules).select(
        "id", F.to_date("done").alias("_dt"), lab.story_points(F.col("labels"), rules).alias("sp")
    )
    weeks = calendar.select(F.col("dt").alias("_dt"), F.col("start_week_dt").alias("week_start"))
    rows = done.join(weeks, "_dt", "inner").join(issue_teams(issues, components, rules), "id", "inner")
    return rows.groupBy("team", "week_start").agg(
        F.count_distinct("id").alias("issues"),
        F.sum(F.coalesce(F.col("sp"), F.lit(0))).cast("long").alias("story_points"),
    )


def _month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def created_vs_resolved(issues: DataFrame, rules: Rules) -> DataFrame:
    """Monthly arrivals and completions of in-scope issues with the running backlog."""
    scoped = in_scope(issues, rules)
    events = scoped.select(_month_start(F.to_date("created")).alias("m"), F.lit(1).alias("c"), F.lit(0).alias("r")).unionByName(
        scoped.where(F.col("done").isNotNull()).select(
            _month_start(F.to_date("done")).alias("m"), F.lit(0).alias("c"), F.lit(1).alias("r")
        )
    )
    per_month = events.groupBy("m").agg(F.sum("c").alias("created"), F.sum("r").alias("resolved"))
    span = per_month.agg(F.min("m").alias("_a"), F.max("m").alias("_b"))
    months = span.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    full = months.join(per_month, "m", "left").select(
        "m", F.coalesce("created", F.lit(0)).cast("long").alias("created"),
        F.coalesce("resolved", F.lit(0)).cast("long").alias("resolved"),
    )
    net = F.col("created") - F.col("resolved")
    running = F.sum(net).over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0))
    return full.select(
        F.date_format("m", "yyyy-MM").alias("month"), "created", "resolved", net.alias("net"),
        running.cast("long").alias("backlog_end"),
    )


def aging_wip(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Age, time since last status change and idle time of open in-scope issues at as_of."""
    as_of = tm.instant(rules.as_of)
    open_ = in_scope(issues, rules).where(
        F.col("done").isNull() & (F.col("status") != F.lit(rules.done_status))
    ).select("id", "key", "status", "assignee_key", "created")
    latest = changelog.groupBy(F.col("issue_id").alias("id")).agg(
        F.max(F.when(F.col("field_id") == F.lit(STATUS_FIELD), F.col("created"))).alias("_status_at"),
        F.max("created").alias("_any_at"),
    )
    return open_.join(latest, "id", "left").select(
        "key", "status", "assignee_key",
        tm.days_between(as_of, "created", 2).alias("age_days"),
        tm.days_between(as_of, "_status_at", 2).alias("status_age_days"),
        tm.days_between(as_of, "_any_at", 2).alias("idle_days"),
    )


def rework_counts(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Reopenings, returns to Backlog after the cycle started, and review rejections."""
    items = scoped_status_rows(issues, changelog, rules, once=True)
    starts = scoped_status_rows(issues, changelog, rules, once=False).groupBy("issue_id").agg(
        F.min(F.when(F.col("from_string") == F.lit(rules.backlog_status), F.col("created"))).alias("_start")
    )
    done = F.lit(rules.done_status)
    reviews = list(rules.review_statuses)
    back_to = ["In Progress", "To Do"]
    rows = items.join(starts, "issue_id", "inner")
    return rows.groupBy("key").agg(
        F.count_if((F.col("from_string") == done) & (F.col("to_string") != done)).cast("int").alias("reopens"),
        F.count_if(
            (F.col("to_string") == F.lit(rules.backlog_status)) & (F.col("created") > F.col("_start"))
        ).cast("int").alias("backlog_returns"),
        F.count_if(F.col("from_string").isin(reviews) & F.col("to_string").isin(back_to)).cast("int").alias(
            "review_rejections"
        ),
    )


def flow_efficiency(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Share of each finished issue's lead time spent in active work statuses."""
    done = finished(issues, rules).select("key")
    tis = time_in_status(issues, changelog, rules).select("key", "in_progress_days", "in_review_days")
    lt = lead_and_cycle_days(issues, changelog, rules).select("key", "lt_days")
    rows = done.join(tis, "key", "left").join(lt, "key", "inner")
    active = F.coalesce("in_progress_days", F.lit(0.0)) + F.coalesce("in_review_days", F.lit(0.0))
    eff = F.when(F.col("lt_days") > 0, tm.round_half_even(active / F.col("lt_days"), 4))
    return rows.select("key", active.alias("active_days"), "lt_days", eff.alias("efficiency"))


def transition_matrix(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Counts of moves between each pair of statuses and the median stay before moving."""
    visits = status_visits(issues, changelog, rules, preceding=True).select(
        "issue_id", "from_string", F.col("status").alias("to_string"),
        tm.hours_between("entered_at", "prev_created").alias("_stay"),
    )
    counts = [F.count(F.lit(1)).alias("changes"), F.count_distinct("issue_id").alias("issues")]
    return exact_median(visits, ["from_string", "to_string"], "_stay", "median_hours", extra=counts)


def top_status_paths(issues: DataFrame, changelog: DataFrame, rules: Rules, n: int = 20) -> DataFrame:
    """The ``n`` most common status paths of finished in-scope issues.

    A path is the first change's from_string followed by every change's
    to_string, joined by ' > ' (NULL written as 'NULL'). Each issue's path is
    first reduced to a signature: two XOR-combined hashes of its (position,
    status) steps and its length, an aggregate that combines map-side. Paths
    are counted by signature, and strings are built only for one issue of each
    signature that can still rank (count at least the n-th largest count), so
    no other issue's history is gathered.
    """
    done = finished(issues, rules).select(F.col("id").alias("issue_id"))
    visits = status_visits(issues, changelog, rules).join(done, "issue_id", "left_semi")

    def shown(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("NULL"))

    steps = visits.where(F.col("seq") == 1).select("issue_id", F.lit(0).alias("pos"), shown("from_string").alias("tok"))
    steps = steps.unionByName(visits.select("issue_id", F.col("seq").alias("pos"), shown("status").alias("tok")))
    signed = steps.groupBy("issue_id").agg(
        F.bit_xor(F.xxhash64(F.lit("a"), "pos", "tok")).alias("_s1"),
        F.bit_xor(F.xxhash64(F.lit("b"), "pos", "tok")).alias("_s2"),
        F.count(F.lit(1)).alias("_len"),
    )
    counts = signed.groupBy("_s1", "_s2", "_len").agg(
        F.count(F.lit(1)).alias("issues"), F.min("issue_id").alias("_rep")
    )
    floor = counts.orderBy(F.col("issues").desc()).limit(n).agg(F.min("issues")).first()[0]
    if floor is None:
        return counts.select(
            F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("path"), "issues",
            F.lit(None).cast("double").alias("share"),
        ).limit(0)
    candidates = counts.where(F.col("issues") >= F.lit(floor))
    reps = candidates.select(F.col("_rep").alias("issue_id"))
    texts = (
        steps.join(reps, "issue_id", "left_semi")
        .groupBy("issue_id")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "tok"))).alias("_steps"))
        .select(F.col("issue_id").alias("_rep"), F.concat_ws(" > ", F.transform("_steps", lambda x: x["tok"])).alias("path"))
    )
    total = signed.agg(F.count(F.lit(1))).scalar()
    order = [F.col("issues").desc(), F.col("path").asc()]
    top = candidates.join(texts, "_rep", "inner").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "path", "issues", tm.round_half_even(F.col("issues") / total, 6).alias("share"),
    )


def handoffs(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Reassignments of each in-scope issue and how many distinct people held it."""
    scoped = in_scope(issues, rules).select(F.col("id").alias("issue_id"), "key")
    items = unique_items(changelog.where(F.col("field_id") == F.lit("assignee")))
    per_issue = items.groupBy("issue_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("to_string").alias("_people"),
        F.count_if(F.col("to_string").isNull()).alias("_none"),
    )
    return scoped.join(per_issue, "issue_id", "left").select(
        "key",
        F.coalesce("_n", F.lit(0)).cast("int").alias("reassignments"),
        F.coalesce("_people", F.lit(0)).cast("int").alias("distinct_assignees"),
        F.coalesce("_none", F.lit(0)).cast("int").alias("unassigned"),
    )


def first_response(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Time from creation to the first status change of each in-scope issue."""
    scoped = in_scope(issues, rules).select(F.col("id").alias("issue_id"), "key", "created")
    first = status_rows(changelog).groupBy("issue_id").agg(F.min("created").alias("first_change_at"))
    return scoped.join(first, "issue_id", "left").select(
        "key", "first_change_at", tm.hours_between("first_change_at", "created", 2).alias("response_hours")
    )


def review_sla_breaches(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Review stays longer than the allowed days; open stays run to as_of."""
    visits = status_visits(issues, changelog, rules).where(F.col("status").isin(list(rules.review_statuses)))
    end = F.coalesce(F.col("left_at"), tm.instant(rules.as_of))
    length = tm.micros_between(end, "entered_at")
    return visits.where(length > F.lit(int(rules.review_limit_days * DAY))).select(
        "key", "seq", "status", "entered_at", "left_at",
        tm.days_between(end, "entered_at", 4).alias("days"), F.col("left_at").isNull().alias("open"),
    )


def month_pieces(start: str, end: str) -> Column:
    """Array of (month_start, piece_start, piece_end) cutting [start, end) at UTC month starts."""
    months = F.sequence(F.trunc(F.to_date(F.col(start)), "month"), F.trunc(F.to_date(F.col(end)), "month"),
                        F.expr("INTERVAL 1 MONTH"))

    def piece(m):
        m_start = m.cast("timestamp")
        m_end = F.add_months(m, 1).cast("timestamp")
        return F.struct(
            m.alias("month_start"),
            F.greatest(F.col(start), m_start).alias("piece_start"),
            F.least(F.col(end), m_end).alias("piece_end"),
        )

    return F.transform(months, piece)


def stay_pieces(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Stays of in-scope issues cut at month starts: issue_id, key, status, month, days.

    A stay that has not ended runs to as_of.
    """
    visits = status_visits(issues, changelog, rules).withColumn(
        "_end", F.coalesce(F.col("left_at"), tm.instant(rules.as_of))
    ).where(F.col("_end") > F.col("entered_at"))
    return visits.select(
        "issue_id", "key", "status", F.explode(month_pieces("entered_at", "_end")).alias("p")
    ).where(F.col("p.piece_end") > F.col("p.piece_start")).select(
        "issue_id", "key", "status", F.date_format("p.month_start", "yyyy-MM").alias("month"),
        tm.days_between("p.piece_end", "p.piece_start").alias("days"),
    )


def status_days_by_team_month(issues: DataFrame, changelog: DataFrame, components: DataFrame, rules: Rules) -> DataFrame:
    """Days spent in each status per team and calendar month, stays cut at month starts.

    Pieces are summed per issue, month and status before they meet the teams, so an
    issue with very many stays brings few rows to the join.
    """
    teams = issue_teams(issues, components, rules).withColumnRenamed("id", "issue_id")
    spent = stay_pieces(issues, changelog, rules).groupBy("issue_id", "month", "status").agg(F.sum("days").alias("days"))
    return spent.join(teams, "issue_id", "inner").groupBy("team", "month", "status").agg(
        F.sum("days").alias("days"), F.count(F.lit(1)).alias("issues")
    )


def blocked_time(issues: DataFrame, changelog: DataFrame, components: DataFrame, rules: Rules) -> DataFrame:
    """Days each in-scope issue spent blocked per team and calendar month.

    Blocked is not a tracked status, so the published marts leave this time out.
    An issue of two teams has the same days under both.
    """
    blocked = stay_pieces(issues, changelog, rules).where(F.col("status") == F.lit("Blocked"))
    days = blocked.groupBy("issue_id", "key", "month").agg(F.sum("days").alias("days"))
    teams = issue_teams(issues, components, rules).withColumnRenamed("id", "issue_id")
    return days.join(teams, "issue_id", "inner").select("key", "team", "month", "days")


def working_days_cycle_time(
    issues: DataFrame, changelog: DataFrame, calendar: DataFrame, rules: Rules
) -> DataFrame:
    """Cycle and lead time in working days of the calendar.

    With W(d) the working days up to and including date d, the working days
    after date a up to date b are W(b) − W(a), which is also the signed count
    when b precedes a. W is accumulated over every date of the calendar's span,
    so a date missing from the calendar counts as not working; dates before
    the span have W = 0 and dates after it the span's total.
    """
    cum, upto_value = working_day_index(calendar)

    starts = scoped_status_rows(issues, changelog, rules, once=False).where(
        F.col("from_string") == F.lit(rules.backlog_status)
    ).groupBy("issue_id").agg(F.min("created").alias("_cycle"))
    rows = in_scope(issues, rules).select(F.col("id").alias("issue_id"), "key", "created", "done").join(
        starts, "issue_id", "left"
    ).select(
        "key",
        F.to_date("created").alias("_a"),
        F.to_date("_cycle").alias("_c"),
        F.to_date(F.coalesce("done", tm.instant(rules.as_of))).alias("_b"),
    )
    for name in ("a", "b", "c"):
        table = cum.select(F.col("dt").alias(f"_{name}_dt"), F.col("w").alias(f"_{name}_w"))
        rows = rows.join(table, F.col(f"_{name}") == F.col(f"_{name}_dt"), "left")

    def upto(name: str) -> Column:
        return upto_value(F.col(f"_{name}"), F.col(f"_{name}_w"))

    return rows.select(
        "key", (upto("b") - upto("c")).cast("int").alias("ct_work_days"),
        (upto("b") - upto("a")).cast("int").alias("lt_work_days"),
    )


def working_day_index(calendar: DataFrame):
    """(dt, w) with W = working days up to and including dt, and a clamp for dates outside the span.

    W is accumulated over every date of the calendar's span, so a date missing
    from the calendar counts as not working; dates before the span have W = 0
    and dates after it the span's total. The table has one row per calendar
    day, independent of the data.
    """
    span = calendar.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("dt")).join(
        calendar.select("dt", "day_type"), "dt", "left"
    )
    working = F.when(F.col("day_type") == F.lit("working"), 1).otherwise(0)
    cum = days.select("dt", F.sum(working).over(Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)).alias("w"))
    bounds = cum.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"), F.max("w").alias("total")).first()

    def upto_value(date: Column, looked_up: Column) -> Column:
        if bounds["lo"] is None:
            return F.when(date.isNotNull(), F.lit(0))
        return (
            F.when(date < F.lit(bounds["lo"]), F.lit(0))
            .when(date > F.lit(bounds["hi"]), F.lit(bounds["total"]))
            .otherwise(looked_up)
        )

    return cum, upto_value


def working_days_time_in_status(
    issues: DataFrame, changelog: DataFrame, calendar: DataFrame, rules: Rules
) -> DataFrame:
    """Working days each in-scope issue spent in each tracked status, over its closed stays.

    A stay from date a to date b covers the working days after a up to b,
    W(b) − W(a), as cycle time in working days counts them. Stays are taken
    once per change item; a status entered only through open stays gives 0 and
    one never entered gives NULL.
    """
    cum, upto_value = working_day_index(calendar)
    visits = status_visits(issues, changelog, rules).select(
        "key", "status", F.to_date("entered_at").alias("_a"), F.to_date("left_at").alias("_b")
    )
    for name in ("a", "b"):
        table = cum.select(F.col("dt").alias(f"_{name}_dt"), F.col("w").alias(f"_{name}_w"))
        visits = visits.join(table, F.col(f"_{name}") == F.col(f"_{name}_dt"), "left")
    days = upto_value(F.col("_b"), F.col("_b_w")) - upto_value(F.col("_a"), F.col("_a_w"))
    sums = [
        F.sum(F.when(F.col("status") == F.lit(status), F.coalesce(days, F.lit(0)))).cast("int").alias(
            column.replace("_days", "_work_days")
        )
        for status, column in rules.tracked_statuses
    ]
    return visits.groupBy("key").agg(*sums)
