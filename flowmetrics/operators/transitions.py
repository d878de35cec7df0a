"""Status-history operators: transitions, visits, time in status, cycle and lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions import time as tm
from flowmetrics.operators.issues import in_scope
from flowmetrics.operators.sequence import HOT_ROWS, by_heat, rank_among_earlier, with_neighbours
from flowmetrics.rules import Rules

STATUS_FIELD = "status"


def status_rows(changelog: DataFrame) -> DataFrame:
    """Changelog rows that change the status field."""
    return changelog.where(F.col("field_id") == F.lit(STATUS_FIELD))


def unique_items(changelog: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per change item (change_id, field_id): its first delivery, in ``columns`` (default: all).

    Deliveries of one item normally agree on everything but loaded_at; when
    they do not, the earliest-loaded one wins. The aggregation combines
    map-side, so even a heavily repeated item never gathers in one task.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in columns or changelog.columns]), F.col("loaded_at"))
    return changelog.groupBy("change_id", "field_id").agg(first.alias("_item")).select("_item.*")


def scope_keys(issues: DataFrame, rules: Rules) -> DataFrame:
    """Id and key of each in-scope issue."""
    return in_scope(issues, rules).select(F.col("id").alias("issue_id"), "key")


def ordered_status_rows(changelog: DataFrame, *, once: bool) -> DataFrame:
    """Status changes of all issues with what orders them.

    ``once`` keeps one row per change item (its first delivery); otherwise
    repeated rows stay. ``_later_first`` orders repeats of one item so that
    later deliveries come first and the first delivery is the one followed by
    the next change.
    """
    rows = status_rows(changelog)
    if once:
        rows = unique_items(rows, ["issue_id", "change_id", "from_string", "to_string", "created", "loaded_at"])
    return rows.select(
        "issue_id", "change_id", "from_string", "to_string", "created",
        (-F.unix_micros("loaded_at")).alias("_later_first"),
    )


def scoped_status_rows(issues: DataFrame, changelog: DataFrame, rules: Rules, *, once: bool) -> DataFrame:
    """Status changes of in-scope issues, with the issue key, for reports that need no order."""
    return ordered_status_rows(changelog, once=once).join(scope_keys(issues, rules), "issue_id", "inner")


ORDER = ["change_id", "_later_first"]


def status_transitions(
    issues: DataFrame, changelog: DataFrame, rules: Rules, *, ranked: bool = True, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Every status change of in-scope issues, ranked and ended.

    rank: 1 + the issue's changes out of the same status at a strictly earlier
    time. status_ended: time of the issue's next change in (created, change_id)
    order, NULL for the last one. Issues with more than ``hot_rows`` changes
    are ordered in day buckets so that no single task holds their history.
    """
    rows = ordered_status_rows(changelog, once=False)

    def order(part: DataFrame, bucketed: bool) -> DataFrame:
        part = with_neighbours(part, ["issue_id"], "created", ORDER, seq=None, bucketed=bucketed)
        if ranked:
            part = rank_among_earlier(part, ["issue_id", "from_string"], "created", bucketed=bucketed)
        else:
            part = part.withColumn("rank", F.lit(None).cast("int"))
        return part

    rows = by_heat(
        rows, ["issue_id"], order, hot_rows, counted=status_rows(changelog).select("issue_id"), scope=scope_keys(issues, rules)
    )
    return rows.select(
        "issue_id", "key", "from_string", "to_string", F.col("created").alias("log_created"),
        "rank", F.col("next_created").alias("status_ended"),
    )


def status_visits(
    issues: DataFrame, changelog: DataFrame, rules: Rules, *, preceding: bool = False, next_status: bool = False,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Each stay of an in-scope issue in a status, once per change item.

    Columns issue_id, key, seq, status, entered_at, left_at, days (4 decimals,
    NULL while open), plus from_string and change_id; with ``preceding`` also
    prev_created, with ``next_status`` also next_to_string (the status the
    following change moved to).
    """
    rows = ordered_status_rows(changelog, once=True)
    carry = ["to_string"] if next_status else []
    rows = by_heat(
        rows, ["issue_id"],
        lambda part, bucketed: with_neighbours(
            part, ["issue_id"], "created", ORDER, carry=carry, preceding=preceding, bucketed=bucketed
        ),
        hot_rows,
        counted=status_rows(changelog).select("issue_id"),
        scope=scope_keys(issues, rules),
    )
    extra = [F.col("prev_created")] if preceding else []
    extra += [F.col("next_to_string")] if next_status else []
    return rows.select(
        "issue_id", "key", "seq", F.col("to_string").alias("status"), "from_string", "change_id",
        F.col("created").alias("entered_at"), F.col("next_created").alias("left_at"),
        tm.days_between("next_created", "created", 4).alias("days"), *extra,
    )


def status_sums(transitions: DataFrame, rules: Rules) -> list:
    """Aggregates for time in each tracked status over ``status_transitions`` rows.

    Each interval is rounded to 4 decimals and summed exactly. A status entered
    only through open intervals gives 0; one never entered gives NULL.
    """
    units = tm.day_units("status_ended", "log_created", 4)
    out = []
    for status, column in rules.tracked_statuses:
        total = F.sum(F.when(F.col("to_string") == F.lit(status), F.coalesce(units, F.lit(0))))
        out.append((total / F.lit(10_000.0)).alias(column))
    return out


def time_in_status(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Days each in-scope issue with status changes spent in each tracked status."""
    tr = status_transitions(issues, changelog, rules, ranked=False)
    cols = [c for _, c in rules.tracked_statuses]
    return tr.groupBy("issue_id", "key").agg(*status_sums(tr, rules)).select("key", *cols)


def cycle_start(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Earliest exit from Backlog of each in-scope issue that has one."""
    rows = scoped_status_rows(issues, changelog, rules, once=False)
    return (
        rows.where(F.col("from_string") == F.lit(rules.backlog_status))
        .groupBy("key")
        .agg(F.min("created").alias("cycle_start"))
    )


def lead_and_cycle_days(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Lead and cycle time in days (2 decimals) of each in-scope issue, to done or as_of."""
    scoped = in_scope(issues, rules).select("key", "created", "done")
    starts = cycle_start(issues, changelog, rules)
    end = F.coalesce(F.col("done"), tm.instant(rules.as_of))
    return scoped.join(starts, "key", "left").select(
        "key",
        tm.days_between(end, "cycle_start", 2).alias("ct_days"),
        tm.days_between(end, "created", 2).alias("lt_days"),
    )


def issue_flow(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """One row per in-scope issue with status changes: issue_id, key, cycle_start, tracked-status days.

    Both come from one aggregation of the ordered transitions, grouped by the
    issue id the ordering is already partitioned by, so the changelog is
    reduced to the issue grain before it meets the issue facts.
    """
    tr = status_transitions(issues, changelog, rules, ranked=False)
    start = F.min(F.when(F.col("from_string") == F.lit(rules.backlog_status), F.col("log_created")))
    return tr.groupBy("issue_id", "key").agg(start.alias("cycle_start"), *status_sums(tr, rules))
