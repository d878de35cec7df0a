"""Who held issues while they were in progress: two histories of each issue laid over each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions import time as tm
from flowmetrics.operators.flow import month_pieces
from flowmetrics.operators.sequence import by_heat, with_neighbours
from flowmetrics.operators.transitions import status_visits, unique_items
from flowmetrics.rules import Rules


def _monthly(intervals: DataFrame) -> DataFrame:
    """``intervals`` (start, end, ...) cut at UTC month starts, with their month; empty ones go."""
    cut = intervals.withColumn("_p", F.explode(month_pieces("start", "end"))).withColumns(
        {"month": F.col("_p.month_start"), "start": F.col("_p.piece_start"), "end": F.col("_p.piece_end")}
    )
    return cut.drop("_p").where("end > start")


def held_intervals(issues: DataFrame, changelog: DataFrame, users: DataFrame, spans: DataFrame) -> DataFrame:
    """Who held each issue of ``spans`` (issue_id, low, high) when, within its span: issue_id, holder, start, end.

    The new value of an assignee change holds until the next one, the old value of the first
    change before it. Without changes, the issue's present assignee held it throughout.
    """
    rows = changelog.where(F.col("field_id") == "assignee")
    ordered = by_heat(
        unique_items(rows, ["issue_id", "change_id", "created", "from_string", "to_string"]), ["issue_id"],
        lambda part, bucketed: with_neighbours(part, ["issue_id"], "created", ["change_id"], bucketed=bucketed),
        counted=rows.select("issue_id"), scope=spans,
    )
    after = ordered.select("issue_id", F.col("to_string").alias("holder"), F.greatest("created", "low").alias("start"), F.least("next_created", "high").alias("end"))
    before = ordered.where("seq = 1").select("issue_id", F.col("from_string").alias("holder"), F.col("low").alias("start"), F.least("created", "high").alias("end"))
    names = users.select(F.col("key").alias("assignee_key"), F.col("name").alias("holder"))
    unchanged = spans.join(rows.select("issue_id").distinct(), "issue_id", "left_anti")
    assigned = issues.where("assignee_key IS NOT NULL").select(F.col("id").alias("issue_id"), "assignee_key").join(names, "assignee_key")
    always = unchanged.join(assigned, "issue_id", "left").select("issue_id", "holder", F.col("low").alias("start"), F.col("high").alias("end"))
    return after.unionByName(before).unionByName(always).where("end > start")


def most_at_once(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, which are never null, the most ``pieces`` (start, end) that cover one instant.

    Starts and ends are counted through in order of time, day by day: a day starts from the
    sum of the days before it, so a group with very many pieces is spread over its days.
    """
    steps = pieces.select(*keys, F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
    )).alias("_s")).select(*keys, F.to_date("_s.at").alias("_day"), "_s.*")
    steps = steps.groupBy(*keys, "_day", "at").agg(F.sum("step").alias("step"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy(*keys, "_day").agg(F.sum("step").alias("_net"))
    days = days.withColumn("_base", F.coalesce(F.sum("_net").over(earlier), F.lit(0))).drop("_net")
    running = F.sum("step").over(Window.partitionBy(*keys, "_day").orderBy("at"))
    reached = steps.withColumn("_now", running).join(days, [*keys, "_day"])
    return reached.groupBy(*keys).agg(F.max(F.col("_now") + F.col("_base")).alias("max_parallel"))


def in_progress_by_holder(issues: DataFrame, changelog: DataFrame, users: DataFrame, rules: Rules, status: str = "In Progress") -> DataFrame:
    """Time in ``status`` per holder and UTC month: days, distinct issues, and most issues held at once.

    Stays that have not ended run to as_of. Names count as stored; no name is a holder too.
    """
    visits = status_visits(issues, changelog, rules).where(F.col("status") == status)
    stays = visits.select("issue_id", F.col("entered_at").alias("start"), F.coalesce("left_at", tm.instant(rules.as_of)).alias("end")).where("end > start")
    spans = stays.groupBy("issue_id").agg(F.min("start").alias("low"), F.max("end").alias("high"))
    held = _monthly(held_intervals(issues, changelog, users, spans)).withColumnsRenamed({"start": "_from", "end": "_to"})
    # Joined by issue and month, so that an issue with a very long history meets itself month by month.
    both = _monthly(stays).join(held, ["issue_id", "month"]).where((F.col("_from") < F.col("end")) & (F.col("start") < F.col("_to")))
    pieces = both.select(
        "issue_id", F.coalesce("holder", F.lit("")).alias("_name"), F.col("holder").isNull().alias("_none"), "month",
        F.greatest("start", "_from").alias("start"), F.least("end", "_to").alias("end"),
    )
    keys = ["_name", "_none", "month"]
    per_issue = pieces.groupBy(*keys, "issue_id").agg(F.sum(tm.micros_between("end", "start")).alias("_micros"))
    totals = per_issue.groupBy(*keys).agg((F.sum("_micros") / float(tm.MICROS_PER_DAY)).alias("days"), F.count(F.lit(1)).alias("issues"))
    return totals.join(most_at_once(pieces, keys), keys).select(
        F.when(~F.col("_none"), F.col("_name")).alias("holder"), F.date_format("month", "yyyy-MM").alias("month"), "days", "issues", "max_parallel"
    )
