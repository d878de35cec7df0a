"""Sprint operators: positional sprint listing and its preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.labels import story_points
from flowmetrics.operators.transitions import unique_items


def sprint_issues(issues: DataFrame, components: DataFrame, sprint: str, project: str) -> DataFrame:
    """Issues of ``project`` listed in ``sprint``, sprints paired with components by position.

    Position i of the sprint list meets position i of the component list; the
    shorter, NULL or empty list gives NULL at missing positions. No status or
    type exclusion applies.
    """
    empty_s = F.array().cast("array<string>")
    empty_c = F.array().cast("array<bigint>")
    pairs = F.arrays_zip(
        F.coalesce(F.col("sprints"), empty_s).alias("sprint"),
        F.coalesce(F.col("components"), empty_c).alias("component_id"),
    )
    listed = (
        issues.where(F.col("project_key") == F.lit(project))
        .where(F.array_contains(F.col("sprints"), F.lit(sprint)))
        .select("key", "status", "done", "labels", F.inline(pairs))
        .where(F.col("sprint") == F.lit(sprint))
    )
    names = components.select(F.col("id").alias("component_id"), F.col("name").alias("component_name"))
    return listed.join(names, "component_id", "left").select(
        "key", "status", "done", "labels", "component_id", "sprint", "component_name"
    )


def sprint_preview(issues: DataFrame, components: DataFrame, sprint: str, project: str, n: int = 10) -> DataFrame:
    """First ``n`` rows of the sprint listing by key (binary order), then component id, NULL first."""
    rows = sprint_issues(issues, components, sprint, project)
    return rows.orderBy(F.col("key").asc(), F.col("component_id").asc_nulls_first()).limit(n)


def sprint_membership(issues: DataFrame, sprints: DataFrame) -> DataFrame:
    """(sprint, issue) pairs from the issues' sprint lists, with position and whether the sprint is known.

    A name listed twice gives one row at its first position; NULL names and
    NULL or empty lists give none.
    """
    listed = issues.select(
        "id", "key", "sprints",
        F.explode(F.array_distinct(F.filter(F.col("sprints"), lambda s: s.isNotNull()))).alias("sprint"),
    )
    known = sprints.select(F.col("name").alias("sprint"), F.lit(True).alias("_known"))
    rows = listed.join(known, "sprint", "left")
    position = F.array_position(F.col("sprints"), F.col("sprint")).cast("int")
    return rows.select(
        "sprint", "id", "key", position.alias("position"),
        (position == F.size("sprints")).alias("is_last"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def _members(issues: DataFrame, sprints: DataFrame, rules) -> DataFrame:
    """Known-sprint members with their story points, status and completion time."""
    listed = issues.select(
        "id", "status", "done", story_points(F.col("labels"), rules).alias("sp"),
        F.explode(F.array_distinct(F.filter(F.col("sprints"), lambda s: s.isNotNull()))).alias("name"),
    )
    return listed.join(sprints, "name", "inner")


def sprint_velocity(issues: DataFrame, sprints: DataFrame, rules) -> DataFrame:
    """Committed versus completed issues and points of every closed sprint."""
    closed = sprints.where(F.col("state") == F.lit("closed"))
    members = _members(issues, closed.select("name", "start_at", "completed_at"), rules)
    completed = (
        (F.col("status") == F.lit(rules.done_status))
        & (F.col("done") >= F.col("start_at"))
        & (F.col("done") <= F.col("completed_at"))
    )
    sp = F.coalesce(F.col("sp"), F.lit(0))
    per = members.groupBy("name").agg(
        F.count(F.lit(1)).alias("committed_issues"),
        F.sum(sp).alias("committed_points"),
        F.count_if(completed).alias("completed_issues"),
        F.sum(F.when(completed, sp).otherwise(0)).alias("completed_points"),
    )
    return closed.select("name", "board").join(per, "name", "left").select(
        F.col("name").alias("sprint"), "board",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("committed_issues", "committed_points", "completed_issues", "completed_points")],
    )


def sprint_burndown(issues: DataFrame, sprints: DataFrame, sprint: str, rules) -> DataFrame:
    """Remaining issues and points at the end of each day of one sprint, with the ideal line.

    A member counts as remaining on day d unless it was done before the next
    midnight; the ideal line falls linearly from all members' points to 0.
    """
    target = sprints.where(F.col("name") == F.lit(sprint)).select("name", "start_at", "end_at")
    members = _members(issues, target, rules).select(
        F.to_date("done").alias("_done_day"), F.coalesce(F.col("sp"), F.lit(0)).alias("sp")
    )
    head = target.select(F.to_date("start_at").alias("a"), F.to_date("end_at").alias("b")).first()
    if head is None:
        raise ValueError(f"unknown sprint {sprint!r}")
    first, last = head["a"], head["b"]
    totals = members.agg(F.count(F.lit(1)).alias("n"), F.sum("sp").alias("p")).first()
    n_members, points = int(totals["n"]), int(totals["p"] or 0)
    span = (last - first).days

    days = target.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    finished_on = members.where(F.col("_done_day").isNotNull() & (F.col("_done_day") <= F.lit(last))).groupBy(
        F.greatest(F.col("_done_day"), F.lit(first)).alias("day")
    ).agg(F.count(F.lit(1)).alias("_dn"), F.sum("sp").alias("_dp"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = days.join(finished_on, "day", "left").select(
        "day",
        F.sum(F.coalesce("_dn", F.lit(0))).over(upto).alias("_done_n"),
        F.sum(F.coalesce("_dp", F.lit(0))).over(upto).alias("_done_p"),
    )
    i = F.datediff(F.col("day"), F.lit(first)).cast("double")
    ideal = F.lit(float(points)) * (F.lit(1.0) - F.try_divide(i, F.lit(float(span))))
    return running.select(
        "day",
        (F.lit(n_members) - F.col("_done_n")).cast("long").alias("remaining_issues"),
        (F.lit(points) - F.col("_done_p")).cast("long").alias("remaining_points"),
        ideal.alias("ideal_points"),
    )


def _sprint_list(value: str):
    return F.filter(F.split(F.coalesce(F.col(value), F.lit("")), ", "), lambda s: s != F.lit(""))


def sprint_scope_change(changelog: DataFrame, sprints: DataFrame) -> DataFrame:
    """Issues added to or removed from each sprint after it started, from Sprint field changes."""
    changes = changelog.where(F.col("field_id") == F.lit("Sprint"))
    sprint_items = unique_items(changes, ["issue_id", "created", "from_string", "to_string"]).select(
        "issue_id", "created", _sprint_list("to_string").alias("_to"), _sprint_list("from_string").alias("_from")
    )
    moves = sprint_items.select(
        "issue_id", "created", F.explode(F.array_except("_to", "_from")).alias("name"), F.lit(1).alias("_add")
    ).unionByName(
        sprint_items.select(
            "issue_id", "created", F.explode(F.array_except("_from", "_to")).alias("name"), F.lit(0).alias("_add")
        )
    )
    timed = moves.join(sprints.select("name", "start_at", "end_at"), "name", "inner").where(
        (F.col("created") > F.col("start_at")) & (F.col("created") <= F.col("end_at"))
    )
    per = timed.groupBy("name").agg(
        F.count_distinct(F.when(F.col("_add") == 1, F.col("issue_id"))).alias("added_after_start"),
        F.count_distinct(F.when(F.col("_add") == 0, F.col("issue_id"))).alias("removed_after_start"),
    )
    return per.where((F.col("added_after_start") > 0) | (F.col("removed_after_start") > 0)).select(
        F.col("name").alias("sprint"), "added_after_start", "removed_after_start"
    )


def sprint_carryover(issues: DataFrame, sprints: DataFrame) -> DataFrame:
    """Members of each known sprint that also sit in a later sprint of the same board."""
    members = sprint_membership(issues, sprints).where(F.col("known")).select("sprint", "id")
    info = sprints.select(F.col("name").alias("sprint"), "board", "start_at")
    rows = members.join(info, "sprint", "inner")
    latest = rows.groupBy("id", "board").agg(F.max("start_at").alias("_latest"))
    flagged = rows.join(latest, ["id", "board"], "inner").withColumn(
        "_carried", F.col("start_at") < F.col("_latest")
    )
    per = flagged.groupBy("sprint", "board").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("_carried").alias("carried_over")
    )
    return per.select(
        "sprint", "board", "members", "carried_over",
        F.rint(F.col("carried_over") / F.col("members") * 10_000.0).alias("_r"),
    ).select("sprint", "board", "members", "carried_over", (F.col("_r") / 10_000.0).alias("carry_rate"))
