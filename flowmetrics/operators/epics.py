"""Epic operators: progress roll-up and top-level ancestors through epic links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.labels import story_points
from flowmetrics.rules import Rules
from flowmetrics.session import checkpoint_root


def epic_rollup(issues: DataFrame, rules: Rules) -> DataFrame:
    """Children, finished and canceled children, points and dates of every epic."""
    epic_type = F.lit(rules.epic_type)
    epics = issues.where(F.col("issue_type") == epic_type).select(
        F.col("key").alias("epic_key"), F.col("summary").alias("epic_name")
    )
    children = issues.where(
        F.col("epic").isNotNull() & (F.col("issue_type").isNull() | (F.col("issue_type") != epic_type))
    ).select(
        F.col("epic").alias("epic_key"), "status", "created", "done",
        F.coalesce(story_points(F.col("labels"), rules), F.lit(0)).alias("sp"),
    )
    is_done = F.col("status") == F.lit(rules.done_status)
    per = children.groupBy("epic_key").agg(
        F.count(F.lit(1)).alias("children"),
        F.count_if(is_done).alias("done_children"),
        F.count_if(F.col("status") == F.lit("Canceled")).alias("canceled_children"),
        F.sum("sp").cast("long").alias("points"),
        F.sum(F.when(is_done, F.col("sp")).otherwise(0)).cast("long").alias("done_points"),
        F.min("created").alias("first_created"),
        F.max("done").alias("last_done"),
    )
    counts = ("children", "done_children", "canceled_children", "points", "done_points")
    return epics.join(per, "epic_key", "left").select(
        "epic_key", "epic_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "first_created", "last_done",
    )


def epic_roots(issues: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Top-level ancestor of every issue with an epic link, at any depth.

    The walk starts once from each distinct epic, not from each issue, and all
    walks advance together, one link per round, as a join with the links of
    issues that are some issue's epic (checkpointed once). Each walk keeps the
    keys it has visited, so a cycle is caught the first time a key repeats.
    Lineage is cut with ``checkpoint`` every few rounds. Issues take their
    epic's outcome in one join at the end.
    """
    checkpoint_root(issues.sparkSession)
    targets = issues.where(F.col("epic").isNotNull()).select(F.col("epic").alias("key")).distinct()
    parents = (
        issues.join(targets, "key", "left_semi")
        .select(F.col("key").alias("_at"), F.col("epic").alias("_parent"), F.lit(True).alias("_known"))
        .checkpoint()
    )
    walks = targets.select(
        F.col("key").alias("epic"), F.col("key").alias("_at"), F.array().cast("array<string>").alias("_seen"),
        F.lit(1).alias("depth"),
    )
    outcome = (
        F.when(F.array_contains("_seen", F.col("_at")), F.lit("cycle"))
        .when(F.col("_known").isNull(), F.lit("broken"))
        .when(F.col("_parent").isNull(), F.lit("root"))
    )
    done = None
    rounds = 0
    while True:
        stepped = walks.join(parents, "_at", "left").withColumn("_stop", outcome)
        finished = stepped.where(F.col("_stop").isNotNull()).select("epic", "_at", "depth", "_stop")
        moving = stepped.where(F.col("_stop").isNull()).select(
            "epic", F.col("_parent").alias("_at"), F.concat("_seen", F.array("_at")).alias("_seen"),
            (F.col("depth") + 1).alias("depth"),
        )
        done = finished if done is None else done.unionByName(finished)
        rounds += 1
        if rounds % checkpoint_every == 0:
            moving = moving.checkpoint()
            done = done.checkpoint()
        if moving.isEmpty():
            break
        walks = moving
    return issues.select("key", "epic").join(done, "epic", "inner").select(
        "key",
        F.when(F.col("_stop") == "root", F.col("_at")).alias("root_key"),
        F.when(F.col("_stop") == "root", F.col("depth")).cast("int").alias("depth"),
        (F.col("_stop") == "broken").alias("broken"),
        (F.col("_stop") == "cycle").alias("cycle"),
    )
