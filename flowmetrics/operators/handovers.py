"""Who the work runs through: people ranked by the issues that pass between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flowmetrics.operators.transitions import scope_keys, unique_items
from flowmetrics.rules import Rules
from flowmetrics.session import run_folder

# Share of a person's weight that follows their handovers; the rest is dealt evenly.
FOLLOWED = 0.85
# The ranking is final when a step moves less than this share of all weight.
TOLERANCE = 1e-11


def handovers(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """(giver, taker, n): how often in-scope issues went from one assignee's name to another's."""
    changes = unique_items(
        changelog.where(F.col("field_id") == "assignee"), ["issue_id", "from_string", "to_string"]
    ).where(F.col("from_string") != F.col("to_string"))
    counts = changes.groupBy("issue_id", F.col("from_string").alias("giver"), F.col("to_string").alias("taker")).count()
    return counts.join(scope_keys(issues, rules), "issue_id", "left_semi").groupBy("giver", "taker").agg(F.sum("count").alias("n"))


def handoff_network(issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Handovers given and received per person, and how central the person is.

    Centrality is the share of time a walk spends at a person when it follows a random
    handover 85 % of the time and otherwise, or from people who never hand over, starts
    anew at anyone. Each step is one join of the people's weights with the counted
    handovers; its result is written, so a lost executor costs one step. Only two sums
    per step reach the driver.
    """
    spark = issues.sparkSession
    folder = run_folder(spark, "handoff_network")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = written(handovers(issues, changelog, rules), "links")
    ends = links.select(F.col("giver").alias("person"), F.col("n").alias("given"), F.lit(0).cast("long").alias("received"))
    ends = ends.unionByName(links.select(F.col("taker").alias("person"), F.lit(0).cast("long").alias("given"), F.col("n").alias("received")))
    people = written(ends.groupBy("person").agg(F.sum("given").alias("given"), F.sum("received").alias("received")), "people")
    shares = written(
        links.join(people.select(F.col("person").alias("giver"), "given"), "giver").select("giver", "taker", (F.col("n") / F.col("given")).alias("share")),
        "shares",
    )

    n, idle = people.agg(F.count("person"), F.count_if(F.col("given") == 0)).first()
    weights = people.withColumn("centrality", F.lit(1.0 / max(n, 1)))
    resting, moved, step = idle / max(n, 1), 1.0, 0
    while n and moved > TOLERANCE:
        passed = shares.join(weights.select(F.col("person").alias("giver"), "centrality"), "giver")
        passed = passed.groupBy(F.col("taker").alias("person")).agg(F.sum(F.col("centrality") * F.col("share")).alias("_passed"))
        now = F.lit((1 - FOLLOWED + FOLLOWED * resting) / n) + FOLLOWED * F.coalesce("_passed", F.lit(0.0))
        stepped = weights.join(passed, "person", "left").select(
            "person", "given", "received", now.alias("centrality"), F.abs(now - F.col("centrality")).alias("_moved")
        )
        step += 1
        sums = Observation(f"handoff_step_{step}")
        at_rest = F.when(F.col("given") == 0, F.col("centrality")).otherwise(0.0)
        weights = written(stepped.observe(sums, F.sum(at_rest).alias("resting"), F.sum("_moved").alias("moved")), f"step_{step}")
        resting, moved = sums.get["resting"], sums.get["moved"]
    return weights.select("person", "given", "received", "centrality")
