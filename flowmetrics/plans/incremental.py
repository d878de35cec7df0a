"""Incremental refresh of stats_detailed: recompute the issues whose rows can change, rewrite their parts."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators.issues import in_scope, issue_facts
from flowmetrics.plans import marts
from flowmetrics.plans.refresh import PARTS, load_watermark
from flowmetrics.rules import Rules
from flowmetrics.session import checkpoint_root
from flowmetrics.sources import versions
from flowmetrics.sources.tables import Tracker

NAME = "stats_detailed"


def publish_detailed(spark: SparkSession, t: Tracker, rules: Rules, location: str) -> DataFrame:
    """Compute stats_detailed in full and publish it, ready to be refreshed."""
    rows = marts.stats_detailed(t, rules)
    versions.switch(spark, location, {NAME: versions.write(rows, location, NAME, PARTS[NAME], **load_watermark(t))})
    return versions.read(spark, location, NAME)


def affected_keys(t: Tracker, previous: DataFrame, watermark: int, rules: Rules) -> DataFrame:
    """Keys of issues whose stats_detailed rows may differ from ``previous``.

    Those with change rows loaded after ``watermark`` (microseconds), those still open, as
    their times move with as_of, and those for which the tables besides the change log now
    say something else than the published row: edited issues, renamed or deleted epics,
    users and components, and issues that came into scope, left it or were deleted.
    """
    loaded = t.changelog.where(F.unix_micros("loaded_at") > watermark).select(F.col("issue_id").alias("id")).distinct()
    facts = issue_facts(t.issues, t.users, t.components, rules).select(*marts.issue_columns(rules))
    now = marts.with_reported_type(facts, rules)
    both = now.withColumn("_side", F.lit(1)).unionByName(previous.select(*now.columns).withColumn("_side", F.lit(0)))
    differ = both.groupBy(*now.columns).agg(F.min("_side").alias("_low"), F.max("_side").alias("_high")).where("_low = _high")
    parts = [
        t.issues.join(loaded, "id", "left_semi").select("key"),
        in_scope(t.issues, rules).where(F.col("done").isNull()).select("key"),
        differ.select("key"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def refresh_detailed(spark: SparkSession, t: Tracker, rules: Rules, location: str) -> DataFrame:
    """Bring the published stats_detailed of ``location`` to ``rules.as_of`` and return it.

    Only affected issues are recomputed, and only the parts of the table that hold them, or
    will, are rewritten. The new parts and the new load watermark become current in one
    switch: a run stopped before it changes nothing, and can simply be repeated.
    """
    checkpoint_root(spark)
    published = versions.current(spark, location).get(NAME)
    if published is None:
        return publish_detailed(spark, t, rules, location)
    previous = versions.read(spark, location, NAME)
    affected = affected_keys(t, previous, int(published["properties"]["watermark"]), rules).checkpoint()
    issues = t.issues.join(affected, "key", "left_semi")
    changelog = t.changelog.join(issues.select(F.col("id").alias("issue_id")), "issue_id", "left_semi")
    rows = marts.detail_rows(replace(t, issues=issues, changelog=changelog), rules, epics_from=t.issues)
    rewritten = marts.with_reported_type(rows, rules).select(*marts.DETAIL_COLUMNS).to(previous.schema).checkpoint()
    versions.merge(spark, location, NAME, rewritten, affected, PARTS[NAME], **load_watermark(t))
    return versions.read(spark, location, NAME)
