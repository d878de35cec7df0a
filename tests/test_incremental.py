"""The incremental refresh of stats_detailed equals the full computation, also after a stop."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from conftest import data_root
from flowmetrics.plans import marts
from flowmetrics.plans.incremental import NAME, publish_detailed, refresh_detailed
from flowmetrics.rules import DEFAULT_RULES
from flowmetrics.sources import versions
from flowmetrics.sources.tables import load_tracker


@pytest.fixture
def t(spark, scratch):
    """The tracker, after a table was published from the rows loaded 30 days earlier."""
    t = load_tracker(spark, str(data_root() / "sf0.001"))
    earlier = DEFAULT_RULES.as_of - timedelta(days=30)
    old = replace(t, changelog=t.changelog.where(F.col("loaded_at") <= F.lit(earlier)))
    publish_detailed(spark, old, DEFAULT_RULES.with_(as_of=earlier), scratch)
    return t


def refreshed(spark, t, scratch):
    return rows_of(refresh_detailed(spark, t, DEFAULT_RULES, scratch).collect())


def full(t):
    return rows_of(marts.stats_detailed(t, DEFAULT_RULES).collect())


def test_in_place_and_again(spark, scratch, t):
    assert refreshed(spark, t, scratch) == full(t)
    assert refreshed(spark, t, scratch) == full(t)


def test_unchanged_parts_are_not_rewritten(spark, scratch, t):
    refreshed(spark, t, scratch)
    before = {p["part"]: p["folder"] for p in versions.current(spark, scratch)[NAME]["parts"]}
    refreshed(spark, t, scratch)
    after = {p["part"]: p["folder"] for p in versions.current(spark, scratch)[NAME]["parts"]}
    assert len(before) > 10 and {p for p in before if before[p] != after[p]} == {"open"}


def test_a_stop_before_the_switch_leaves_the_old_table(spark, scratch, t, monkeypatch):
    old = rows_of(versions.read(spark, scratch, NAME).collect())
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(versions, "switch", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        refreshed(spark, t, scratch)
    assert rows_of(versions.read(spark, scratch, NAME).collect()) == old
    assert refreshed(spark, t, scratch) == full(t)


def test_moved_and_deleted_issues_lose_their_rows(spark, scratch, t):
    moved, deleted = [r.key for r in versions.read(spark, scratch, NAME).select("key").distinct().orderBy("key").limit(2).collect()]
    issues = t.issues.where(F.col("key") != deleted)
    own = F.col("key") == moved
    issues = issues.withColumn("project_key", F.when(own, "OPS").otherwise(F.col("project_key"))).withColumn("key", F.when(own, "OPS-999999").otherwise(F.col("key")))
    t = replace(t, issues=issues)
    assert refreshed(spark, t, scratch) == full(t)


def used_epic(t):
    named = t.issues.where("issue_type = 'Epic'").join(t.issues.where("done IS NOT NULL").select(F.col("epic").alias("key")), "key", "left_semi")
    return named.orderBy("key").first()


@pytest.mark.parametrize("deleted", [True, False])
def test_epics_without_a_newer_update_time(spark, scratch, t, deleted):
    epic = used_epic(t)
    own = F.col("id") == epic.id
    issues = t.issues.where(~own) if deleted else t.issues.withColumn("summary", F.when(own, "renamed").otherwise(F.col("summary")))
    t = replace(t, issues=issues)
    assert refreshed(spark, t, scratch) == full(t)


def test_renamed_user(spark, scratch, t):
    t = replace(t, users=t.users.withColumn("name", F.concat(F.col("name"), F.lit("!"))))
    assert refreshed(spark, t, scratch) == full(t)
