"""Held-out accuracy of the lead-time model against the group-median baseline."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from flowmetrics.operators import model as mdl
from flowmetrics.operators.flow import finished
from flowmetrics.operators.issues import in_scope, issue_teams
from flowmetrics.operators.transitions import lead_and_cycle_days
from flowmetrics.plans import jobs
from flowmetrics.rules import DEFAULT_RULES
from flowmetrics.sources import sinks
from flowmetrics.sources.tables import load_tracker

CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_model_beats_group_median_baseline(spark, scratch):
    r = DEFAULT_RULES
    t = load_tracker(spark, str(data_root() / "sf0.01"))
    predictions, best, scores = mdl.lead_time_model(t.issues, t.changelog, t.components, r, CUTOFF, scratch)
    lt = lead_and_cycle_days(t.issues, t.changelog, r)
    first_team = issue_teams(t.issues, t.components, r).groupBy("id").agg(F.min("team").alias("team"))
    done = finished(t.issues, r).join(first_team, "id", "left").join(lt, "key").select(
        "key", "issue_type", "team", "lt_days", "done", "created"
    )
    train = done.where(F.col("done") < F.lit(CUTOFF))
    overall = train.agg(F.median("lt_days")).first()[0]
    groups = train.groupBy("issue_type", "team").agg(F.median("lt_days").alias("base"))
    test = done.where(F.col("created") >= F.lit(CUTOFF)).join(predictions, "key")
    scored = test.join(groups, [test["issue_type"].eqNullSafe(groups["issue_type"]),
                                test["team"].eqNullSafe(groups["team"])], "left")
    row = scored.agg(
        F.avg(F.abs(F.col("predicted_lt_days") - F.col("lt_days"))).alias("model"),
        F.avg(F.abs(F.coalesce(F.col("base"), F.lit(overall)) - F.col("lt_days"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row["n"] > 0
    assert row["model"] <= row["baseline"], (best, scores, row)
    assert predictions.where(F.col("predicted_lt_days") < 0).count() == 0
    assert predictions.count() == in_scope(t.issues, r).where(F.col("created") >= F.lit(CUTOFF)).count()


@pytest.mark.parametrize("name", [*mdl.MEDIAN_LEVELS, "boosted_trees"])
def test_saved_candidate_predicts_new_issues(spark, scratch, name):
    t = load_tracker(spark, str(data_root() / "sf0.001"))
    feats = mdl.creation_features(t.issues, t.components, DEFAULT_RULES)
    days = (F.unix_micros("done") - F.unix_micros("created")) / F.lit(86_400_000_000)
    train = feats.where("done IS NOT NULL").withColumn("lt_days", days).withColumn("_log_lt", F.log1p(F.greatest(days, F.lit(0.0))))
    mdl.save_candidate(name, train, f"{scratch}/model")
    # a reporter and a type that training never saw
    rows = feats.withColumn("reporter_key", F.lit("someone new")).withColumn("issue_type", F.lit("new type"))
    first, again = ([r[0] for r in mdl.predict_lead_time(name, f"{scratch}/model", rows).orderBy("key").select("prediction").collect()] for _ in range(2))
    assert len(first) == feats.count() and min(first) >= 0
    assert first == again


def test_job_saves_the_chosen_model(spark, scratch):
    source = str(data_root() / "sf0.01")
    written = {r.key: r.predicted_lt_days for r in jobs.lead_time_model(spark, source, location=scratch).collect()}
    chosen = sinks.read_back(spark, scratch, "lead_time_model_candidates").where("chosen").first()
    t = load_tracker(spark, source)
    new = mdl.creation_features(t.issues, t.components, DEFAULT_RULES).where(F.col("created") >= F.lit(CUTOFF))
    again = mdl.predict_lead_time(chosen.candidate, chosen.saved_in, new).select("key", "prediction").collect()
    assert {r.key: r.prediction for r in again} == written


def test_no_issue_finished_before_the_cutoff(spark, scratch):
    t = load_tracker(spark, str(data_root() / "sf0.001"))
    early = datetime(2020, 1, 1, tzinfo=timezone.utc)
    predictions, _, scores = mdl.lead_time_model(t.issues, t.changelog, t.components, DEFAULT_RULES, early, scratch)
    assert {r.predicted_lt_days for r in predictions.collect()} == {0.0} and "boosted_trees" not in scores
