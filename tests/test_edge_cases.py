"""One-row cases: missing arrays, out-of-scope rows, ties, negative durations,
even-sized medians and empty inputs. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_root
from fixture import ts
from flowmetrics import schemas
from flowmetrics.operators import issues as iss
from flowmetrics.operators import transitions as trn
from flowmetrics.operators.sprints import sprint_issues
from flowmetrics.plans import jobs, marts
from flowmetrics.rules import DEFAULT_RULES
from flowmetrics.sources.tables import Tracker

RULES = DEFAULT_RULES.with_(as_of=dt.datetime(2024, 7, 1, 12, tzinfo=dt.timezone.utc))


def issue(i, key, typ="Задача", status="Done", comps=(1,), labels=(), sprints=(), created="2024-06-01 00:00",
          done=None, project="BC"):
    return (i, key, project, typ, status, "Medium", None, None, None, None,
            None if comps is None else list(comps), None if sprints is None else list(sprints),
            None if labels is None else list(labels), ts(created), ts(created), ts(done))


def make(spark, issues, changes=()):
    return Tracker(
        spark.createDataFrame(issues, schemas.ISSUES),
        spark.createDataFrame(
            [(iid, cid, None, "status", f, to, ts(c), ts(c)) for iid, cid, f, to, c in changes], schemas.CHANGELOG
        ),
        spark.createDataFrame([], schemas.TRACKER_USERS),
        spark.createDataFrame([(1, "SMB", "BC", False)], schemas.COMPONENTS),
        spark.createDataFrame([], schemas.SPRINTS),
        spark.createDataFrame([], schemas.CALENDAR),
    )


def test_missing_arrays(spark):
    t = make(spark, [issue(1, "BC-1", labels=None, comps=None, sprints=None),
                     issue(2, "BC-2", labels=[], comps=[], sprints=[]),
                     issue(3, "BC-3", comps=[None, 1])])
    assert [r.sp for r in iss.story_points(t.issues, RULES).orderBy("id").collect()] == [None, None, None]
    facts = iss.issue_facts(t.issues, t.users, t.components, RULES).collect()
    assert sorted((r.key, r.component) for r in facts if r.component) == [("BC-3", "SMB")]
    assert len(facts) == 2
    assert sprint_issues(t.issues, t.components, "Core.S10", "BC").count() == 0


def test_scope_is_exact(spark):
    rows = [issue(1, "BC-1", status=None), issue(2, "BC-2", typ=None), issue(3, "OPS-3", project="OPS"),
            issue(4, "BC-4", status="Canceled "), issue(5, "BC-5", status="Cancelled"), issue(6, "BC-6", typ="epic"),
            issue(7, "BC-7", status="Canceled"), issue(8, "BC-8", typ="История")]
    kept = sorted(r.key for r in iss.issue_scope(make(spark, rows).issues, RULES).collect())
    assert kept == ["BC-4", "BC-5", "BC-6"]


def test_tied_times_share_rank_and_end_in_change_order(spark):
    t = make(spark, [issue(1, "BC-1")], [
        (1, 11, "Backlog", "To Do", "2024-06-02 00:00"),
        (1, 10, "Backlog", "In Progress", "2024-06-02 00:00"),
        (1, 12, "In Progress", "Done", "2024-06-03 00:00"),
    ])
    rows = trn.status_transitions(t.issues, t.changelog, RULES).orderBy("log_created", "to_string").collect()
    by_to = {r.to_string: r for r in rows}
    assert by_to["To Do"].rank == 1 and by_to["In Progress"].rank == 1
    # change 10 sorts before 11, so it ends when 11 starts; 11 ends at the next day's change
    assert by_to["In Progress"].status_ended == dt.datetime(2024, 6, 2)
    assert by_to["To Do"].status_ended == dt.datetime(2024, 6, 3)


def test_done_before_backlog_exit_gives_negative_cycle(spark):
    t = make(spark, [issue(1, "BC-1", created="2024-06-01 00:00", done="2024-06-02 00:00")],
             [(1, 10, "Backlog", "In Progress", "2024-06-04 12:00")])
    row = trn.lead_and_cycle_days(t.issues, t.changelog, RULES).first()
    assert row.ct_days == -2.5 and row.lt_days == 1.0


def test_even_sized_median_group(spark):
    t = make(spark, [issue(1, "BC-1", created="2024-06-01 00:00", done="2024-06-02 00:00"),
                     issue(2, "BC-2", created="2024-06-01 00:00", done="2024-06-04 00:00")])
    t = Tracker(t.issues, t.changelog, t.users,
                t.components.withColumn("name", F.lit("Core")), t.sprints, t.calendar)
    row = marts.stats_median(t, RULES).first()
    assert row.lt_days == 2.0 and row.ct_days is None


def test_empty_inputs(spark):
    t = make(spark, [])
    for build in (marts.stats_detailed, marts.stats_median, marts.sales_efficiency):
        df = build(t, RULES)
        assert df.count() == 0
    assert marts.stats_detailed(t, RULES).schema == schemas.STATS_DETAILED


def test_forecast_for_a_team_with_a_short_history(spark):
    rules = DEFAULT_RULES.with_(as_of=dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc))
    rows = jobs.throughput_forecast(spark, str(data_root() / "sf0.01"), rules).collect()
    assert rows and all(0 < r.weeks_used < 12 and r.forecast_issues is not None for r in rows)
