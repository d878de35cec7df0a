"""Long histories are reduced before they meet other tables by issue."""

import re

from fixture import tracker
from flowmetrics.operators import flow
from flowmetrics.rules import DEFAULT_RULES


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_status_counts_join_one_row_per_issue_and_day(spark):
    t = tracker(spark)
    joined = _plan(flow._day_segments(t.issues, t.changelog, DEFAULT_RULES)).split("Join Inner", 1)[1]
    below = joined.split("Union", 1)[0].split("Join", 1)[0]
    assert re.search(r"Aggregate \[issue_id#", below)


def test_status_days_join_teams_after_summing_per_issue_and_month(spark):
    t = tracker(spark)
    plan = _plan(flow.status_days_by_team_month(t.issues, t.changelog, t.components, DEFAULT_RULES))
    assert re.search(r"Aggregate \[issue_id#", plan.split("Join Inner", 1)[1])


def test_weekly_flow_counts_from_one_row_per_issue_and_day(spark):
    t = tracker(spark)
    plan = _plan(flow.cumulative_flow_weekly(t.issues, t.changelog, t.components, t.calendar, DEFAULT_RULES))
    assert re.search(r"Aggregate \[issue_id#", plan)


def test_status_counts_meet_the_issues_in_one_join(spark):
    t = tracker(spark)
    plan = _plan(flow._day_segments(t.issues, t.changelog, DEFAULT_RULES))
    assert len(re.findall(r"\bJoin \w+", plan)) == 1
