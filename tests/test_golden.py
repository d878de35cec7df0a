"""The marts on a hand-built nine-issue extract equal values derived by hand."""

import pytest

import fixture
from compare import _close, rows_of
from flowmetrics.operators.sprints import sprint_issues
from flowmetrics.plans import marts
from flowmetrics.rules import DEFAULT_RULES

RULES = DEFAULT_RULES.with_(as_of=fixture.AS_OF)


@pytest.fixture(scope="module")
def t(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return fixture.tracker(spark)


def same(got, want):
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (g, w)
    assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


def test_stats_detailed(t):
    cols = ["key", "component", "issue_type", "epic_name", "team", "sp", "year_week_created", "ct_days",
            "lt_days", "in_progress_days", "in_review_days", "reporter_review_days", "to_do_days"]
    same(marts.stats_detailed(t, RULES).select(*cols).collect(), fixture.EXPECTED_DETAIL)


def test_stats_median_sees_types_before_override(t):
    same(marts.stats_median(t, RULES).collect(), fixture.EXPECTED_MEDIAN)


def test_sales_efficiency(t):
    same(marts.sales_efficiency(t, RULES).collect(), fixture.EXPECTED_SALES)


def test_sprint_issues_pair_by_position(t):
    rows = sprint_issues(t.issues, t.components, "Core.S10", "BC").select("key", "status", "component_id", "component_name")
    same(rows.collect(), fixture.EXPECTED_SPRINT)
