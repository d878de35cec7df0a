"""Backlog forecasts against plain simulation, and the reports on holders of work."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from flowmetrics.operators import planning
from flowmetrics.operators.holders import most_at_once
from flowmetrics.plans import jobs

CHANCES = [0.5, 0.85, 0.95]


def finished_by(weeks, open_issues, counts, runs=20000):
    """Share of simulated runs in which so many weeks finish all issues."""
    rng = random.Random(1)
    return sum(sum(rng.choices(counts, k=weeks)) >= open_issues for _ in range(runs)) / runs


@pytest.mark.parametrize("open_issues, counts", [(1, [0] * 11 + [1]), (40, [3, 0, 5, 2, 2, 8, 1, 0, 0, 4, 9, 2]), (7, [10] * 12), (300, [0, 0, 50] + [7] * 9)])
def test_weeks_match_simulation(open_issues, counts):
    for chance, weeks in zip(CHANCES, planning.weeks_to_finish(open_issues, counts, CHANCES)):
        assert finished_by(weeks, open_issues, counts) >= chance - 0.015
        assert weeks == 1 or finished_by(weeks - 1, open_issues, counts) < chance + 0.015


def test_large_backlogs_are_measured_in_steps(monkeypatch):
    exact = planning.weeks_to_finish(5000, [90, 110, 75, 130], CHANCES)
    monkeypatch.setattr(planning, "STEPS", 1000)
    assert planning.weeks_to_finish(5000, [90, 110, 75, 130], CHANCES) == exact


def test_nothing_finished_lately():
    assert planning.weeks_to_finish(5, [0] * 12, CHANCES) == [None] * 3


def test_backlog_of_an_extract(spark):
    source = str(data_root() / "sf0.01")
    rows = jobs.backlog_forecast(spark, source).collect()
    open_teams = jobs.issue_scope(spark, source).count()
    assert {r.team for r in rows} == {None, "core", "sales"} and sum(r.open_issues for r in rows) < open_teams * 2
    assert all(r.weeks_p50 <= r.weeks_p85 <= r.weeks_p95 for r in rows)


def test_most_at_once_over_days(spark):
    at = lambda d, h: F.make_timestamp(F.lit(2024), F.lit(5), F.lit(d), F.lit(h), F.lit(0), F.lit(0))
    spans = [(1, 5, 3, 5), (2, 0, 3, 6), (3, 5, 4, 0), (3, 6, 3, 7), (9, 0, 9, 1)]
    rows = [spark.range(1).select(F.lit("a").alias("k"), at(a, b).alias("start"), at(c, d).alias("end")) for a, b, c, d in spans]
    pieces = rows[0]
    for row in rows[1:]:
        pieces = pieces.union(row)
    assert most_at_once(pieces, ["k"]).first().max_parallel == 2


def best_split(x, penalty=3.0, shortest=4):
    """The best of all splits, tried one by one."""
    n = len(x)
    price = penalty * sum((a - b) ** 2 for a, b in zip(x, x[1:])) / max(2 * (n - 1), 1) * math.log(n)
    options = []
    for runs in range(1, max(n // shortest, 1) + 1):
        for inner in combinations(range(1, n), runs - 1):
            edges = [0, *inner, n]
            pieces = [x[a:b] for a, b in zip(edges, edges[1:])]
            if runs == 1 or min(map(len, pieces)) >= shortest:
                cost = sum((v - sum(p) / len(p)) ** 2 for p in pieces for v in p) + price * runs
                options.append((round(cost, 6), runs, edges[:-1]))
    return min(options)[2]


def test_runs_equal_the_best_of_all_splits():
    rng = random.Random(2)
    series = [[rng.randint(0, 4) + 6 * (k > n // 2) * rng.randint(0, 1) for k in range(n)] for n in (1, 3, 7, 8, 9, 13, 16, 18) for _ in range(4)]
    series += [[5] * 17, [1] * 6 + [9] * 6, [0] * 5 + [20] * 5 + [3] * 6]
    for x in series:
        assert planning.steady_runs(x) == best_split(x)
    assert planning.steady_runs([5] * 40) == [0] and planning.steady_runs([2, 3] * 10 + [12, 13] * 10) == [0, 20]


def test_runs_cover_every_week(spark):
    source = str(data_root() / "sf0.01")
    runs = jobs.throughput_shifts(spark, source).collect()
    weekly = jobs.weekly_throughput(spark, source).groupBy("team").agg(F.min("week_start"), F.max("week_start"), F.sum("issues")).collect()
    for team, first, last, issues in weekly:
        own = sorted((r for r in runs if r.team == team), key=lambda r: r.week_start)
        assert own[0].week_start == first and sum(r.weeks for r in own) == (last - first).days // 7 + 1
        assert round(sum(r.weeks * r.mean_issues for r in own), 6) == issues and own[0].change is None
