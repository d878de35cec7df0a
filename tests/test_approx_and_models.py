"""Approximate quantiles and counts within their stated error; the Markov
expected times against an independent value iteration."""

import math
from collections import defaultdict

import numpy as np
import pytest

from compare import duck
from conftest import data_root
from flowmetrics.plans import jobs

ITEMS = "items AS (SELECT unnest(arg_min(c, c.loaded_at)) FROM changelog c GROUP BY c.change_id, c.field_id)"
SCOPED = """scoped AS (SELECT * FROM issues WHERE project_key = 'BC' AND status IS NOT NULL AND status <> 'Canceled'
  AND issue_type IS NOT NULL AND issue_type NOT IN ('Epic', 'История'))"""


def within_rank(values, v, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
    return any(abs(r - target) <= max(tol * n, 0) for r in ranks)


@pytest.fixture(scope="module")
def src():
    return data_root() / "sf0.01"


def test_status_dwell_quantiles(spark, src):
    got = jobs.status_dwell_quantiles_approx(spark, str(src)).collect()
    sql = f"""WITH {SCOPED}, {ITEMS},
      v AS (SELECT i.to_string AS status,
              round_even((epoch_us(lead(i.created) OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id))
                - epoch_us(i.created)) / 8640000.0, 0) / 10000.0 AS days
            FROM items i JOIN scoped s ON s.id = i.issue_id WHERE i.field_id = 'status')
      SELECT status, days FROM v WHERE days IS NOT NULL"""
    _, rows = duck(src, sql)
    groups = defaultdict(list)
    for status, days in rows:
        groups[status].append(days)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r["status"]]
        assert r["stays"] == len(vals)
        assert math.isclose(r["mean_days"], sum(vals) / len(vals), rel_tol=1e-9, abs_tol=1e-9)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert within_rank(vals, v, q), (r["status"], q, v)


def test_lead_time_quantiles(spark, src):
    got = jobs.lead_time_quantiles_approx(spark, str(src)).collect()
    assert got
    t = jobs.lead_and_cycle_days(spark, str(src))
    from flowmetrics.operators.flow import finished
    from flowmetrics.operators.issues import issue_teams
    from flowmetrics.rules import DEFAULT_RULES
    from flowmetrics.sources.tables import load_tracker

    tr = load_tracker(spark, str(src))
    rows = (
        finished(tr.issues, DEFAULT_RULES).select("id", "key", "issue_type")
        .join(t, "key").join(issue_teams(tr.issues, tr.components, DEFAULT_RULES), "id").collect()
    )
    groups = defaultdict(list)
    for r in rows:
        groups[(r["team"], r["issue_type"])].append(r["lt_days"])
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["team"], r["issue_type"])]
        assert r["issues"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.85, r["p85"]), (0.95, r["p95"])):
            assert within_rank(vals, v, q), (r["team"], r["issue_type"], q, v, sorted(vals))


def test_distinct_contributors(spark, src):
    got = {(r["project_key"], r["month"]): r for r in jobs.distinct_contributors_approx(spark, str(src)).collect()}
    sql = f"""WITH {ITEMS}
      SELECT s.project_key, strftime(i.created AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS changes,
        count(DISTINCT i.author_key) AS authors
      FROM items i JOIN issues s ON s.id = i.issue_id WHERE i.author_key IS NOT NULL GROUP BY 1, 2"""
    _, rows = duck(src, sql)
    assert len(rows) == len(got)
    for project, month, changes, authors in rows:
        r = got[(project, month)]
        assert r["changes"] == changes
        assert abs(r["authors_approx"] - authors) <= max(0.05 * authors, 1)


def test_absorbing_time_matches_value_iteration(spark, src):
    got = {r["status"]: r["expected_days"] for r in jobs.absorbing_time_to_done(spark, str(src)).collect()}
    sql = f"""WITH {SCOPED}, {ITEMS},
      v AS (SELECT i.to_string AS status,
              lead(i.to_string) OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id) AS nxt,
              round_even((epoch_us(lead(i.created) OVER (PARTITION BY i.issue_id ORDER BY i.created, i.change_id))
                - epoch_us(i.created)) / 8640000.0, 0) / 10000.0 AS days
            FROM items i JOIN scoped s ON s.id = i.issue_id WHERE i.field_id = 'status')
      SELECT status, nxt, days FROM v WHERE days IS NOT NULL AND status IS NOT NULL"""
    _, rows = duck(src, sql)
    days, counts, moves = defaultdict(float), defaultdict(int), defaultdict(lambda: defaultdict(int))
    for s, nxt, d in rows:
        days[s] += d
        counts[s] += 1
        if nxt is not None:
            moves[s][nxt] += 1
    states = sorted(s for s in counts if s != "Done")
    assert set(got) == set(states) | {"Done"}
    assert got["Done"] == 0.0
    # value iteration; states whose value keeps growing or that lean on unknown statuses are undefined
    idx = {s: i for i, s in enumerate(states)}
    p = np.zeros((len(states), len(states)))
    d = np.array([days[s] / counts[s] for s in states])
    leaks = np.zeros(len(states))
    for s in states:
        total = sum(moves[s].values())
        for t, n in moves[s].items():
            if t in idx:
                p[idx[s], idx[t]] += n / total
            elif t != "Done":
                leaks[idx[s]] += n / total
    reach_leak = leaks > 0
    for _ in range(len(states)):
        reach_leak = reach_leak | (p[:, reach_leak].sum(axis=1) > 0)
    v = np.zeros(len(states))
    for _ in range(200_000):
        v = d + p @ v
    for s in states:
        i = idx[s]
        if got[s] is None:
            assert reach_leak[i] or v[i] > 1e6 or not sum(moves[s].values())
        else:
            assert not reach_leak[i]
            assert math.isclose(got[s], v[i], rel_tol=1e-6), (s, got[s], v[i])


def test_throughput_forecast_against_brute_force(spark, src):
    import datetime as dt
    import statistics

    got = jobs.throughput_forecast(spark, str(src)).collect()
    weekly = jobs.weekly_throughput(spark, str(src)).collect()
    as_of = dt.date(2026, 1, 5)
    closed = as_of - dt.timedelta(days=as_of.weekday() + 7)
    per_team = defaultdict(dict)
    for r in weekly:
        if r.week_start <= closed:
            per_team[r.team][r.week_start] = float(r.issues)

    def ewma(xs, a=0.3):
        w = [(1 - a) ** (len(xs) - 1 - i) for i in range(len(xs))]
        return sum(x * wi for x, wi in zip(xs, w)) / sum(w)

    methods = {"mean": statistics.mean, "median": statistics.median, "ewma": ewma}
    for team, counts in per_team.items():
        weeks = []
        d = min(counts)
        while d <= closed:
            weeks.append(counts.get(d, 0.0))
            d += dt.timedelta(days=7)
        start_backtest = len(weeks) - 26
        errors = {}
        for name, fn in methods.items():
            errs = [abs(fn(weeks[i - 12:i]) - weeks[i]) for i in range(max(12, start_backtest), len(weeks))]
            errors[name] = sum(errs) / len(errs) if errs else None
        rows = [r for r in got if r.team == team]
        assert len(rows) == 4
        r = rows[0]
        if all(e is not None for e in errors.values()):
            best = min(errors.values())
            assert math.isclose(r.backtest_mae, best, rel_tol=1e-9)
            assert math.isclose(errors[r.method], best, rel_tol=1e-9)
        expected = methods[r.method](weeks[-12:])
        assert math.isclose(r.forecast_issues, expected, rel_tol=1e-9, abs_tol=1e-9)
        assert {x.week_start for x in rows} == {closed + dt.timedelta(days=7 * h) for h in (1, 2, 3, 4)}
