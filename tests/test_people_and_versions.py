"""Issue versions, the handover network and team suggestions."""

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import rows_of
from conftest import data_root
from flowmetrics import schemas
from flowmetrics.operators import handovers, team_model, versions_of_issues
from flowmetrics.plans import jobs
from flowmetrics.rules import DEFAULT_RULES
from flowmetrics.sources.tables import load_tracker

CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_versions_of_long_histories_are_the_same(spark):
    t = load_tracker(spark, str(data_root() / "sf0.001"))
    plain, split = (
        versions_of_issues.issue_versions(t.issues, t.changelog, t.users, hot_rows=n) for n in (10**9, 5)
    )
    assert rows_of(plain.collect()) == rows_of(split.collect())


def dense_centrality(links):
    people = sorted({p for a, b, _ in links for p in (a, b)})
    h = np.zeros((len(people), len(people)))
    for a, b, n in links:
        h[people.index(b), people.index(a)] = n
    given = h.sum(axis=0)
    h[:, given == 0] = 1
    walk = 0.85 * h / h.sum(axis=0) + 0.15 / len(people)
    c = np.linalg.solve(np.vstack([(np.eye(len(people)) - walk)[1:], np.ones(len(people))]), np.eye(len(people))[-1])
    return dict(zip(people, c))


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_centrality_equals_dense_solution(spark, extract):
    source = (data_root() / extract).resolve()
    if not source.exists():
        pytest.skip(f"no extract {extract}")
    t = load_tracker(spark, str(source))
    links = [tuple(r) for r in handovers.handovers(t.issues, t.changelog, DEFAULT_RULES).collect()]
    want = dense_centrality(links)
    got = {r.person: r for r in jobs.handoff_network(spark, str(source)).collect()}
    assert links and got.keys() == want.keys()
    assert all(abs(got[p].centrality - c) < 1e-9 for p, c in want.items())
    assert all(r.given == sum(n for a, _, n in links if a == p) for p, r in got.items())
    assert all(r.received == sum(n for _, b, n in links if b == p) for p, r in got.items())


def test_no_handovers(spark):
    t = load_tracker(spark, str(data_root() / "sf0.001"))
    assert handovers.handoff_network(t.issues, t.changelog.limit(0), DEFAULT_RULES).count() == 0


@pytest.mark.parametrize("extract", ["sf0.001", "sf0.01", "odd"])
def test_suggestions_are_no_worse_than_the_boards_team(spark, extract):
    source = (data_root() / extract).resolve()
    if not source.exists():
        pytest.skip(f"no extract {extract}")
    t = load_tracker(spark, str(source))
    rows = jobs.team_suggestions(spark, str(source)).collect()
    assert {r.suggested_team for r in rows} <= {"core", "sales"}
    examples = team_model.team_examples(t.issues, t.components, t.sprints, DEFAULT_RULES).collect()
    train = [e for e in examples if e.teams == 1 and e.created.replace(tzinfo=timezone.utc) < CUTOFF]
    asked = {e.key: e for e in examples if e.teams == 0 or (e.teams == 1 and e.created.replace(tzinfo=timezone.utc) >= CUTOFF)}
    assert sorted(r.key for r in rows) == sorted(asked)

    def most(labels):
        return min(set(labels), key=lambda x: (-labels.count(x), x)) if labels else 0.0

    boards = {b: most([e.label for e in train if e.board == b]) for b in {e.board for e in train}}
    judged = [r for r in rows if r.actual_team]
    right = sum(r.actual_team == r.suggested_team for r in judged)
    baseline = sum(asked[r.key].label == boards.get(asked[r.key].board, most([e.label for e in train])) for r in judged)
    assert right >= baseline - max(1, 0.01 * len(judged))


def test_telling_titles_beat_the_board(spark, scratch):
    """Made-up issues without a board, whose titles name the team's subject."""
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    issues = spark.createDataFrame(
        [(i, f"BC-{i}", "BC", "Задача", "Done", None, f"{'payroll' if i % 2 else 'flats'} report {i % 7}", None, None, None,
          None if i % 5 == 0 else [1 + i % 2], None, None, base.replace(month=1 + i % 12), base, None) for i in range(200)],
        schemas.ISSUES,
    )
    components = spark.createDataFrame([(1, "SMB", "BC", False), (2, "HR", "BC", False)], schemas.COMPONENTS)
    found = team_model.team_suggestions(issues, components, spark.createDataFrame([], schemas.SPRINTS), DEFAULT_RULES, CUTOFF, scratch)
    rows = found.collect()
    assert len(rows) == 40
    assert all(r.suggested_team == ("core" if int(r.key[3:]) % 2 else "sales") and r.actual_team is None for r in rows)


def test_nothing_to_learn_teams_from(spark, scratch):
    t = load_tracker(spark, str(data_root() / "sf0.001"))
    early = datetime(2000, 1, 1, tzinfo=timezone.utc)
    found = team_model.team_suggestions(t.issues, t.components, t.sprints, DEFAULT_RULES, early, scratch)
    assert found.where(F.col("suggested_team") != "core").count() == 0 < found.count()
