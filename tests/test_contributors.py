"""People per quarter and year from stored daily records, against exact counts."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import functions as F

from conftest import data_root
from flowmetrics.operators.changelog import changelog_dedup
from flowmetrics.plans import contributors as ctr
from flowmetrics.rules import DEFAULT_RULES
from flowmetrics.sources import versions
from flowmetrics.sources.tables import load_tracker


def exact(t):
    owners = t.issues.select(F.col("id").alias("issue_id"), "project_key")
    items = changelog_dedup(t.changelog).where("author_key IS NOT NULL").join(owners, "issue_id")
    found = {}
    for r in items.select("project_key", "author_key", F.year("created").alias("y"), F.quarter("created").alias("q")).collect():
        for project in (r.project_key, None):
            for period in (f"{r.y}", f"{r.y}-Q{r.q}"):
                changes, authors = found.setdefault((project, period), ([], set()))
                changes.append(1)
                authors.add(r.author_key)
    return {k: (len(changes), len(authors)) for k, (changes, authors) in found.items()}


def test_records_written_at_once_or_in_steps(spark, scratch):
    t = load_tracker(spark, str(data_root() / "sf0.01"))
    folders = {}
    for back in (40, 10, 0):
        until = DEFAULT_RULES.as_of - timedelta(days=back)
        ctr.record_contributors(spark, replace(t, changelog=t.changelog.where(F.col("loaded_at") <= F.lit(until))), scratch)
        folders[back] = {p["part"]: p["folder"] for p in versions.current(spark, scratch)[ctr.NAME]["parts"]}
    assert any(folders[10][month] == folders[0][month] for month in folders[10])
    records, want = versions.read(spark, scratch, ctr.NAME), exact(t)
    assert records.count() == records.select("project_key", "day").distinct().count()
    got = {(r.project_key, r.period): (r.changes, r.authors_approx) for r in ctr.contributors_rollup(records).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(abs(got[k][1] - want[k][1]) <= max(1, 0.05 * want[k][1]) for k in want)
