"""The command line runs a job and writes its result."""

from conftest import data_root
from flowmetrics.__main__ import job_names, main
from flowmetrics.plans import jobs


def test_every_job_is_offered():
    assert {"refresh_marts", "stats_median", "transition_matrix", "sprint_burndown"} <= set(job_names())


def test_job_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "median")
    src = str(data_root() / "sf0.001")
    main(["stats_median", src, "--output", out, "--as-of", "2026-01-05T06:00:00+00:00"])
    assert spark.read.parquet(out).count() == jobs.stats_median(spark, src).count()


def test_rules_from_mapping():
    import datetime as dt

    import pytest

    from flowmetrics.rules import DEFAULT_RULES, Rules

    r = Rules.from_mapping({
        "as_of": "2025-01-01T00:00:00+00:00", "lookback_days": 90,
        "teams": {"core": ["Core"], "sales": ["SMB"]}, "excluded_types": ["Epic"],
    })
    assert r.as_of == dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    assert r.lookback_days == 90 and r.team_of_component == {"Core": "core", "SMB": "sales"}
    assert r.excluded_types == ("Epic",) and r.fail_keys == DEFAULT_RULES.fail_keys
    with pytest.raises(ValueError):
        Rules.from_mapping({"no_such_rule": 1})
    with pytest.raises(ValueError):
        Rules.from_mapping({"as_of": "2025-01-01T00:00:00"})


def test_rules_file_changes_the_job(spark, tmp_path):
    import json

    from flowmetrics.rules import Rules

    values = {"as_of": "2026-01-05T06:00:00+00:00", "excluded_types": ["Epic"]}
    path = tmp_path / "rules.json"
    path.write_text(json.dumps(values), encoding="utf-8")
    out = str(tmp_path / "facts")
    src = str(data_root() / "sf0.001")
    main(["issue_facts", src, "--output", out, "--rules", str(path)])
    expected = jobs.issue_facts(spark, src, Rules.from_mapping(values))
    assert spark.read.parquet(out).count() == expected.count()
    assert expected.count() >= jobs.issue_facts(spark, src).count()
