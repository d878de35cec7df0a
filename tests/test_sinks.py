"""Publishing replaces tables whole, validates names, and repeated runs agree."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

import fixture
from compare import rows_of
from conftest import data_root
from flowmetrics.plans import jobs, marts
from flowmetrics.plans import refresh as rf
from flowmetrics.rules import DEFAULT_RULES
from flowmetrics.sources import sinks, versions


@pytest.mark.parametrize("name", ["", "1abc", "a-b", "a b", "x;drop", "schema.table", "ä"])
def test_bad_table_names_are_refused(name):
    with pytest.raises(ValueError):
        sinks.check_table_name(name)


@pytest.mark.parametrize("name", ["stats_median", "_t", "T2"])
def test_plain_names_pass(name):
    assert sinks.check_table_name(name) == name


def test_bad_name_fails_before_writing(spark, tmp_path):
    df = spark.range(3)
    with pytest.raises(ValueError):
        rf.publish(spark, df, str(tmp_path), "bad name")
    assert not any(tmp_path.iterdir())


def test_replace_is_whole_and_repeatable(spark, tmp_path):
    loc = str(tmp_path)
    assert sinks.replace_table(spark.range(10), loc, "t") == 10
    assert sinks.replace_table(spark.range(3), loc, "t") == 3
    assert sorted(r.id for r in sinks.read_back(spark, loc, "t").collect()) == [0, 1, 2]


def test_refresh_twice_leaves_identical_tables(spark, tmp_path):
    src = str(data_root() / "sf0.001")
    loc = str(tmp_path / "marts")
    first = {r.table_name: r.row_count for r in jobs.refresh_marts(spark, src, location=loc).collect()}
    snap = {n: rows_of(sinks.read_back(spark, loc, n).collect()) for n in first}
    second = {r.table_name: r.row_count for r in jobs.refresh_marts(spark, src, location=loc).collect()}
    assert first == second
    for n in first:
        assert rows_of(sinks.read_back(spark, loc, n).collect()) == snap[n]
        assert first[n] == getattr(jobs, n)(spark, src).count()
    log = {(r.kind, r.name): r.rows for r in sinks.read_back(spark, loc, "refresh_log").collect()}
    assert log[("written", "stats_detailed")] == first["stats_detailed"]
    assert log[("read", "issues")] > 0


def test_publish_returns_rows_read_back(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    t = fixture.tracker(spark)


    rules = DEFAULT_RULES.with_(as_of=fixture.AS_OF)
    median = marts.stats_median(t, rules)
    back = rf.publish(spark, median, str(tmp_path), "stats_median")
    assert back.schema == median.schema
    assert rows_of(back.collect()) == rows_of(median.collect())
    again = rf.publish(spark, median.where(F.col("team") == "sales"), str(tmp_path), "stats_median")
    assert again.count() == median.where(F.col("team") == "sales").count()


def test_catalog_tables_load_like_files(spark, tmp_path):
    from flowmetrics.sources.tables import load_tracker, load_tracker_catalog

    t = load_tracker(spark, str(data_root() / "sf0.001"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS tracker_copy LOCATION '{tmp_path}'")
    for name, df in [("issues", t.issues), ("changelog", t.changelog), ("tracker_users", t.users),
                     ("components", t.components), ("sprints", t.sprints), ("calendar", t.calendar)]:
        df.write.mode("overwrite").saveAsTable(f"tracker_copy.{name}")
    c = load_tracker_catalog(spark, "tracker_copy")
    assert c.issues.schema == t.issues.schema
    assert rows_of(marts.stats_median(c, DEFAULT_RULES).collect()) == rows_of(marts.stats_median(t, DEFAULT_RULES).collect())
    spark.sql("DROP DATABASE tracker_copy CASCADE")


@pytest.fixture
def twice(spark, tmp_path):
    """The marts of a small tracker, published for two instants as versions a and b."""
    t, rules = fixture.tracker(spark), DEFAULT_RULES.with_(as_of=fixture.AS_OF)
    for version, later in (("a", 0), ("b", 40)):
        rf.refresh_marts(spark, t, rules.with_(as_of=rules.as_of + timedelta(days=later)), str(tmp_path), version=version)
    return str(tmp_path), marts.all_marts(t, rules)


def published(spark, location):
    return {n: rows_of(sinks.read_back(spark, location, n).collect()) for n in marts.MART_NAMES}


def test_restore_brings_all_marts_back(spark, twice):
    location, first = twice
    want = {n: rows_of(df.collect()) for n, df in first.items()}
    assert published(spark, location) != want
    assert rows_of(rf.restore_marts(spark, location, "a").collect()) == want["stats_median"]
    assert published(spark, location) == want
    assert all(sinks.read_back(spark, location, n).dtypes == df.dtypes for n, df in first.items())
    entries = versions.history(spark, location).count()
    rf.restore_marts(spark, location, "a")
    assert versions.history(spark, location).count() == entries


def test_unknown_version_changes_nothing(spark, twice):
    location, _ = twice
    before = versions.current(spark, location)
    with pytest.raises(ValueError):
        rf.restore_marts(spark, location, "c")
    assert versions.current(spark, location) == before


@pytest.mark.parametrize("after", [0, 1, 2, 3])
def test_a_stop_while_publishing_leaves_all_old_tables(spark, twice, monkeypatch, after):
    location, _ = twice
    before, write, done = published(spark, location), versions.write, []

    def stopping(*args, **kwargs):
        if len(done) == after:
            raise KeyboardInterrupt
        done.append(args)
        return write(*args, **kwargs)

    monkeypatch.setattr(versions, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        rf.refresh_marts(spark, fixture.tracker(spark), DEFAULT_RULES, location)
    assert published(spark, location) == before


def test_empty_tables_keep_their_schema(spark, tmp_path):
    empty = spark.createDataFrame([], "a int, b string")
    written = versions.write(empty, str(tmp_path), "parted", "coalesce(b, '-')")
    versions.switch(spark, str(tmp_path), {"parted": written, "whole": versions.write(empty, str(tmp_path), "whole")})
    for name in ("parted", "whole"):
        assert versions.read(spark, str(tmp_path), name).schema == empty.schema and versions.read(spark, str(tmp_path), name).count() == 0
