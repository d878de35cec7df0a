"""Invariants: input order and partitioning do not change results; the workload
allocation keeps every day; shares of a non-empty month add up to 100; text
sources are conformed with unparseable values as NULL."""

from pyspark.sql import functions as F

from compare import rows_of
from conftest import data_root
from flowmetrics.plans import marts
from flowmetrics.rules import DEFAULT_RULES
from flowmetrics.sources.tables import Tracker, conform, load_tracker


def test_order_and_partitioning_do_not_matter(spark):
    t = load_tracker(spark, str(data_root() / "odd"))
    shuffled = Tracker(
        issues=t.issues.repartition(5).orderBy(F.rand(1)),
        changelog=t.changelog.repartition(11).orderBy(F.rand(2)),
        users=t.users, components=t.components, sprints=t.sprints, calendar=t.calendar,
    )
    for build in (marts.stats_detailed, marts.stats_median, marts.sales_efficiency):
        assert rows_of(build(t, DEFAULT_RULES).collect()) == rows_of(build(shuffled, DEFAULT_RULES).collect())


def test_allocation_keeps_days_and_shares_sum_to_100(spark):
    t = load_tracker(spark, str(data_root() / "sf0.01"))
    detailed = marts.stats_detailed(t, DEFAULT_RULES).where(F.col("team") == "sales")
    mix = marts.sales_efficiency(t, DEFAULT_RULES)
    per_month_in = {
        (r[0], r[1]): r[2] or 0.0
        for r in detailed.groupBy("year_created", "month_created").agg(F.sum("in_progress_days")).collect()
        if r[0] is not None
    }
    per_month_out = {}
    shares = {}
    for r in mix.collect():
        key = (r.year_created, r.month_created)
        per_month_out[key] = per_month_out.get(key, 0.0) + r.in_progress_days
        if r.percentage is not None:
            shares[key] = shares.get(key, 0.0) + r.percentage
    assert per_month_in.keys() == per_month_out.keys()
    for key, total in per_month_in.items():
        assert abs(per_month_out[key] - total) < 1e-6
        if total > 0:
            assert abs(shares[key] - 100.0) <= 0.01 * 6


def test_text_sources_are_conformed(spark):
    # made-up rows as a text-typed database might return them, one of them unparseable
    raw = spark.createDataFrame(
        [("10", "u1", "status", "To Do", "In Progress", "2024-03-01 10:00:00", "2024-03-01 10:05:00", "7"),
         ("x", None, "status", None, "Done", "not a time", "2024-03-02 00:00:00", "8")],
        "issue_id string, author_key string, field_id string, from_string string, to_string string,"
        " created string, loaded_at string, change_id string",
    )
    rows = conform(raw, "changelog").collect()
    assert rows[0].issue_id == 10 and rows[0].change_id == 7 and rows[0].created is not None
    assert rows[1].issue_id is None and rows[1].created is None and rows[1].loaded_at is not None
