"""The bucketed (hot-entity) ordering path returns exactly the plain-window rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import rows_of
from conftest import data_root
from fixture import tracker
from flowmetrics.operators import sequence
from flowmetrics.operators import transitions as trn
from flowmetrics.operators.sequence import by_heat, rank_among_earlier, with_neighbours
from flowmetrics.rules import DEFAULT_RULES
from flowmetrics.sources.tables import load_tracker


def _history(spark):
    base = dt.datetime(2024, 3, 1, 23, 0)
    rows = []
    # one long history over many days, with a tie and an exact repeat
    for i in range(40):
        rows.append((1, i, "A" if i % 3 else None, base + dt.timedelta(hours=7 * i)))
    rows.append((1, 100, "A", base + dt.timedelta(hours=7 * 5)))
    rows.append((1, 5, "A" if 5 % 3 else None, base + dt.timedelta(hours=7 * 5)))
    rows += [(2, 1, "B", base), (2, 2, "B", base), (3, 1, None, base)]
    return spark.createDataFrame(rows, "entity long, tie long, grp string, t timestamp")


def test_neighbours_bucketed_equals_plain(spark):
    df = _history(spark)
    kwargs = dict(carry=["grp"], preceding=True)
    plain = with_neighbours(df, ["entity"], "t", ["tie"], bucketed=False, **kwargs)
    bucketed = with_neighbours(df, ["entity"], "t", ["tie"], bucketed=True, **kwargs)
    cols = ["entity", "tie", "t", "next_t", "prev_t", "seq"]
    assert rows_of(plain.select(*cols).collect()) == rows_of(bucketed.select(*cols).collect())


def test_rank_bucketed_equals_plain(spark):
    df = _history(spark)
    plain = rank_among_earlier(df, ["entity", "grp"], "t", bucketed=False)
    bucketed = rank_among_earlier(df, ["entity", "grp"], "t", bucketed=True)
    assert rows_of(plain.collect()) == rows_of(bucketed.collect())


def test_transitions_with_every_issue_hot(spark):
    t = load_tracker(spark, str(data_root() / "odd"))
    plain = trn.status_transitions(t.issues, t.changelog, DEFAULT_RULES)
    hot = trn.status_transitions(t.issues, t.changelog, DEFAULT_RULES, hot_rows=3)
    assert rows_of(plain.collect()) == rows_of(hot.collect())
    plain_v = trn.status_visits(t.issues, t.changelog, DEFAULT_RULES, preceding=True, next_status=True)
    hot_v = trn.status_visits(t.issues, t.changelog, DEFAULT_RULES, preceding=True, next_status=True, hot_rows=3)
    assert rows_of(plain_v.collect()) == rows_of(hot_v.collect())


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 3),
            st.integers(0, 5),
            st.sampled_from(["A", "B", None]),
            st.integers(0, 6 * 24),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_random_histories_agree(spark, rows):
    base = dt.datetime(2024, 1, 1)
    # the tiebreak is unique per row, so only exact copies (appended below) tie completely
    data = [(e, i, g, base + dt.timedelta(hours=h)) for i, (e, _, g, h) in enumerate(rows)]
    df = spark.createDataFrame(data + data[:3], "entity long, tie long, grp string, t timestamp")
    cols = ["entity", "tie", "grp", "t", "next_t", "prev_t", "next_grp", "seq"]
    plain = with_neighbours(df, ["entity"], "t", ["tie"], carry=["grp"], preceding=True, bucketed=False)
    bucketed = with_neighbours(df, ["entity"], "t", ["tie"], carry=["grp"], preceding=True, bucketed=True)
    # seq and neighbours of exact duplicates may swap between copies; compare as multisets
    assert rows_of(plain.select(*cols).collect()) == rows_of(bucketed.select(*cols).collect())
    r_plain = rank_among_earlier(df, ["entity", "grp"], "t", bucketed=False)
    r_bucketed = rank_among_earlier(df, ["entity", "grp"], "t", bucketed=True)
    assert rows_of(r_plain.collect()) == rows_of(r_bucketed.collect())


def test_threshold_from_session_setting(spark):
    t = load_tracker(spark, str(data_root() / "sf0.001"))
    plain = trn.status_transitions(t.issues, t.changelog, DEFAULT_RULES)
    spark.conf.set("spark.flowmetrics.hotRows", "5")
    try:
        hot = trn.status_transitions(t.issues, t.changelog, DEFAULT_RULES)
    finally:
        spark.conf.unset("spark.flowmetrics.hotRows")
    assert rows_of(plain.collect()) == rows_of(hot.collect())


def test_an_entity_of_some_hundred_thousand_rows_is_cut_into_buckets(spark):
    paths, df = [], spark.range(150_000).select(F.lit(1).alias("entity"))
    by_heat(df, ["entity"], lambda part, bucketed: paths.append(bucketed) or part)
    assert paths == [False, True]


def test_transitions_of_a_long_history_are_ordered_in_buckets(spark, monkeypatch):
    issues = tracker(spark).issues
    created = F.timestamp_seconds(F.lit(1_709_251_200) + F.col("id") * 60)
    rows = spark.range(120_000).select(
        F.lit(1).cast("long").alias("issue_id"), F.col("id").alias("change_id"), F.lit("u1").alias("author_key"),
        F.lit("status").alias("field_id"), F.lit("To Do").alias("from_string"), F.lit("In Progress").alias("to_string"),
        created.alias("created"), created.alias("loaded_at"),
    )
    paths = []

    def recorded(*args, bucketed, **kwargs):
        paths.append(bucketed)
        return with_neighbours(*args, bucketed=bucketed, **kwargs)

    monkeypatch.setattr(trn, "with_neighbours", recorded)
    found = trn.status_transitions(issues, rows, DEFAULT_RULES)
    assert paths == [False, True]
    assert found.agg(F.count("*"), F.max("rank"), F.count("status_ended")).first()[:] == (120_000, 120_000, 119_999)


def test_hot_issue_is_spread_without_broadcast_joins(spark):
    """Even where the scope is joined by a shuffle on the issue, one issue's rows lie in several tasks."""
    t = load_tracker(spark, str(data_root() / "sf0.01"))
    plain = trn.status_transitions(t.issues, t.changelog, DEFAULT_RULES)
    settings_ = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings_}
    for k, v in settings_.items():
        spark.conf.set(k, v)
    try:
        hot = trn.status_transitions(t.issues, t.changelog, DEFAULT_RULES, hot_rows=500)
        tasks = hot.where("key = 'BC-1'").select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks > 4
        assert rows_of(plain.collect()) == rows_of(hot.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_many_rows_are_dealt_over_more_tasks_than_the_session_sets(spark, monkeypatch):
    t = load_tracker(spark, str(data_root() / "sf0.001"))
    plain = trn.status_transitions(t.issues, t.changelog, DEFAULT_RULES).collect()
    monkeypatch.setattr(sequence, "TASK_ROWS", 50, raising=False)
    for hot_rows in (20, 1_000_000):
        dealt = trn.status_transitions(t.issues, t.changelog, DEFAULT_RULES, hot_rows=hot_rows)
        cold = dealt.where("key <> 'BC-1'").select(F.spark_partition_id().alias("task")).distinct().count()
        assert cold > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert rows_of(dealt.collect()) == rows_of(plain)
