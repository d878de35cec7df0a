"""The bounded-memory exact median equals Spark's exact median."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import _close, rows_of
from flowmetrics.operators.stats import exact_median


def _compare(spark, rows, accuracy=100):
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_median(df, ["g"], "v", "m", accuracy=accuracy)
    want = df.groupBy("g").agg(F.median("v").alias("m"))
    g, w = rows_of(got.collect()), rows_of(want.collect())
    assert len(g) == len(w)
    assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


def test_hot_group_with_distinct_values_and_ties(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.random() * 1000) for _ in range(20_000)]
    rows += [("hot", 5.0)] * 3000 + [("tie", 1.0)] * 7 + [("tie", 2.0)] * 7
    rows += [("one", 4.0), ("two", 1.0), ("two", 3.0), (None, 8.0), (None, 9.0), ("nulls", None)]
    _compare(spark, rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50).map(float))),
                min_size=1, max_size=300))
def test_random_groups(spark, rows):
    _compare(spark, rows, accuracy=50)
