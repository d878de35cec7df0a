"""Exact medians whose memory does not grow with a group's size.

``F.median`` keeps every distinct value of a group in one task at its final
merge, which is fine for rounded durations but not for values that are almost
all distinct. :func:`exact_median` first brackets the two middle ranks of each
group with an approximate-percentile sketch, counts the values below the
bracket, and selects the exact middle values among the few inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def exact_median(
    df: DataFrame, group: Sequence[str], value: str, name: str, accuracy: int = ACCURACY,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """(group..., extra..., name): exact median of ``value`` per group, NULLs skipped.

    With an even count the median is the mean of the two middle values; a group
    without values gets NULL. ``extra`` aggregates are computed in the same
    first pass. The sketch's rank error is at most count/accuracy, so the
    bracket at 0.5 ± 4/accuracy always holds both middle ranks, and only about
    8·count/accuracy distinct values per group are ranked exactly.
    """
    g = list(group)
    keys = [f"_g{i}" for i in range(len(g))]
    rows = df.withColumn("_v", F.col(value).cast("double"))
    eps = 4.0 / accuracy
    first = rows.groupBy(*g).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
        *extra,
    )
    bounds = first.where(F.col("_n") > 0).select(
        *[F.col(c).alias(k) for c, k in zip(g, keys)], "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")
    )
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(g, keys)]
    marked = rows.where(F.col("_v").isNotNull()).join(bounds, cond, "inner")
    # region 0: below the bracket, 1: inside (kept by value), 2: above
    region = F.when(F.col("_v") < F.col("_lo"), 0).when(F.col("_v") > F.col("_hi"), 2).otherwise(1)
    counted = marked.groupBy(*keys, "_n", region.alias("_r"), F.when(region == 1, F.col("_v")).alias("_m")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(*keys).orderBy("_r", "_m").rowsBetween(Window.unboundedPreceding, 0)
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    ranked = counted.withColumn("_reach", F.sum("_c").over(w)).where(F.col("_r") == 1)
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_reach") >= k1, F.col("_m"))).alias("_v1"),
        F.min(F.when(F.col("_reach") >= k2, F.col("_m"))).alias("_v2"),
    )
    out = first.join(picked, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(g, keys)], "left")
    extras = [c for c in first.columns if c not in (*g, "_n", "_b")]
    return out.select(*g, *extras, ((F.col("_v1") + F.col("_v2")) / 2.0).alias(name))


def exact_medians(df: DataFrame, group: Sequence[str], values: Sequence[str], accuracy: int = ACCURACY) -> DataFrame:
    """(group..., *values): exact medians of several columns per group in one pass.

    The columns are stacked into (metric, value) rows, so one
    :func:`exact_median` over (group, metric) serves them all; the result is
    pivoted back to one column per value, NULL where a column has no values.
    """
    g = list(group)
    stacked = df.select(
        *g, F.inline(F.array(*[F.struct(F.lit(v).alias("_metric"), F.col(v).cast("double").alias("_x")) for v in values]))
    )
    med = exact_median(stacked, [*g, "_metric"], "_x", "_med", accuracy)
    return med.groupBy(*g).agg(*[F.max(F.when(F.col("_metric") == F.lit(v), F.col("_med"))).alias(v) for v in values])


def with_medians(
    df: DataFrame, group: Sequence[str], medians: dict[str, Column], aggs: Sequence[Column] = (),
    accuracy: int = ACCURACY,
) -> DataFrame:
    """groupBy(group).agg(*aggs) plus one exact median column per entry of ``medians``.

    ``medians`` maps an output name to the column whose median it is (NULLs
    skipped, so a masked column gives a conditional median).
    """
    g = list(group)
    names = list(medians)
    values = df.select(*g, *[c.alias(n) for n, c in medians.items()])
    med = exact_medians(values, g, names, accuracy)
    if not aggs:
        return med
    summary = df.groupBy(*g).agg(*aggs)
    keyed = med.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(g)], *names)
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(g)]
    return summary.join(keyed, cond, "left").drop(*[f"_k{i}" for i in range(len(g))])
