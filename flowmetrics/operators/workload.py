"""Workload allocation: issue types split into weighted load-type categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions import time as tm
from flowmetrics.rules import Rules


def load_categories(issue_type: Column, rules: Rules) -> Column:
    """Array of (load_type, weight) structs an issue type's days are split into."""
    by_type: dict[str, list[tuple[str, float]]] = {}
    for typ, load, weight in rules.load_types:
        by_type.setdefault(typ, []).append((load, weight))

    def cats(pairs):
        return F.array(*[F.struct(F.lit(l).alias("load_type"), F.lit(float(w)).alias("weight")) for l, w in pairs])

    expr = None
    for typ, pairs in by_type.items():
        cond = issue_type == F.lit(typ)
        expr = F.when(cond, cats(pairs)) if expr is None else expr.when(cond, cats(pairs))
    default = cats([(rules.default_load_type, 1.0)])
    return default if expr is None else expr.otherwise(default)


def workload_mix(rows: DataFrame, rules: Rules, year: str, month: str, days: str) -> DataFrame:
    """Weighted days by (year, month, load type) with each type's share of its month."""
    allocated = rows.where(F.col(year).isNotNull() & F.col(month).isNotNull()).select(
        year, month, F.col(days).alias("_days"), F.inline(load_categories(F.col("issue_type"), rules))
    )
    per_type = allocated.groupBy(year, month, "load_type").agg(
        F.coalesce(F.sum(F.col("_days") * F.col("weight")), F.lit(0.0)).alias("in_progress_days")
    )
    return month_shares(per_type, year, month)


def month_shares(per_type: DataFrame, year: str, month: str) -> DataFrame:
    """Add each load type's month total and its share of it, in percent, half to even at 2 decimals.

    A month whose total is 0 gets NULL shares. The window holds one month's
    load types, a handful of rows.
    """
    month_total = F.sum("in_progress_days").over(Window.partitionBy(year, month))
    share = F.try_divide(F.lit(100.0) * F.col("in_progress_days"), F.nullif(F.col("in_progress_days_month"), F.lit(0.0)))
    return (
        per_type.withColumn("in_progress_days_month", month_total)
        .withColumn("percentage", tm.round_half_even(share, 2))
        .select(year, month, "load_type", "in_progress_days", "in_progress_days_month", "percentage")
    )
