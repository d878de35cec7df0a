"""Expected time to Done from each status, from an absorbing Markov chain fitted
to the status histories."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.operators.transitions import status_visits
from flowmetrics.rules import Rules


def stay_statistics(issues: DataFrame, changelog: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """(per-status stay count and total days, per-(status, next status) stay counts).

    Stays are closed visits with a status; a stay's next status is the
    to_string of the issue's following change, and stays whose next status is
    NULL are left out of the transition counts.
    """
    visits = status_visits(issues, changelog, rules, next_status=True)
    stays = visits.where(F.col("days").isNotNull() & F.col("status").isNotNull()).withColumnRenamed(
        "next_to_string", "next"
    )
    per_status = stays.groupBy("status").agg(F.count(F.lit(1)).alias("stays"), F.sum("days").alias("days"))
    moves = stays.where(F.col("next").isNotNull()).groupBy("status", "next").agg(F.count(F.lit(1)).alias("n"))
    return per_status, moves


def solve_absorbing(per_status: dict[str, tuple[int, float]], moves: dict[tuple[str, str], int], done: str) -> dict:
    """Expected time to reach ``done`` for each status; None where it is not defined.

    T(done) = 0; T(s) = d(s) + Σ_t p(s,t)·T(t). A status gets None when its
    walk can reach, with positive probability, a status without stays that is
    not ``done``, or can never reach ``done``.
    """
    states = sorted(s for s in per_status if s != done)
    succ = {s: {} for s in states}
    for (s, t), n in moves.items():
        if s in succ:
            succ[s][t] = succ[s].get(t, 0) + n
    reaches = {done}
    changed = True
    while changed:
        changed = False
        for s in states:
            if s not in reaches and any(t in reaches for t in succ[s]):
                reaches.add(s)
                changed = True
    bad = {s for s in states if s not in reaches or any(t != done and t not in succ for t in succ[s])}
    changed = True
    while changed:
        changed = False
        for s in states:
            if s not in bad and any(t in bad for t in succ[s]):
                bad.add(s)
                changed = True
    good = [s for s in states if s not in bad]
    index = {s: i for i, s in enumerate(good)}
    out: dict[str, float | None] = {s: None for s in states}
    out[done] = 0.0
    if good:
        a = np.eye(len(good))
        b = np.zeros(len(good))
        for s in good:
            i = index[s]
            stays, days = per_status[s]
            b[i] = days / stays
            total = sum(succ[s].values())
            for t, n in succ[s].items():
                if t in index:
                    a[i, index[t]] -= n / total
        sol = np.linalg.solve(a, b)
        for s in good:
            out[s] = float(sol[index[s]])
    return out


def absorbing_time_to_done(spark: SparkSession, issues: DataFrame, changelog: DataFrame, rules: Rules) -> DataFrame:
    """Expected days until Done from each status with stays, plus Done itself.

    The stays are reduced in Spark to one row per status and per status pair;
    only that small matrix (statuses × statuses) reaches the driver to be solved.
    """
    per_status, moves = stay_statistics(issues, changelog, rules)
    stats = {r["status"]: (r["stays"], r["days"]) for r in per_status.collect()}
    pairs = {(r["status"], r["next"]): r["n"] for r in moves.collect()}
    result = solve_absorbing(stats, pairs, rules.done_status)
    schema = T.StructType([T.StructField("status", T.StringType()), T.StructField("expected_days", T.DoubleType())])
    return spark.createDataFrame(sorted(result.items()), schema)
