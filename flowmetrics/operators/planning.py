"""What a team's weekly output says: when its open issues will be finished, and when its level changed."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions import time as tm
from flowmetrics.operators.flow import weekly_throughput
from flowmetrics.operators.issues import in_scope, issue_teams
from flowmetrics.rules import Rules

CHANCES = {"weeks_p50": 0.5, "weeks_p85": 0.85, "weeks_p95": 0.95}
# Issues are counted exactly up to this many; larger backlogs are measured in that many steps.
STEPS = 1 << 20


def _one_week(open_issues: int, counts: list[int]) -> np.ndarray:
    """Chance of each number of issues finished in a week, leaving out those that finish all.

    A count between two steps is shared between them, which keeps its mean.
    """
    size = min(open_issues, STEPS)
    at = np.minimum(np.array(counts, float) * (size / open_issues), size)
    low = np.floor(at).astype(int)
    week = np.zeros(size + 2)
    np.add.at(week, low, (1 - (at - low)) / len(counts))
    np.add.at(week, low + 1, (at - low) / len(counts))
    return week[:size]


def weeks_to_finish(open_issues: int, counts: list[int], chances: list[float]) -> list[int | None]:
    """Fewest weeks that finish ``open_issues`` with each chance, if a week is like any of ``counts``.

    The distribution after 2, 4, 8 ... weeks comes from convolving the last one with itself;
    putting these together finds the week at which a chance is reached.
    """
    if not any(counts):
        return [None] * len(chances)
    week = _one_week(open_issues, counts)
    width = 1 << math.ceil(math.log2(2 * len(week)))
    together = lambda a, b: np.maximum(np.fft.irfft(np.fft.rfft(a, width) * np.fft.rfft(b, width), width)[: len(week)], 0)
    spans = [week]
    while spans[-1].sum() > 1 - max(chances):
        spans.append(together(spans[-1], spans[-1]))
    found = []
    for chance in chances:
        weeks, left = 0, np.eye(1, len(week))[0]
        for k in reversed(range(len(spans))):
            later = together(left, spans[k])
            if later.sum() > 1 - chance + 1e-9:
                weeks, left = weeks + 2**k, later
        found.append(weeks + 1)
    return found


def backlog_forecast(issues: DataFrame, components: DataFrame, calendar: DataFrame, rules: Rules, history: int = 12) -> DataFrame:
    """Per team with open issues: how many, and in how many weeks they are finished with 50, 85 and 95 % chance.

    Each coming week finishes as many issues as one of the last ``history`` complete weeks,
    drawn anew; no issues arrive. NULL where nothing was finished in those weeks. Only the
    teams' weekly counts reach the driver.
    """
    still_open = in_scope(issues, rules).where(F.col("done").isNull() & (F.col("status") != rules.done_status)).select("id")
    backlog = issue_teams(issues, components, rules).join(still_open, "id", "left_semi").groupBy("team").agg(F.count_distinct("id").alias("open_issues"))
    today = F.to_date(tm.instant(rules.as_of))
    ended = calendar.where(F.col("end_week_dt") < today).select(F.col("start_week_dt").alias("week_start")).distinct()
    recent = ended.orderBy(F.desc("week_start")).limit(history)
    done = weekly_throughput(issues, components, calendar, rules).join(recent, "week_start").groupBy("team").agg(F.collect_list("issues").alias("counts"))
    weeks, counts = recent.count(), {r.team: r.counts for r in done.collect()}
    rows = []
    for team, open_issues in backlog.collect():
        drawn = counts.get(team, [])
        rows.append((team, open_issues, *weeks_to_finish(open_issues, drawn + [0] * (weeks - len(drawn)), list(CHANCES.values()))))
    return issues.sparkSession.createDataFrame(rows, "team string, open_issues long, " + ", ".join(f"{c} int" for c in CHANCES))


def steady_runs(counts: list[int], penalty: float = 3.0, shortest: int = 4) -> list[int]:
    """Where the runs of a series begin that has settled at a new level now and then.

    The split has the least squared distance from the runs' means plus a price per run, which
    follows how much neighbouring weeks differ. Of equally good splits the one with fewest runs
    is taken, then the one whose runs start earliest. Built up from the best splits of all
    shorter series.
    """
    n, x = len(counts), np.array(counts, float)
    price = penalty * (np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0) * math.log(n)
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x**2))
    best: list[tuple[float, int, tuple[int, ...]] | None] = [(0.0, 0, ())] + [None] * n
    for end in range(1, n + 1):
        for start in range(max(end - shortest + 1, 1)):
            before = best[start]
            if before and (end - start >= shortest or start == 0 and end == n):
                spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
                split = (round(before[0] + spread + price, 6), before[1] + 1, (*before[2], start))
                best[end] = min(best[end] or split, split)
    return list(best[n][2])


def throughput_shifts(issues: DataFrame, components: DataFrame, calendar: DataFrame, rules: Rules) -> DataFrame:
    """Runs of weeks in which a team's number of finished issues kept its level: start, weeks, mean, change.

    Only the teams' weekly counts reach the driver.
    """
    weekly = weekly_throughput(issues, components, calendar, rules)
    rows = []
    for team, weeks in weekly.groupBy("team").agg(F.collect_list(F.struct("week_start", "issues"))).collect():
        found, first = {w.week_start: w.issues for w in weeks}, min(w.week_start for w in weeks)
        n = (max(found) - first).days // 7 + 1
        mondays = [first + timedelta(weeks=k) for k in range(n)]
        counts, earlier = [found.get(m, 0) for m in mondays], None
        starts = steady_runs(counts)
        for start, end in zip(starts, [*starts[1:], n]):
            mean = sum(counts[start:end]) / (end - start)
            rows.append((team, mondays[start], end - start, mean, None if earlier is None else mean - earlier))
            earlier = mean
    return issues.sparkSession.createDataFrame(rows, "team string, week_start date, weeks int, mean_issues double, change double")
