"""Lead-time prediction and throughput forecasting.

The lead-time model learns from issues finished before a cutoff, using only
what is known when an issue is created. Three candidates are fitted on the
older 80% of the training issues and scored by mean absolute error on the
newest 20%: the median of the (issue type, first team) group, a finer group
median that backs off to coarser groups, and gradient-boosted trees on the log
of the lead time. The winner is refitted on all training issues and saved.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions import labels as lab
from flowmetrics.functions import time as tm
from flowmetrics.operators.flow import weekly_throughput
from flowmetrics.operators.issues import in_scope, issue_teams
from flowmetrics.operators.stats import with_medians
from flowmetrics.operators.transitions import lead_and_cycle_days
from flowmetrics.rules import Rules

CATEGORICAL = ["issue_type", "priority", "team", "reporter_key", "month", "weekday"]
COARSE = ["issue_type", "team"]
# Candidates that predict a group's median, with their groupings from fine to coarse.
MEDIAN_LEVELS = {
    "group_median": [COARSE],
    "backoff_median": [[*COARSE, "priority", "sp"], [*COARSE, "priority"], COARSE],
}
# A finer group is used only with at least this many training rows.
MIN_GROUP_ROWS = 20
HASHED_FEATURES = 256


def _category(name: str):
    """Category value for the encoders; NULL and empty text become '(none)'."""
    c = F.col(name)
    return F.when(c.isNull() | (c == F.lit("")), F.lit("(none)")).otherwise(c)


def creation_features(issues: DataFrame, components: DataFrame, rules: Rules) -> DataFrame:
    """Per in-scope issue: what is known at creation, plus done and status."""
    teams = issue_teams(issues, components, rules).groupBy("id").agg(F.min("team").alias("team"))
    return in_scope(issues, rules).join(teams, "id", "left").select(
        "id", "key", "created", "done", "status",
        *[_category(c).alias(c) for c in ("issue_type", "priority", "team", "reporter_key")],
        F.date_format("created", "MM").alias("month"),
        F.dayofweek("created").cast("string").alias("weekday"),
        F.coalesce(lab.story_points(F.col("labels"), rules), F.lit(0)).cast("double").alias("sp"),
    )


def _save_medians(train: DataFrame, levels: list[list[str]], folder: str) -> None:
    """Write the median lead time per group at each level, finest first, and the overall median."""
    for i, cols in enumerate(levels):
        size = F.count(F.lit(1)).alias(f"_n{i}")
        with_medians(train, cols, {f"_m{i}": F.col("lt_days")}, [size]).write.parquet(f"{folder}/level_{i}")
    everyone = train.withColumn("_everyone", F.lit(1))
    with_medians(everyone, ["_everyone"], {"_all": F.col("lt_days")}).select("_all").write.parquet(f"{folder}/overall")


# Group tables of the median candidates are broadcast up to this many groups.
MAX_BROADCAST_GROUPS = 100_000


def _predict_medians(rows: DataFrame, levels: list[list[str]], folder: str) -> DataFrame:
    """Median of the finest group with enough training rows, else the overall median."""
    read = rows.sparkSession.read
    out, picks = rows, []
    for i, cols in enumerate(levels):
        table = read.parquet(f"{folder}/level_{i}")
        if table.count() <= MAX_BROADCAST_GROUPS:
            table = F.broadcast(table)
        out = out.join(table, cols, "left")
        enough = MIN_GROUP_ROWS if i < len(levels) - 1 else 1
        picks.append(F.when(F.col(f"_n{i}") >= F.lit(enough), F.col(f"_m{i}")))
    overall = read.parquet(f"{folder}/overall").first()
    picks.append(F.lit(overall["_all"] if overall else 0.0))
    return out.withColumn("prediction", F.greatest(F.coalesce(*picks), F.lit(0.0)))


def _boosted_trees() -> Pipeline:
    """Trees over hashed categories: the width stays fixed however many reporters there are."""
    hashed = FeatureHasher(inputCols=[*CATEGORICAL, "sp"], outputCol="features", numFeatures=HASHED_FEATURES)
    return Pipeline(stages=[hashed, GBTRegressor(labelCol="_log_lt", maxIter=40, maxDepth=4, seed=7)])


def save_candidate(name: str, train: DataFrame, folder: str) -> None:
    """Fit candidate ``name`` on ``train`` and save it in the new folder ``folder``."""
    if name in MEDIAN_LEVELS:
        _save_medians(train, MEDIAN_LEVELS[name], folder)
    else:
        _boosted_trees().fit(train).write().save(folder)


def predict_lead_time(name: str, folder: str, rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`creation_features` with a ``prediction`` by the candidate saved in ``folder``."""
    if name in MEDIAN_LEVELS:
        return _predict_medians(rows, MEDIAN_LEVELS[name], folder)
    predicted = PipelineModel.load(folder).transform(rows)
    return predicted.withColumn("prediction", F.greatest(F.expm1("prediction"), F.lit(0.0)))


def _mean_error(predicted: DataFrame) -> float:
    error = predicted.agg(F.avg(F.abs(F.col("prediction") - F.col("lt_days")))).first()[0]
    return float("inf") if error is None else error


def lead_time_model(
    issues: DataFrame, changelog: DataFrame, components: DataFrame, rules: Rules, cutoff: datetime, folder: str
) -> tuple[DataFrame, str, dict[str, float]]:
    """Predicted lead time of in-scope issues created at or after ``cutoff``.

    Returns the predictions, the chosen candidate's name and every candidate's
    validation error. The chosen model is saved under ``folder/model`` and
    the predictions come from that saved copy; the models fitted for validation
    stay under ``folder/validation``. Where no issue was finished before ``cutoff``, every
    prediction is 0.
    """
    feats = creation_features(issues, components, rules)
    lt = lead_and_cycle_days(issues, changelog, rules).select("key", "lt_days")
    train = (
        feats.where((F.col("status") == F.lit(rules.done_status)) & F.col("done").isNotNull()
                    & (F.col("done") < tm.instant(cutoff)))
        .join(lt, "key", "inner")
        .withColumn("_log_lt", F.log1p(F.greatest(F.col("lt_days"), F.lit(0.0))))
        .checkpoint()
    )
    done_at = F.unix_micros("done")
    cut = F.lit(int(next(iter(train.select(done_at.alias("_at")).approxQuantile("_at", [0.8], 0.001)), 0)))
    older, newer = train.where(done_at < cut), train.where(done_at >= cut)

    scores = {}
    for name in (*MEDIAN_LEVELS, *(["boosted_trees"] if older.limit(1).count() else [])):
        trial = f"{folder}/validation/{name}"
        save_candidate(name, older, trial)
        scores[name] = _mean_error(predict_lead_time(name, trial, newer))
    best = min(scores, key=scores.get)
    save_candidate(best, train, f"{folder}/model")
    new = feats.where(F.col("created") >= tm.instant(cutoff))
    predictions = predict_lead_time(best, f"{folder}/model", new)
    return predictions.select("key", F.col("prediction").cast("double").alias("predicted_lt_days")), best, scores


def _array_mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def _array_median(arr: Column) -> Column:
    s = F.array_sort(arr)
    n = F.size(s)
    return (F.element_at(s, F.floor((n + 1) / 2).cast("int")) + F.element_at(s, F.floor(n / 2).cast("int") + 1)) / 2.0


def _array_ewma(arr: Column, alpha: float) -> Column:
    """Exponentially weighted mean of an oldest-first array, newest weighted most."""
    n = F.size(arr)
    weighted = F.transform(arr, lambda x, i: x * F.pow(F.lit(1.0 - alpha), n - 1 - i))
    weights = F.transform(arr, lambda x, i: F.pow(F.lit(1.0 - alpha), n - 1 - i))
    total = F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)
    return total / F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)


FORECASTERS = {
    "mean": _array_mean,
    "median": _array_median,
    "ewma": lambda arr: _array_ewma(arr, 0.3),
}


def throughput_forecast(
    issues: DataFrame, components: DataFrame, calendar: DataFrame, rules: Rules,
    horizon: int = 4, history: int = 12, backtest: int = 26,
) -> DataFrame:
    """Forecast of each team's weekly finished issues for the ``horizon`` weeks from as_of's week on.

    Weekly counts (missing weeks 0) from the team's first week to the last
    complete week before as_of form each team's series. Three forecasters
    of the next week from the previous ``history`` weeks (mean, median,
    exponentially weighted mean) are scored on the team's last ``backtest``
    weeks by mean absolute error; the best one forecasts the coming weeks from
    the last ``history`` weeks, with the 10th and 90th percentiles of those
    weeks as a range. Each series has one row per week, so the per-team
    windows stay small.
    """
    weekly = weekly_throughput(issues, components, calendar, rules).select("team", "week_start", "issues")
    # the last complete week before as_of closes every series; later weeks are forecast
    closed = F.date_sub(F.to_date(F.date_trunc("week", tm.instant(rules.as_of))), 7)
    weekly = weekly.where(F.col("week_start") <= closed)
    span = weekly.groupBy("team").agg(F.min("week_start").alias("_a"), closed.alias("_b"))
    grid = span.select("team", "_b", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    counts = weekly.select(F.col("team").alias("_t"), F.col("week_start").alias("_w"), F.col("issues").alias("_n"))
    series = grid.join(
        counts, F.col("team").eqNullSafe(F.col("_t")) & (F.col("week_start") == F.col("_w")), "left"
    ).select("team", "_b", "week_start", F.coalesce("_n", F.lit(0)).cast("double").alias("n"))

    w = Window.partitionBy("team").orderBy("week_start")
    prev = series.withColumn("_prev", F.collect_list("n").over(w.rowsBetween(-history, -1)))
    scored = prev.where(
        (F.size("_prev") == history) & (F.col("week_start") > F.date_sub("_b", 7 * backtest))
    ).select("team", *[F.abs(fn(F.col("_prev")) - F.col("n")).alias(f"_e_{name}") for name, fn in FORECASTERS.items()])
    errors = scored.groupBy("team").agg(*[F.avg(f"_e_{name}").alias(name) for name in FORECASTERS])
    lowest = F.least(*[F.col(n) for n in FORECASTERS])
    choice = F.coalesce(*[F.when(F.col(n) == lowest, F.lit(n)) for n in FORECASTERS])
    best = errors.select(F.col("team").alias("_bt"), lowest.alias("backtest_mae"), choice.alias("method"))

    last = prev.groupBy("team", "_b").agg(
        F.max_by(F.concat(F.col("_prev"), F.array("n")), F.col("week_start")).alias("_hist")
    ).select("team", "_b", F.slice("_hist", F.greatest(F.size("_hist") - (history - 1), F.lit(1)), history).alias("_hist"))
    methods = F.coalesce(F.col("method"), F.lit("mean"))
    value = None
    for name, fn in FORECASTERS.items():
        value = F.when(methods == F.lit(name), fn(F.col("_hist"))) if value is None else value.when(
            methods == F.lit(name), fn(F.col("_hist"))
        )
    sorted_hist = F.array_sort("_hist")
    size = F.size("_hist")

    def by_rank(q: float) -> Column:
        return F.element_at(sorted_hist, F.greatest(F.ceil(size * q).cast("int"), F.lit(1)))

    out = last.join(best, F.col("team").eqNullSafe(F.col("_bt")), "left").select(
        "team", "_b", value.alias("forecast_issues"), by_rank(0.1).alias("low"), by_rank(0.9).alias("high"),
        methods.alias("method"), "backtest_mae", size.cast("int").alias("weeks_used"),
    )
    ahead = out.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return ahead.select(
        "team", F.date_add("_b", F.col("horizon") * 7).alias("week_start"), F.col("horizon").cast("int"),
        "forecast_issues", "low", "high", "method", "backtest_mae", "weeks_used",
    )
