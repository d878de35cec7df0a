"""Suggests a team for issues whose components name none.

Learns from issues with exactly one team. The basic model gives an issue the most
common team of its board. A text model, logistic regression over the words of title,
labels, type, priority, reporter and board, takes its place only where it is clearly
better on the newest fifth of the training issues.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions import time as tm
from flowmetrics.operators.issues import in_scope, issue_teams, spread_nulls
from flowmetrics.rules import Rules
from flowmetrics.session import checkpoint_root

HASHED_WORDS = 1 << 14


def team_examples(issues: DataFrame, components: DataFrame, sprints: DataFrame, rules: Rules) -> DataFrame:
    """Per in-scope issue: key, created, its number of teams, its team as a position in ``rules.teams``,
    the board of its first sprint ('' without one) and the words known about it."""
    order = F.array(*[F.lit(name) for name, _ in rules.teams])
    teams = issue_teams(issues, components, rules).groupBy("id").agg(
        F.count("team").alias("teams"), (F.array_position(order, F.min("team")) - 1).cast("double").alias("label")
    )
    boards = sprints.select(F.col("name").alias("_sprint"), "board")
    first = in_scope(issues, rules).withColumn("_first", F.get("sprints", F.lit(0)))
    placed = first.join(boards, spread_nulls(F.col("_first"), F.col("id")) == F.col("_sprint"), "left")
    board = F.coalesce("board", F.lit(""))
    traits = [F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit(""))) for c in ("issue_type", "priority", "reporter_key", "board")]
    title = F.split(F.lower(F.coalesce("summary", F.lit(""))), r"[^\p{L}\p{N}]+")
    labels = F.transform(F.array_compact(F.coalesce("labels", F.array().cast("array<string>"))), lambda x: F.concat(F.lit("label="), x))
    return placed.select(
        "id", "key", "created", board.alias("board"), F.concat(F.array(*traits), title, labels).alias("words")
    ).join(teams, "id")


def save_board_teams(train: DataFrame, folder: str) -> None:
    """Write the most common team of each board, and of all boards as board NULL; the first team wins ties."""
    votes = train.groupBy("board", "label").count()
    every = votes.groupBy(F.lit(None).cast("string").alias("board"), "label").agg(F.sum("count").alias("count"))
    most = F.max_by("label", F.struct("count", (-F.col("label")).alias("first")))
    votes.unionByName(every).groupBy("board").agg(most.alias("prediction")).write.parquet(folder)


def by_board(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with ``prediction`` from the board teams saved in ``folder``; the first team if there are none."""
    saved = rows.sparkSession.read.schema("board string, prediction double").parquet(folder)
    overall = saved.where("board IS NULL").first()
    known = rows.join(saved.where("board IS NOT NULL"), "board", "left")
    return known.fillna(overall["prediction"] if overall else 0.0, ["prediction"])


def save_text_model(train: DataFrame, folder: str) -> None:
    """Fit the text model on ``train`` and save it in the new folder ``folder``."""
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED_WORDS, binary=True)
    Pipeline(stages=[hashed, LogisticRegression(regParam=0.01, maxIter=50)]).fit(train).write().save(folder)


def by_text(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with ``prediction`` by the text model saved in ``folder``."""
    return PipelineModel.load(folder).transform(rows).drop("features", "rawPrediction", "probability")


def text_is_better(train: DataFrame, folder: str) -> bool:
    """Whether the text model, fitted on older issues, corrects the board's team on newer ones far more often
    than it spoils it: by over two standard deviations of a coin toss."""
    at = F.unix_micros("created")
    cut = next(iter(train.select(at.alias("_at")).approxQuantile("_at", [0.8], 0.001)), 0)
    older, newer = train.where(at < int(cut)), train.where(at >= int(cut))
    if older.isEmpty():
        return False
    save_board_teams(older, f"{folder}/board")
    save_text_model(older, f"{folder}/text")
    both = by_text(by_board(newer, f"{folder}/board").withColumnRenamed("prediction", "by_board"), f"{folder}/text")
    right, before = F.col("prediction") == F.col("label"), F.col("by_board") == F.col("label")
    corrected, spoiled = both.agg(F.count_if(right & ~before), F.count_if(~right & before)).first()
    return corrected - spoiled > 2 * (corrected + spoiled) ** 0.5


def team_suggestions(
    issues: DataFrame, components: DataFrame, sprints: DataFrame, rules: Rules, cutoff: datetime, folder: str
) -> DataFrame:
    """Suggested teams of in-scope issues without a team, and of newer ones with one, to judge them by.

    Only issues created before ``cutoff`` with exactly one team are learned from. The model is
    saved as ``folder/board`` or ``folder/text`` and the suggestions come from that copy.
    """
    checkpoint_root(issues.sparkSession)
    examples = team_examples(issues, components, sprints, rules).checkpoint()
    new = F.col("created") >= tm.instant(cutoff)
    train = examples.where(~new & (F.col("teams") == 1))
    asked = examples.where((F.col("teams") == 0) | (new & (F.col("teams") == 1)))
    if text_is_better(train, f"{folder}/validation"):
        save_text_model(train, f"{folder}/text")
        found = by_text(asked, f"{folder}/text")
    else:
        save_board_teams(train, f"{folder}/board")
        found = by_board(asked, f"{folder}/board")
    names = F.array(*[F.lit(name) for name, _ in rules.teams])

    def name(position: str):
        return F.get(names, F.col(position).cast("int"))

    return found.select("key", name("label").alias("actual_team"), name("prediction").alias("suggested_team"))
