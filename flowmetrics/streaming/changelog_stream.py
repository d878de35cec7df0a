"""Structured Streaming jobs over the change log as it arrives.

Every job reads change rows from a folder of Parquet files (files are taken
oldest first, so writing them in load order streams the log in ``loaded_at``
order) and processes each micro-batch with ``foreachBatch``:

* batch rows land in a raw table partitioned by the batch id, written with
  dynamic partition overwrite, so a batch replayed after a failure replaces its
  own partition instead of adding rows twice;
* landed rows are also partitioned by the month of the change, and by blocks of
  issue ids where issues are recomputed, and a batch reads only the partitions it
  touches: recent changes fall into recent months and issues, so the work per batch
  does not grow with the age of the log;
* results of a batch are computed from the landed history of the keys the
  batch touched and appended under the batch id as well;
* the current result is the newest version of each key.

With the checkpoint folder kept, a restarted query resumes at the first batch
not yet committed and ends with the same tables as an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowmetrics import schemas
from flowmetrics.functions import time as tm
from flowmetrics.functions.time import month_label
from flowmetrics.operators.transitions import scope_keys, status_rows, unique_items
from flowmetrics.rules import Rules

EPOCH = "_epoch"
PART = "_part"
# Issue ids per partition of the landed status changes.
ISSUES_PER_PART = 1_000_000
# Arrived files are taken together up to this size: a batch costs some seconds however small it is.
BATCH_BYTES = 4_000_000_000


def _change_month() -> Column:
    return month_label("created")


def _issue_block() -> Column:
    return F.floor(F.col("issue_id") / F.lit(ISSUES_PER_PART)).cast("string")


def read_changelog_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """The change log as a stream, with the declared schema; ``files_per_batch`` None bounds batches by size."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(schemas.CHANGELOG)
        .option(*limit)
        .option("pathGlobFilter", pattern)
        .parquet(folder)
    )


def _write_epoch(df: DataFrame, path: str, epoch: int, part: Column | None = None) -> None:
    """Write a batch's rows under its id, replacing what an earlier attempt of the batch left.

    Rows of a partition are brought together first, else every task adds a file to each partition.
    """
    parts = [] if part is None else [PART]
    (
        (df if part is None else df.withColumn(PART, part).hint("rebalance", F.col(PART)))
        .withColumn(EPOCH, F.lit(epoch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts, EPOCH)
        .parquet(path)
    )


def _landed(batch: DataFrame, path: str, part: Column) -> DataFrame:
    """Landed rows in the partitions that ``batch`` touches, with their partition and batch id."""
    touched = [r[0] for r in batch.select(part).distinct().collect()]
    return batch.sparkSession.read.schema(HISTORY).parquet(path).where(F.col(PART).isin(touched))


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])


HISTORY = _with_epoch(T.StructType([*schemas.CHANGELOG.fields, T.StructField(PART, T.StringType())]))
ENTRIES = _with_epoch(
    T.StructType([
        T.StructField("day", T.DateType()), T.StructField("to_string", T.StringType()),
        T.StructField("entries", T.LongType()), T.StructField("issues", T.LongType()),
    ])
)


def time_in_status_schema(rules: Rules) -> T.StructType:
    return _with_epoch(
        T.StructType([T.StructField("key", T.StringType())]
                     + [T.StructField(c, T.DoubleType()) for _, c in rules.tracked_statuses])
    )


def _ensure(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an epoch-partitioned table empty if it does not exist; appending no rows changes nothing."""
    parts = [c for c in (PART, EPOCH) if c in schema.names]
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*parts).parquet(path)


def latest_versions(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Newest version of each key from an epoch-partitioned result table."""
    df = spark.read.schema(schema).parquet(path)
    values = [c for c in df.columns if c not in (*keys, EPOCH)]
    newest = F.max_by(F.struct(*values), F.col(EPOCH))
    return df.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def _run(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- deduplicated history

def ingest_changelog(spark: SparkSession, stream: DataFrame, history: str, checkpoint: str) -> StreamingQuery:
    """Append each change item once, with its first delivery, to ``history``.

    Repeats inside a batch collapse to the earliest ``loaded_at``; items already
    in the history (earlier batches, or this batch before a restart) are skipped.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        older = _landed(batch, history, _change_month()).where(F.col(EPOCH) != F.lit(epoch)).select("change_id", "field_id")
        firsts = unique_items(batch).join(older, ["change_id", "field_id"], "left_anti")
        _write_epoch(firsts, history, epoch, _change_month())

    _ensure(spark, history, HISTORY)
    return _run(stream, handle, checkpoint)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The deduplicated history table written by :func:`ingest_changelog`."""
    return spark.read.schema(HISTORY).parquet(history).select(*[f.name for f in schemas.CHANGELOG.fields])


# ---------------------------------------------------------------- time in status

def day_summaries(rows: DataFrame, rules: Rules) -> DataFrame:
    """What each day of an issue adds to its times, from all status changes of that day.

    ``first`` and ``last`` (with the status it moved to) are where the day joins its
    neighbours; ``spent`` has the time between its own changes per tracked status, in
    10**-4 days, NULL for a status that no earlier change of the day moved to.
    """
    day = rows.select(
        "issue_id", F.to_date("created").alias("day"), "created", "to_string", "change_id", (-F.unix_micros("loaded_at")).alias("_later_first")
    )
    order = ["created", "change_id", "_later_first"]
    day = day.withColumn("_next", F.lead("created").over(Window.partitionBy("issue_id", "day").orderBy(*order)))
    units = tm.day_units("_next", "created", 4)
    spent = [F.sum(F.when(F.col("to_string") == status, units)).alias(column) for status, column in rules.tracked_statuses]
    last = F.max(F.struct(*order, F.col("to_string").alias("status")))
    days = day.groupBy("issue_id", "day").agg(F.min("created").alias("first"), last.alias("_last"), *spent)
    return days.select(
        "issue_id", "day", "first", F.col("_last.created").alias("last"), F.col("_last.status").alias("status"),
        F.struct(*[c for _, c in rules.tracked_statuses]).alias("spent"),
    )


def times_from_days(days: DataFrame, rules: Rules) -> DataFrame:
    """Days in each tracked status per issue_id, from all its :func:`day_summaries`."""
    following = F.lead("first").over(Window.partitionBy("issue_id").orderBy("day"))
    between = F.coalesce(tm.day_units("_following", "last", 4), F.lit(0))
    totals = []
    for status, column in rules.tracked_statuses:
        own, onward = F.col(f"spent.{column}"), F.when(F.col("status") == status, between)
        entered = own.isNotNull() | onward.isNotNull()
        totals.append((F.sum(F.when(entered, F.coalesce(own, F.lit(0)) + F.coalesce(onward, F.lit(0)))) / F.lit(10_000.0)).alias(column))
    return days.withColumn("_following", following).groupBy("issue_id").agg(*totals)


def _days_schema(rules: Rules) -> T.StructType:
    spent = T.StructType([T.StructField(c, T.LongType()) for _, c in rules.tracked_statuses])
    fields = "issue_id long, day date, first timestamp, last timestamp, status string"
    return _with_epoch(T.StructType([*T.StructType.fromDDL(fields).fields, T.StructField("spent", spent), T.StructField(PART, T.StringType())]))


def maintain_time_in_status(
    spark: SparkSession, stream: DataFrame, issues: DataFrame, rules: Rules, work: str, checkpoint: str
) -> StreamingQuery:
    """Keep time in tracked statuses per issue current as change rows arrive.

    The state is one summary per issue and day. A batch recomputes the days it touched from
    the changes of those days alone, so a late row splits the interval it falls into, and then
    adds up the summaries of the issues it touched. An issue with a very long history costs a
    batch one row per day of it, however many changes it has had.
    """
    raw, days, result = f"{work}/raw", f"{work}/days", f"{work}/time_in_status"
    schema = _days_schema(rules)
    block_and_month = F.concat_ws("-", _issue_block(), _change_month())

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = status_rows(batch)
        _write_epoch(rows, raw, epoch, block_and_month)
        day = F.to_date("created").alias("day")
        touched = rows.select("issue_id", day).distinct()
        landed = _landed(rows, raw, block_and_month).drop(PART, EPOCH).withColumn("day", day).join(touched, ["issue_id", "day"], "left_semi")
        _write_epoch(day_summaries(landed, rules), days, epoch, _issue_block())
        blocks = [r[0] for r in touched.select(_issue_block()).distinct().collect()]
        own = spark.read.schema(schema).parquet(days).where(F.col(PART).isin(blocks)).join(touched.select("issue_id").distinct(), "issue_id", "left_semi")
        newest = own.groupBy("issue_id", "day").agg(F.max_by(F.struct("first", "last", "status", "spent"), EPOCH).alias("_v")).select("issue_id", "day", "_v.*")
        times = times_from_days(newest, rules).join(scope_keys(issues, rules), "issue_id")
        _write_epoch(times.select("key", *[c for _, c in rules.tracked_statuses]), result, epoch)

    _ensure(spark, raw, HISTORY)
    _ensure(spark, days, schema)
    _ensure(spark, result, time_in_status_schema(rules))
    return _run(stream, handle, checkpoint)


def current_time_in_status(spark: SparkSession, work: str, rules: Rules) -> DataFrame:
    return latest_versions(spark, f"{work}/time_in_status", ["key"], time_in_status_schema(rules))


# ---------------------------------------------------------------- daily status entries

def daily_entries(items: DataFrame) -> DataFrame:
    """Status items per (UTC day, to_string): entries and distinct issues."""
    return items.groupBy(F.to_date("created").alias("day"), "to_string").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("issue_id").alias("issues")
    )


def maintain_daily_entries(spark: SparkSession, stream: DataFrame, work: str, checkpoint: str) -> StreamingQuery:
    """Keep per-day counts of entries into each status current as change rows arrive."""
    raw, result = f"{work}/raw", f"{work}/daily_entries"

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = status_rows(batch)
        _write_epoch(rows, raw, epoch, _change_month())
        touched = rows.select(F.to_date("created").alias("_day"), F.col("to_string").alias("_to")).distinct()
        items = unique_items(_landed(rows, raw, _change_month()).drop(PART, EPOCH))
        cond = (F.to_date("created") == F.col("_day")) & F.col("to_string").eqNullSafe(F.col("_to"))
        affected = items.join(touched, cond, "left_semi")
        _write_epoch(daily_entries(affected), result, epoch)

    _ensure(spark, raw, HISTORY)
    _ensure(spark, result, ENTRIES)
    return _run(stream, handle, checkpoint)


def current_daily_entries(spark: SparkSession, work: str) -> DataFrame:
    return latest_versions(spark, f"{work}/daily_entries", ["day", "to_string"], ENTRIES)
