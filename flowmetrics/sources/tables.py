"""Readers for the tracker sources, always with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics import schemas
from flowmetrics.session import bound_partitions, use_utc


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a source read from text-typed storage to the declared schema.

    Values that do not parse become NULL instead of failing the job: text
    timestamps go through ``try_to_timestamp``, everything else ``try_cast``.
    """
    cols = []
    for f in schemas.SOURCES[name].fields:
        c = df[f.name]
        if isinstance(f.dataType, T.TimestampType) and isinstance(df.schema[f.name].dataType, T.StringType):
            cols.append(F.try_to_timestamp(c).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_jdbc(spark: SparkSession, name: str, **options) -> DataFrame:
    """One source table from a database, conformed to the declared schema.

    ``options`` are Spark's JDBC options: ``url``, ``dbtable`` or ``query`` (to
    push a filter into the database; it wins over ``dbtable``), and
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` to
    read in parallel slices.
    """
    if "query" in options:
        options.pop("dbtable", None)
    use_utc(spark)
    return conform(spark.read.format("jdbc").options(**options).load(), name)


def read_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The working-day calendar: dt, day_type, start_week_dt, end_week_dt."""
    return read_table(spark, source_dir, "calendar").select("dt", "day_type", "start_week_dt", "end_week_dt")


@dataclass(frozen=True)
class Tracker:
    """The tracker extract as lazy DataFrames."""

    issues: DataFrame
    changelog: DataFrame
    users: DataFrame
    components: DataFrame
    sprints: DataFrame
    calendar: DataFrame


def load_tracker(spark: SparkSession, source_dir: str) -> Tracker:
    """All tracker sources under ``source_dir``; sets the session to UTC and to small partitions."""
    use_utc(spark)
    bound_partitions(spark)
    return _tracker_from(lambda name: read_table(spark, source_dir, name))


TRACKER_TABLES = ("issues", "changelog", "tracker_users", "components", "sprints", "calendar")


def _tracker_from(read) -> Tracker:
    return Tracker(*[read(name) for name in TRACKER_TABLES])


def jdbc_options(url: str, per_table: dict[str, dict] | None = None, **options) -> dict[str, dict]:
    """Reader options of every source table: the shared ones, overridden by the table's own.

    A table read in parallel slices names its own ``partitionColumn`` and
    bounds, and one kept in another database its own ``url``.
    """
    own = per_table or {}
    unknown = set(own) - set(TRACKER_TABLES)
    if unknown:
        raise ValueError(f"not tracker tables: {sorted(unknown)}")
    return {name: {"url": url, "dbtable": name, **options, **own.get(name, {})} for name in TRACKER_TABLES}


def load_tracker_jdbc(spark: SparkSession, url: str, per_table: dict[str, dict] | None = None, **options) -> Tracker:
    """The tracker sources from one or more databases.

    ``options`` (driver, user, password, fetchsize) apply to every table;
    ``per_table`` maps a source name to options of its own, such as ``dbtable``
    or ``query``, ``url``, and the bounds of a partitioned read.
    """
    reads = jdbc_options(url, per_table, **options)
    return _tracker_from(lambda name: read_jdbc(spark, name, **reads[name]))


def load_tracker_catalog(spark: SparkSession, database: str) -> Tracker:
    """The tracker sources as tables of a catalog database, conformed to the declared schemas."""
    use_utc(spark)
    return _tracker_from(lambda n: conform(spark.table(f"{database}.{n}"), n))
