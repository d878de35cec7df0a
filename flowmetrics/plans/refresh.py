"""Publishing: replace the three marts as whole tables, and load records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators.issues import in_scope, scope_condition
from flowmetrics.operators.transitions import STATUS_FIELD
from flowmetrics.plans import marts
from flowmetrics.rules import Rules
from flowmetrics.session import checkpoint_root
from flowmetrics.sources import sinks, versions
from flowmetrics.sources.tables import Tracker


def publish(
    spark: SparkSession, df: DataFrame, location: str, name: str, *, fmt: str = "parquet", **options
) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` and return the rows read back."""
    sinks.check_table_name(name)
    sinks.replace_table(df, location, name, fmt=fmt, **options)
    return sinks.read_back(spark, location, name, fmt=fmt, **options)


def refresh_marts(
    spark: SparkSession, t: Tracker, rules: Rules, location: str, *, fmt: str = "parquet",
    log_table: str = "refresh_log", version: str | None = None, **options,
) -> DataFrame:
    """Compute the three marts from one read and replace each published table whole.

    The shared detail rows, of which stats_detailed is a projection, are checkpointed first.
    In Parquet all three marts and the log are written beside the published tables and then
    switched together, under the name ``version`` for :func:`restore_marts`. Over JDBC all
    are checkpointed before the first table is replaced. ``log_table`` records the rows read
    from each source and written to each mart. Returns the rows of each published table,
    counted from the table itself.
    """
    names = list(marts.MART_NAMES)
    for name in (*names, log_table):
        sinks.check_table_name(name)
    checkpoint_root(spark)
    read = source_row_counts(t, rules).checkpoint(eager=True)
    base = marts.detail_rows(t, rules).checkpoint(eager=True)
    computed = marts.marts_from_detail(base, rules)
    if fmt == "parquet":
        loaded = {"stats_detailed": load_watermark(t)}
        tables = {n: versions.write(computed[n], location, n, PARTS.get(n), **loaded.get(n, {})) for n in names}
        log = refresh_log(read, {n: sinks.rows_in(w) for n, w in tables.items()})
        versions.switch(spark, location, tables | {log_table: versions.write(log, location, log_table)}, version)
    else:
        staged = {n: df if n == "stats_detailed" else df.checkpoint(eager=True) for n, df in computed.items()}
        written = {n: sinks.replace_table(staged[n], location, n, fmt=fmt, **options) for n in names}
        sinks.replace_table(refresh_log(read, written), location, log_table, fmt=fmt, **options)
    counts = [
        sinks.read_back(spark, location, name, fmt=fmt, **options)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


# stats_detailed lies in parts by month of completion: finished issues rarely change, open ones always do.
PARTS = {"stats_detailed": "coalesce(date_format(done, 'yyyy-MM'), 'open')"}


def load_watermark(t: Tracker) -> dict[str, str]:
    """Up to when change rows were loaded, as microseconds, to refresh stats_detailed from."""
    last = t.changelog.agg(F.max(F.unix_micros("loaded_at")).alias("last")).first().last
    return {"watermark": str(last or 0)}


def refresh_log(read: DataFrame, written: dict[str, int]) -> DataFrame:
    """Rows read from each source and written to each table."""
    rows = read.sparkSession.createDataFrame([("written", n, c) for n, c in written.items()], "kind string, name string, rows long")
    return read.select(F.lit("read").alias("kind"), F.col("source").alias("name"), F.col("rows_read").alias("rows")).unionByName(rows)


def restore_marts(spark: SparkSession, location: str, version: str) -> DataFrame:
    """Bring the three marts back, together, as the refresh named ``version`` published them.

    Returns the restored stats_median. Fails without any change if there was no such refresh.
    """
    versions.restore(spark, location, version, list(marts.MART_NAMES))
    return versions.read(spark, location, "stats_median")


def source_row_counts(t: Tracker, rules: Rules) -> DataFrame:
    """Rows read from each source and rows kept after scoping, one pass per source."""
    issues = t.issues.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(scope_condition(rules)).alias("rows_kept")
    )
    scoped = in_scope(t.issues, rules).select(F.col("id").alias("issue_id"), F.lit(True).alias("_in"))
    changelog = (
        t.changelog.select("issue_id", "field_id")
        .join(scoped, "issue_id", "left")
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("_in") & (F.col("field_id") == F.lit(STATUS_FIELD))).alias("rows_kept"),
        )
    )
    whole = [
        (name, df.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("rows_kept", F.col("rows_read")))
        for name, df in (("tracker_users", t.users), ("components", t.components))
    ]
    parts = [("issues", issues), ("changelog", changelog), *whole]
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("source"), "rows_read", "rows_kept") for name, df in parts],
    )
