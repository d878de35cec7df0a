"""Distinct people changing issues, from small stored records per project and day.

A record holds the number of changes of a day and a sketch of who made them. Sketches of
any days and projects merge, and someone in several of them counts once, so a quarter or a
year never needs the change log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators.transitions import unique_items
from flowmetrics.plans.refresh import load_watermark
from flowmetrics.session import checkpoint_root
from flowmetrics.sources import versions
from flowmetrics.sources.tables import Tracker

NAME = "contributor_days"
# A sketch has at most 2**13 bytes or so, and a standard error of 1.2 %.
SKETCH = 13
_MONTH = "date_format(day, 'yyyy-MM')"


def daily_records(issues: DataFrame, changelog: DataFrame) -> DataFrame:
    """One record per project and UTC day with changes by someone: changes, and a sketch of their authors."""
    owners = issues.select(F.col("id").alias("issue_id"), "project_key")
    items = unique_items(changelog, ["issue_id", "author_key", "created"]).where("author_key IS NOT NULL")
    return items.join(owners, "issue_id").groupBy("project_key", F.to_date("created").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), F.hll_sketch_agg("author_key", SKETCH).alias("authors")
    )


def record_contributors(spark: SparkSession, t: Tracker, location: str) -> None:
    """Bring the stored records of ``location`` up to date with the change log.

    The first run writes all days. Later runs recompute only the days to which changes loaded
    since the last one belong, however late these are, and leave all other records alone.
    """
    checkpoint_root(spark)
    stored = versions.current(spark, location).get(NAME)
    if stored is None:
        written = versions.write(daily_records(t.issues, t.changelog), location, NAME, _MONTH, **load_watermark(t))
        versions.switch(spark, location, {NAME: written})
        return
    day = F.to_date("created").alias("day")
    days = t.changelog.where(F.unix_micros("loaded_at") > int(stored["properties"]["watermark"])).select(day).distinct().checkpoint()
    changes = t.changelog.withColumn("day", day).join(days, "day", "left_semi").drop("day")
    versions.merge(spark, location, NAME, daily_records(t.issues, changes).checkpoint(), days, _MONTH, **load_watermark(t))


def contributors_rollup(records: DataFrame) -> DataFrame:
    """Changes and distinct authors per quarter and year, per project and, with project_key NULL, over all."""
    year = F.date_format("day", "yyyy")
    quarter = F.concat(year, F.lit("-Q"), F.quarter("day").cast("string"))
    projects = F.explode(F.array("project_key", F.lit(None).cast("string")))
    periods = records.withColumn("period", F.explode(F.array(quarter, year))).withColumn("project_key", projects)
    return periods.groupBy("project_key", "period").agg(
        F.sum("changes").alias("changes"), F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_approx")
    )
