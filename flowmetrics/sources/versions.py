"""Versioned Parquet tables: new files first, then one switch for all of them.

Every publication writes its rows to new folders and then appends one row to the
version log of the location. That row names, for every table there, the folders which
hold it now. Writers add it as a single file that appears when it is complete, so a reader
finds either the old tables or the new ones, all of them together, and a stop at any point
leaves the old ones. Older rows still name the folders of their tables, which is what a
restore needs.

A table may be kept in parts by a column's value; a publication can then replace some of
the parts and let the others stay where they are. Nothing is deleted here. One writer at
a time may publish to a location.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "version-log"
_PART = "_part"
_ENTRY = (
    "sequence long, version string, published_at timestamp, tables map<string, "
    "struct<schema: string, properties: map<string, string>, parts: array<struct<part: string, folder: string, rows: long>>>>"
)


def history(spark: SparkSession, location: str) -> DataFrame:
    """The version log: sequence, version, published_at and the tables as they were then."""
    try:
        return spark.read.schema(_ENTRY).parquet(f"{location.rstrip('/')}/{_LOG}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _ENTRY)


def _newest(log: DataFrame) -> dict | None:
    found = log.orderBy(F.desc("sequence"), F.desc("published_at")).first()
    return found and found.asDict(recursive=True)


def current(spark: SparkSession, location: str) -> dict[str, dict]:
    """Every published table by name: its schema, properties and parts."""
    newest = _newest(history(spark, location))
    return newest["tables"] if newest else {}


def write(df: DataFrame, location: str, name: str, part_by: str | None = None, **properties: str) -> dict:
    """Write the rows of ``df`` to a new folder, unseen by readers until :func:`switch` names it.

    ``part_by``, an SQL expression that is never null, keeps the rows in one folder for each
    of its values.
    """
    spark, folder = df.sparkSession, f"{name}/{uuid.uuid4().hex}"
    target = f"{location.rstrip('/')}/{folder}"
    if part_by is None:
        df.write.parquet(target)
        parts = [{"part": None, "folder": folder, "rows": spark.read.schema(df.schema).parquet(target).count()}]
    else:
        parted = df.withColumn(_PART, F.expr(part_by))
        parted.hint("rebalance", _PART).write.partitionBy(_PART).parquet(target)
        back = spark.read.schema(parted.schema).parquet(target).groupBy(_PART).count().orderBy(_PART)
        parts = [{"part": r[0], "folder": f"{folder}/{_PART}={r[0]}", "rows": r[1]} for r in back.collect()]
    return {"schema": df.schema.json(), "properties": properties, "parts": parts}


def switch(spark: SparkSession, location: str, tables: dict[str, dict], version: str | None = None) -> str:
    """Make ``tables`` current, all at once; other tables of the location stay. Returns the version's name."""
    newest = _newest(history(spark, location)) or {"sequence": 0, "tables": {}}
    version = version or uuid.uuid4().hex
    row = (newest["sequence"] + 1, version, datetime.now(timezone.utc), newest["tables"] | tables)
    spark.createDataFrame([row], _ENTRY).coalesce(1).write.mode("append").parquet(f"{location.rstrip('/')}/{_LOG}")
    return version


def restore(spark: SparkSession, location: str, version: str, names: list[str]) -> None:
    """Bring tables ``names`` back as ``version`` published them, all at once and without recomputing.

    Fails, and changes nothing, if that version was never published or lacks one of them.
    """
    found = _newest(history(spark, location).where(F.col("version") == version))
    missing = [n for n in names if not found or n not in found["tables"]]
    if missing:
        raise ValueError(f"version {version!r} never published {', '.join(missing)} in {location}")
    wanted, now = {n: found["tables"][n] for n in names}, current(spark, location)
    if any(now[n] != wanted[n] for n in names):
        switch(spark, location, wanted)


def read(spark: SparkSession, location: str, name: str, parts: list[str] | None = None) -> DataFrame:
    """The current rows of table ``name``, or of some of its parts."""
    tables = current(spark, location)
    if name not in tables:
        raise ValueError(f"no table {name!r} was published in {location}")
    schema = StructType.fromJson(json.loads(tables[name]["schema"]))
    folders = [f"{location.rstrip('/')}/{p['folder']}" for p in tables[name]["parts"] if parts is None or p["part"] in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge(spark: SparkSession, location: str, name: str, rows: DataFrame, replaced: DataFrame, part_by: str, **properties: str) -> None:
    """Put ``rows`` in the place of the rows of table ``name`` that have a key of ``replaced``.

    The columns of ``replaced`` are the key, never null. Only the parts that hold such rows, or
    will, are rewritten; the others stay as they are. ``rows`` is read twice. All of it becomes
    current in one switch, with the new ``properties``.
    """
    key, previous = replaced.columns, read(spark, location, name)
    held = previous.join(replaced, key, "left_semi").selectExpr(f"{part_by} AS part").union(rows.selectExpr(part_by))
    touched = [r.part for r in held.distinct().collect()]
    kept = read(spark, location, name, touched).join(replaced, key, "left_anti").select(*previous.columns)
    written = write(kept.unionByName(rows).to(previous.schema), location, name, part_by, **properties)
    written["parts"] += [p for p in current(spark, location)[name]["parts"] if p["part"] not in touched]
    switch(spark, location, {name: written})
