"""Sinks: replace a whole output table, in Parquet or over JDBC, and count what was written."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flowmetrics.sources import versions

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def check_table_name(name: str) -> str:
    """Accept only plain identifiers: letters, digits and underscores, not starting with a digit."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def replace_table(df: DataFrame, location: str, name: str, *, fmt: str = "parquet", **options) -> int:
    """Replace table ``name`` under ``location`` with exactly the rows of ``df``.

    ``fmt`` is ``parquet`` (versioned files, switched when complete; see
    ``sources/versions.py``) or ``jdbc`` (``location`` is the URL; pass ``batchsize`` and
    driver options). Returns the rows written.
    """
    check_table_name(name)
    if fmt == "parquet":
        written = versions.write(df, location, name)
        versions.switch(df.sparkSession, location, {name: written})
        return rows_in(written)
    if fmt != "jdbc":
        raise ValueError(f"unsupported format {fmt!r}")
    seen = Observation(f"written_{name}")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").format("jdbc").option("url", location).option("dbtable", name).options(**options).save()
    return int(seen.get["rows"])


def rows_in(written: dict) -> int:
    """Rows of a table as ``versions.write`` describes it."""
    return sum(p["rows"] for p in written["parts"])


def read_back(spark, location: str, name: str, *, fmt: str = "parquet", **options) -> DataFrame:
    """Read a published table."""
    if fmt == "parquet":
        return versions.read(spark, location, check_table_name(name))
    return spark.read.format("jdbc").option("url", location).option("dbtable", check_table_name(name)).options(**options).load()
