"""Every job with an SQL statement of its result returns the same rows as DuckDB running it."""

from pathlib import Path

import pytest

from compare import assert_same
from conftest import data_root
from flowmetrics.plans import jobs

SQL_FILES = sorted((Path(__file__).resolve().parents[1] / "flowmetrics").rglob("*.sql"))


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_sql(spark, sql_file, extract):
    source = (data_root() / extract).resolve()
    if not source.exists():
        pytest.skip(f"no extract {extract}")
    job = getattr(jobs, sql_file.stem)
    assert_same(job(spark, str(source)), source, sql_file.read_text())
