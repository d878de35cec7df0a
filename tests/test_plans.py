"""Physical plans: no Cartesian products, no Python evaluation, scope filters at the scan."""

import contextlib
import inspect
import io

import pytest

from conftest import data_root
from flowmetrics.plans import jobs

WRITERS = {
    "refresh_marts", "publish_table", "changelog_validation", "issue_validation", "lead_time_model",
    "ingest_arrivals", "changelog_incremental_ingest", "stream_time_in_status", "streaming_time_in_status",
    "stream_daily_status_entries", "streaming_daily_status_entries", "refresh_stats_detailed",
    "contributors_rollup",
}
PURE = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and name not in WRITERS
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_plan_shape(spark, name):
    df = getattr(jobs, name)(spark, str(data_root() / "sf0.001"))
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, f"{name}: {op}"


@pytest.mark.parametrize("name", ["stats_detailed", "issue_facts", "status_transitions", "time_in_status"])
def test_scope_reaches_the_scan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_root() / "sf0.001")))
    assert "EqualTo(project_key,BC)" in text
    assert "EqualTo(field_id,status)" in text or name == "issue_facts"


def test_column_pruning(spark):
    text = plan_text(jobs.issue_scope(spark, str(data_root() / "sf0.001")))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("summary" not in line and "labels" not in line for line in read)
