"""Streaming jobs end equal to their batch versions, across batches and a restart."""

import datetime as dt

from compare import rows_of
from fixture import tracker
from flowmetrics import schemas
from flowmetrics.operators import transitions as trn
from flowmetrics.operators.changelog import changelog_dedup
from flowmetrics.operators.transitions import status_rows, unique_items
from flowmetrics.plans import jobs
from flowmetrics.rules import DEFAULT_RULES
from flowmetrics.streaming import changelog_stream as cs

UTC = dt.timezone.utc
RULES = DEFAULT_RULES.with_(as_of=dt.datetime(2024, 7, 1, 12, tzinfo=UTC))


def t(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


# made-up change rows in arrival order: a repeat inside one batch, a re-delivery
# in a later batch, and a late row that splits an interval already seen
BATCHES = [
    [(1, 100, "u1", "status", "Backlog", "To Do", t(2), t(2, 1)),
     (1, 101, "u1", "status", "To Do", "In Progress", t(3), t(3, 1)),
     (1, 101, "u1", "status", "To Do", "In Progress", t(3), t(3, 1))],
    [(1, 103, "u1", "status", "In Review", "Done", t(11), t(11, 1)),
     (2, 200, "u1", "status", "Backlog", "In Progress", t(5), t(5, 2)),
     (1, 101, "u1", "status", "To Do", "In Progress", t(3), t(12))],
    [(1, 102, "u1", "status", "In Progress", "In Review", t(9), t(20)),
     (2, 201, "u1", "assignee", "Bo", "Ann", t(6), t(21))],
]


def _land(spark, folder, rows, i):
    spark.createDataFrame(rows, schemas.CHANGELOG).coalesce(1).write.parquet(f"{folder}/batch_{i:02d}")


def test_ingest_with_restart_equals_dedup(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, landing, BATCHES[0], 0)
    _land(spark, landing, BATCHES[1], 1)
    stream = cs.read_changelog_stream(spark, f"{landing}/*")
    cs.ingest_changelog(spark, stream, f"{work}/history", f"{work}/cp")
    _land(spark, landing, BATCHES[2], 2)
    cs.ingest_changelog(spark, cs.read_changelog_stream(spark, f"{landing}/*"), f"{work}/history", f"{work}/cp")
    got = cs.read_history(spark, f"{work}/history")
    everything = spark.createDataFrame([r for b in BATCHES for r in b], schemas.CHANGELOG)
    assert rows_of(got.collect()) == rows_of(changelog_dedup(everything).collect())
    assert got.count() == 6


def test_time_in_status_stream_applies_late_rows(spark, tmp_path):
    fx = tracker(spark)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for i, rows in enumerate(BATCHES[:2]):
        _land(spark, landing, rows, i)
    cs.maintain_time_in_status(spark, cs.read_changelog_stream(spark, f"{landing}/*"), fx.issues, RULES, work, f"{work}/cp")
    before = {r.key: r for r in cs.current_time_in_status(spark, work, RULES).collect()}
    assert before["BC-1"].in_progress_days == 8.0
    _land(spark, landing, BATCHES[2], 2)
    cs.maintain_time_in_status(spark, cs.read_changelog_stream(spark, f"{landing}/*"), fx.issues, RULES, work, f"{work}/cp")
    got = cs.current_time_in_status(spark, work, RULES)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], schemas.CHANGELOG)
    want = trn.time_in_status(fx.issues, everything, RULES)
    assert rows_of(got.collect()) == rows_of(want.collect())
    assert {r.key: r for r in got.collect()}["BC-1"].in_progress_days == 6.0


def test_daily_entries_stream(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for i, rows in enumerate(BATCHES):
        _land(spark, landing, rows, i)
    cs.maintain_daily_entries(spark, cs.read_changelog_stream(spark, f"{landing}/*"), work, f"{work}/cp")
    got = cs.current_daily_entries(spark, work)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], schemas.CHANGELOG)
    want = cs.daily_entries(unique_items(status_rows(everything)))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_streams_without_status_rows(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, landing, [BATCHES[2][1]], 0)
    cs.maintain_daily_entries(spark, cs.read_changelog_stream(spark, f"{landing}/*"), work, f"{work}/cp")
    assert cs.current_daily_entries(spark, work).count() == 0
    fx = tracker(spark)
    cs.maintain_time_in_status(spark, cs.read_changelog_stream(spark, f"{landing}/*"), fx.issues, RULES,
                               f"{work}/t", f"{work}/t/cp")
    assert cs.current_time_in_status(spark, f"{work}/t", RULES).count() == 0


def test_batch_repeated_after_a_stop_before_its_commit(spark, tmp_path):
    """Without its commit record a written batch runs again and must not add rows."""
    landing, work, issues = str(tmp_path / "landing"), tmp_path / "work", tracker(spark).issues
    for i, rows in enumerate(BATCHES):
        _land(spark, landing, rows, i)

    def run():
        cs.ingest_changelog(spark, cs.read_changelog_stream(spark, f"{landing}/*"), f"{work}/history", f"{work}/cp")
        cs.maintain_daily_entries(spark, cs.read_changelog_stream(spark, f"{landing}/*"), str(work), f"{work}/cp2")
        times = cs.read_changelog_stream(spark, f"{landing}/*")
        cs.maintain_time_in_status(spark, times, issues, RULES, f"{work}/times", f"{work}/cp3")
        tables = cs.read_history(spark, f"{work}/history"), cs.current_daily_entries(spark, str(work)), cs.current_time_in_status(spark, f"{work}/times", RULES)
        return [rows_of(table.collect()) for table in tables]

    want = run()
    for cp in ("cp", "cp2", "cp3"):
        last = max((work / cp / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert run() == want


def test_batch_reads_only_the_months_it_touches(spark, tmp_path):
    history = str(tmp_path / "history")
    old = [(1, 1, "u1", "status", "Backlog", "To Do", dt.datetime(2023, 1, 5, tzinfo=UTC), t(1))]
    for epoch, rows in enumerate([old, BATCHES[0]]):
        cs._write_epoch(spark.createDataFrame(rows, schemas.CHANGELOG), history, epoch, cs._change_month())
    landed = cs._landed(spark.createDataFrame(BATCHES[1], schemas.CHANGELOG), history, cs._change_month())
    assert landed.count() == len(BATCHES[0])
    assert "_part" in landed._jdf.queryExecution().executedPlan().toString().split("PartitionFilters:")[1].split("]")[0]


def test_a_batch_recomputes_only_the_days_it_touches(spark, tmp_path):
    """Changes of one issue, several a day and some at one instant, with a late one in the last batch."""
    rows = [(1, 10 * d + h // 5, "u1", "status", "To Do", ("In Progress", "In Review", "To Do")[(d + h) % 3], t(d, h), t(d, h)) for d in range(1, 25) for h in (1, 1, 6, 23)]
    late = (1, 999, "u1", "status", "To Do", "Reporter Review", t(7, 12), t(28))
    landing, work, issues = str(tmp_path / "landing"), str(tmp_path / "work"), tracker(spark).issues
    for i, batch in enumerate((rows, [late])):
        _land(spark, landing, batch, i)
    cs.maintain_time_in_status(spark, cs.read_changelog_stream(spark, f"{landing}/*"), issues, RULES, work, f"{work}/cp")
    summaries = spark.read.schema(cs._days_schema(RULES)).parquet(f"{work}/days")
    assert [r.day for r in summaries.where("_epoch = 1").collect()] == [t(7).date()]
    want = trn.time_in_status(issues, spark.createDataFrame([*rows, late], schemas.CHANGELOG), RULES)
    assert rows_of(cs.current_time_in_status(spark, work, RULES).collect()) == rows_of(want.collect())


def test_files_of_one_arrival_share_a_batch(spark, tmp_path):
    """Files written together are in no order: made-up rows whose first delivery lies in the last file."""
    landing, extract = str(tmp_path / "landing"), str(tmp_path / "extract")
    repeats = [(1, 101, "u1", "status", "To Do", "In Progress", t(3), t(9 - i)) for i in range(4)]
    for i, row in enumerate(repeats):
        _land(spark, landing, [row], i)
    fx = tracker(spark)
    for name in ("issues", "changelog", "tracker_users", "components", "sprints", "calendar"):
        getattr(fx, name.removeprefix("tracker_")).write.parquet(f"{extract}/{name}.parquet")
    got = jobs.ingest_arrivals(spark, f"{landing}/*", work=str(tmp_path / "ingest"))
    assert [r.loaded_at.day for r in got.collect()] == [t(6).day]
    jobs.stream_daily_status_entries(spark, f"{landing}/*", work=str(tmp_path / "entries"))
    jobs.stream_time_in_status(spark, extract, f"{landing}/*", work=str(tmp_path / "times"))
    for work in ("ingest", "entries", "times"):
        assert len(list((tmp_path / work / "checkpoint" / "commits").glob("[0-9]*"))) == 1
