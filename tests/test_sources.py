"""Options each table's database reader gets; no database is opened."""

import pytest

from flowmetrics.sources.tables import TRACKER_TABLES, jdbc_options


def test_tables_keep_their_own_options():
    reads = jdbc_options(
        "jdbc:postgresql://tracker/main",
        {
            "changelog": {"partitionColumn": "issue_id", "lowerBound": 1, "upperBound": 900, "numPartitions": 8},
            "calendar": {"url": "jdbc:postgresql://warehouse/dims", "dbtable": "dims.calendar"},
        },
        user="reader", fetchsize=10_000,
    )
    assert set(reads) == set(TRACKER_TABLES)
    assert all(r["user"] == "reader" and r["fetchsize"] == 10_000 for r in reads.values())
    assert reads["changelog"]["partitionColumn"] == "issue_id" and reads["changelog"]["dbtable"] == "changelog"
    assert "partitionColumn" not in reads["issues"]
    assert reads["calendar"]["url"] == "jdbc:postgresql://warehouse/dims"
    assert reads["calendar"]["dbtable"] == "dims.calendar"
    assert reads["issues"]["url"] == "jdbc:postgresql://tracker/main"


def test_unknown_table_is_refused():
    with pytest.raises(ValueError, match="sprint_names"):
        jdbc_options("jdbc:postgresql://tracker/main", {"sprint_names": {}})
