"""The clean table of the change-log validation holds every item that breaks no rule, unchanged."""

import pytest

from compare import rows_of
from conftest import data_root
from flowmetrics.plans import jobs
from flowmetrics.sources import sinks


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_clean_and_quarantined_items_split_the_log(spark, scratch, extract):
    source = data_root() / extract
    if not source.exists():
        pytest.skip(f"no extract {extract}")
    quarantined = jobs.changelog_validation(spark, str(source), location=scratch)
    clean = sinks.read_back(spark, scratch, "changelog_clean")
    items = jobs.changelog_dedup(spark, str(source))
    item = ["change_id", "field_id"]
    assert quarantined.count() > 0
    assert clean.join(quarantined, item, "left_semi").count() == 0
    kept = items.join(quarantined, item, "left_anti").select(clean.columns)
    assert clean.columns == items.columns
    assert rows_of(clean.collect()) == rows_of(kept.collect())
