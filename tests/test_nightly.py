"""Tests for task ordering, retries and restarts in the nightly refresh."""

from collections import Counter
from datetime import timedelta

import pytest

from paylens.plans.nightly import TASKS, NightlyRefresh
from paylens.queries import monitoring_sql
from paylens.sources.catalog import read_payments
from tests.builders import at
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def refresh(spark, awkward_dir, output):
    return NightlyRefresh(
        read_payments(spark, awkward_dir),
        at(days=121).date(),
        output,
        retry_delay=timedelta(0),
    )


def test_task_raises_if_upstream_task_is_incomplete(refresh):
    with pytest.raises(RuntimeError, match="before feature_store"):
        refresh.run_task("drift")


def test_failed_task_is_retried_twice_and_restart_skips_completed_tasks(
    refresh, awkward_dir, monkeypatch
):
    attempts = Counter()

    def make_task_spy(task: str):
        original_method = getattr(NightlyRefresh, task)

        def wrapper(self):
            attempts[task] += 1
            original_method(self)
            if task == "feature_store" and attempts[task] <= 4:
                raise OSError("lost after writing")

        return wrapper

    for task, _, _ in TASKS:
        monkeypatch.setattr(NightlyRefresh, task, make_task_spy(task))
    with pytest.raises(OSError, match="lost after writing"):
        refresh.run()
    assert attempts == {
        "snapshot": 1,
        "features": 1,
        "forecast": 1,
        "segmentation": 1,
        "feature_store": 3,
    }

    assert_same_rows(
        refresh.run(), run_sql(monitoring_sql.NIGHTLY_ROW_COUNTS, awkward_dir)
    )
    assert attempts == {
        "snapshot": 1,
        "features": 1,
        "forecast": 1,
        "segmentation": 1,
        "feature_store": 5,
        "drift": 1,
    }
