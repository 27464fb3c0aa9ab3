"""The nightly refresh: snapshot, features, forecast, segmentation, feature store and drift check."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from paylens.files import exists, touch
from paylens.functions.times import day_start
from paylens.operators.daily_series import build_forecast_features
from paylens.operators.drift import BASELINE_DAYS, drift_report
from paylens.operators.feature_views import merchant_health
from paylens.operators.forecasting import SNAPSHOT_DAYS
from paylens.plans.forecast import publish_forecast
from paylens.plans.segmentation import publish_segments
from paylens.session import run_concurrently
from paylens.sources.storage import publish

logger = logging.getLogger(__name__)

# Task DAG as (task, upstream task, main output table relative to the run directory).
TASKS = (
    ("snapshot", None, "snapshot"),
    ("features", "snapshot", "features"),
    ("forecast", "features", "forecast/forecast"),
    ("segmentation", "features", "segmentation/members"),
    ("feature_store", "features", "feature_store"),
    ("drift", "feature_store", "drift"),
)


@dataclass(frozen=True)
class NightlyRefresh:
    """Refresh pipeline over the 90 days ending on ``run_date``. Writes to ``<output>/<run_date>``."""

    txns: DataFrame
    run_date: date
    output: str
    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=5)

    @property
    def folder(self) -> str:
        return f"{self.output}/{self.run_date}"

    def run(self) -> DataFrame:
        """Run all incomplete tasks and return the row count of each task's main output table."""
        self._run_from("snapshot")
        return reduce(
            DataFrame.unionByName, [self._account(*task_spec) for task_spec in TASKS]
        )

    def run_task(self, task: str) -> None:
        """Run one task with retries, skipping it if complete. An external scheduler can call this per task."""
        upstream = {name: depends_on for name, depends_on, _ in TASKS}[task]
        if upstream and not self._is_done(upstream):
            raise RuntimeError(f"{task} cannot start before {upstream} has finished")
        for retries_left in range(self.retries, -1, -1):
            if self._is_done(task):
                return
            try:
                getattr(self, task)()
                touch(self.txns.sparkSession, f"{self.folder}/_{task}.done")
            except Exception:
                if not retries_left:
                    raise
                logger.exception(
                    "Task %s failed; trying again in %s", task, self.retry_delay
                )
                time.sleep(self.retry_delay.total_seconds())

    def snapshot(self) -> None:
        """Snapshot the input so that all tasks and their retries read the same payments."""
        in_window = self._since(SNAPSHOT_DAYS - 1) & ~self._since(-1)
        publish(self.txns.filter(in_window), self.folder, "snapshot")

    def features(self) -> None:
        """Build the daily revenue series up to the run date."""
        publish(
            build_forecast_features(
                self._read("snapshot"), last_day=lit(self.run_date)
            ),
            self.folder,
            "features",
        )

    def forecast(self) -> None:
        """Retrain and save the ensemble, and forecast the next day."""
        publish_forecast(self._read("features"), f"{self.folder}/forecast")

    def segmentation(self) -> None:
        """Recompute the terminal owners' profiles, clusters and personas."""
        publish_segments(self._read("snapshot"), f"{self.folder}/segmentation")

    def feature_store(self) -> None:
        """Recompute the daily merchant health features."""
        publish(merchant_health(self._read("snapshot")), self.folder, "feature_store")

    def drift(self) -> None:
        """Check the run date for drift against the preceding week."""
        recent_txns = self._read("snapshot").filter(self._since(BASELINE_DAYS))
        publish(
            drift_report(recent_txns, is_current=self._since(0)), self.folder, "drift"
        )

    def _run_from(self, task: str) -> None:
        self.run_task(task)
        if downstream := [
            partial(self._run_from, name)
            for name, depends_on, _ in TASKS
            if depends_on == task
        ]:
            run_concurrently(self.txns.sparkSession, *downstream)

    def _since(self, days_before: int) -> Column:
        return col("transaction_time") >= day_start(
            lit(self.run_date - timedelta(days_before))
        )

    def _is_done(self, task: str) -> bool:
        return exists(self.txns.sparkSession, f"{self.folder}/_{task}.done")

    def _read(self, table: str) -> DataFrame:
        return self.txns.sparkSession.read.parquet(f"{self.folder}/{table}")

    def _account(self, task: str, upstream: str | None, table: str) -> DataFrame:
        return self._read(table).select(
            lit(task).alias("task"),
            lit(upstream).cast("string").alias("depends_on"),
            lit(self.run_date).alias("run_date"),
            count("*").alias("rows_written"),
        )
