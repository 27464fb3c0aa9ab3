"""Acquirer recommendations backed by a persisted routing table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from paylens.errors import NotFittedError
from paylens.files import reserve_table_path, exists
from paylens.operators.routing import (
    DEFAULT_ALPHA,
    ROUTE_KEYS,
    recommend,
    aggregate_route_totals,
    sum_route_totals,
    with_rates,
)
from paylens.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from paylens.sources.storage import VersionedTable, publish

_TABLE_NAME = "routing_table"
_TABLE_SCHEMA = build_schema(
    **dict.fromkeys(ROUTE_KEYS, TEXT),
    total_txns=LONG,
    success_count=LONG,
    msc_count=LONG,
    msc_sum=DOUBLE,
    source=TEXT,
)


@dataclass(frozen=True)
class Router:
    """Payment router that stores its table in ``folder``, with separate partitions for historical and live totals."""

    spark: SparkSession
    folder: str

    def train(self, txns: DataFrame) -> None:
        """Aggregate and write each route's success and cost totals from the payment history."""
        publish(
            aggregate_route_totals(txns), self.folder, _TABLE_NAME, "source=history"
        )

    def update_live(self, route_totals: DataFrame) -> None:
        """Upsert the live feed's running totals. They increase monotonically, so updates are idempotent."""
        reserve_table_path(self.spark, self.folder, _TABLE_NAME)
        self._table.upsert(route_totals.withColumn("source", lit("live")))

    def stats(self) -> DataFrame:
        """Return per-route statistics; ``live_txns`` counts the payments that came from the live feed."""
        if not exists(self.spark, self._table.path):
            raise NotFittedError(f"The router in {self.folder} has not been trained")
        live_txns = F.sum(
            when(col("source") == "live", col("total_txns")).otherwise(0)
        ).alias("live_txns")
        routes = with_rates(
            self._table.read_files()
            .groupBy(*ROUTE_KEYS)
            .agg(*sum_route_totals(), live_txns)
        )
        return routes.select(
            *ROUTE_KEYS,
            "total_txns",
            "live_txns",
            "success_count",
            "success_rate",
            "avg_msc",
        )

    def recommend(self, requests: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
        """Return the best acquirer for each request, based on the stored routing table."""
        return recommend(requests, self.stats(), alpha)

    @property
    def _table(self) -> VersionedTable:
        path = f"{self.folder}/{_TABLE_NAME}"
        return VersionedTable(
            self.spark,
            path,
            _TABLE_SCHEMA,
            (*ROUTE_KEYS, "source"),
            ("total_txns",),
            "source",
        )


def run_routing(txns: DataFrame, requests: DataFrame, output_dir: str) -> DataFrame:
    """Train a router in ``output_dir`` and write its ``recommendations`` there, one per distinct request."""
    router = Router(txns.sparkSession, output_dir)
    router.train(txns)
    return publish(router.recommend(requests.distinct()), output_dir, "recommendations")
