"""Feature store with daily merchant health for training and the latest feature values for serving."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, when, xxhash64

from paylens.files import reserve_table_path
from paylens.functions.payments import payment_day
from paylens.functions.times import day_start
from paylens.operators.feature_views import VIEWS, FeatureView, merchant_health
from paylens.session import SHUFFLE_PARTITIONS
from paylens.sources.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from paylens.sources.storage import VersionedTable, read_table, replace_partitions

_ONLINE_SCHEMA = build_schema(
    view_name=TEXT,
    entity=TEXT,
    event_timestamp=TIME,
    total_amount_due=DOUBLE,
    txn_count=LONG,
    dispute_rate=DOUBLE,
    is_bespoke_rate=DOUBLE,
    derived_velocity_60s=DOUBLE,
    received_at=TIME,
    id=LONG,
    shard=TEXT,
)


@dataclass(frozen=True)
class FeatureStore:
    """Offline and online tables in ``folder``. ``shards`` is the online partition count per view; keep it fixed."""

    spark: SparkSession
    folder: str
    shards: int = 4

    def write_merchant_days(
        self, txns: DataFrame, days: Sequence[date] = ()
    ) -> DataFrame:
        """Write merchant health for all days, or overwrite only ``days``, and return the full stored table."""
        path = reserve_table_path(self.spark, self.folder, "merchant_daily_stats")
        if days:
            # Add a timestamp range for predicate pushdown; the filter on the list of days is not pushed down.
            time_range = [
                day_start(lit(day))
                for day in (min(days), max(days) + timedelta(days=1))
            ]
            txns = txns.filter(
                col("transaction_time").between(*time_range)
                & payment_day().isin(list(days))
            )
        stats = merchant_health(txns)
        replace_partitions(stats, path, ["ds"])
        return read_table(self.spark, path, stats.schema)

    def materialize(
        self, txns: DataFrame, start: date | None = None, end: date | None = None
    ) -> None:
        """Upsert both views from ``start`` (inclusive) to ``end`` (exclusive), reading only the required data.

        Appends new rows without rewriting existing files. Call :meth:`compact` periodically.
        """
        if end:
            txns = txns.filter(col("transaction_time") < day_start(lit(end)))
        self.push(
            {view: view.compute_since(txns, start) for view in VIEWS}, rewrite=False
        )

    def push(
        self, features_by_view: dict[FeatureView, DataFrame], rewrite: bool = True
    ) -> None:
        """Upsert feature rows by view and entity. An older row never replaces a newer one.

        Ties on ``event_timestamp`` are broken by ``received_at``, then ``id``, where present.
        """
        view_dfs = [
            df.withColumnRenamed(view.entity, "entity")
            .withColumn("view_name", lit(view.name))
            .to(_ONLINE_SCHEMA)
            for view, df in features_by_view.items()
        ]
        shard = concat_ws("-", "view_name", pmod(xxhash64("entity"), lit(self.shards)))
        self._online.upsert(
            reduce(DataFrame.unionByName, view_dfs).withColumn("shard", shard), rewrite
        )

    def compact(self) -> None:
        """Rewrite the online table to remove superseded rows."""
        self._online.upsert(self._online.read_files().dropDuplicates(["shard"]))

    def read_online(self, now: Column) -> DataFrame:
        """Return the latest row per view and entity; ``is_live`` indicates whether it is still valid at ``now``."""
        is_live = coalesce(
            *[when(col("view_name") == view.name, view.is_live(now)) for view in VIEWS]
        )
        return self._online.read().drop("shard").withColumn("is_live", is_live)

    @property
    def _online(self) -> VersionedTable:
        keys = ("view_name", "entity")
        version_cols = ("event_timestamp", "received_at", "id")
        shuffle_partitions = SHUFFLE_PARTITIONS.of(self.spark)
        return VersionedTable(
            self.spark,
            f"{self.folder}/online",
            _ONLINE_SCHEMA,
            keys,
            version_cols,
            "shard",
            stripes=shuffle_partitions,
        )
