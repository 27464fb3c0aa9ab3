"""Test how appends, overwrites and upserts handle existing data."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paylens.session import checkpoint, scratch_table, temporary_settings
from paylens.sources import storage
from paylens.sources.schemas import FLAG, LONG, TEXT, build_schema
from paylens.sources.storage import (
    VersionedTable,
    append_missing,
    publish,
    publish_json,
)
from tests.builders import collect_column, with_read_counter, make_df


def test_append_ignores_uncommitted_files_from_killed_run(spark, output):
    stale_task_dir = Path(output, "_temporary", "0", "task_202601010000_0001_m_000000")
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"id": [0, 1]}), stale_task_dir / "part-00000-killed.parquet"
    )
    append_missing(spark.range(3), output, ["id"])
    assert collect_column(spark.read.parquet(output), "id") == [0, 1, 2]


@pytest.mark.parametrize("write", [publish, publish_json])
def test_publish_overwrites_own_table_but_not_unrelated_directory(
    spark, tmp_path, write
):
    write(spark.range(3), str(tmp_path), "ours")
    assert collect_column(write(spark.range(1), str(tmp_path), "ours"), "id") == [0]

    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path), "theirs")
    assert (tmp_path / "theirs" / "notes.txt").exists()


@pytest.mark.parametrize(
    "broadcast_bytes, scans", [(-1, 2), (10**7, 5)], ids=["shuffled", "broadcast"]
)
def test_read_with_merges_changes_in_one_shuffle(spark, output, broadcast_bytes, scans):
    schema = build_schema(id=LONG, night=LONG, note=TEXT, is_original=FLAG, shard=LONG)

    def build_df(is_original: bool, *rows: tuple):
        return make_df(
            spark,
            [dict(zip(schema.names, (*row, is_original, 0))) for row in rows],
            schema,
        )

    table = VersionedTable(
        spark, output, schema, ("id",), ("night",), "shard", sticky=("is_original",)
    )
    untouched = [
        (None, None, "no id"),
        (None, None, "no id"),
        (1, None, "twice"),
        (1, None, "twice"),
    ]
    table.create(
        build_df(True, *untouched, (2, None, "old"), (2, None, "old"), (3, 5, "later"))
    )
    inserts = [(None, 2, "new"), (4, 2, "new")]
    changes_df = scratch_table(
        build_df(
            False,
            *inserts,
            *inserts,
            (None, 1, "old"),
            (4, 1, "old"),
            (2, 1, None),
            (3, 4, "early"),
        )
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        merged_df = table.read_with(changes_df)
        unchanged_df = table.read_with(changes_df.limit(0))
        plan = merged_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "Exchange"
            not in unchanged_df._jdf.queryExecution().executedPlan().toString()
        )
        expected_df = build_df(True, *untouched, (2, 1, None), (3, 5, "later")).union(
            build_df(False, *inserts)
        )
        assert sorted(merged_df.collect(), key=str) == sorted(
            expected_df.collect(), key=str
        )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        1,
    )


def test_append_reads_once_and_skips_join_when_any_key_range_is_disjoint(
    spark, output, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    plans = []
    original_append = storage.append

    def append_spy(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_append(df, *args)

    monkeypatch.setattr(storage, "append", append_spy)
    monkeypatch.setattr(
        storage, "checkpoint", lambda df: with_read_counter(checkpoint(df), read_count)
    )
    for origin in ("old", "fraud"):
        append_missing(
            spark.range(3).selectExpr("id", f"'{origin}' AS origin"),
            output,
            ["id", "origin"],
        )
    assert read_count.value == 3 and "Join" not in plans[-1]
    assert spark.read.parquet(output).count() == 6


def test_append_inserts_null_keys_and_skips_all_rows_with_existing_keys(spark, output):
    existing = [(1, "a"), (2, "b")]
    null_keys = [(None, "a"), (1, None)]
    new = [(1, "b"), (1, "b")]
    for batch in (
        [*existing, *null_keys],
        [],
        [*existing, *existing, *null_keys, *new],
        null_keys[:1],
        [*new, *existing],
    ):
        df = make_df(
            spark,
            [{"id": id, "origin": origin} for id, origin in batch],
            "id long, origin string",
        )
        append_missing(df.coalesce(1), output, ["id", "origin"])
    append_missing(df.limit(0), output, ["id", "origin"])
    actual = sorted(map(tuple, spark.read.parquet(output).collect()), key=str)
    assert actual == sorted(
        [*existing, *null_keys, *null_keys, *new, null_keys[0]], key=str
    )
