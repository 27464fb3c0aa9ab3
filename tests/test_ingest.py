"""Tests for file ingestion, idempotent reruns and failure recovery. All malformed input is synthetic."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, array_distinct, col

from paylens.errors import InputError
from paylens.plans import ingest
from paylens.plans.ingest import (
    PaymentHistory,
    ingest_dump_folder,
    ingest_dump_lines,
    ingest_messages,
)
from paylens.queries import ingest_sql
from paylens.session import scratch_table, temporary_settings
from paylens.sources import storage
from paylens.sources.catalog import read_input, read_payments
from paylens.sources.dumps import FULL_LAYOUT, parse_dump_lines
from paylens.sources.messages import parse_messages
from paylens.sources.schemas import (
    DUMP_LINES,
    MESSAGE_PAYLOAD,
    MESSAGES,
    TEXT,
    TRANSACTIONS,
)
from paylens.sources.transactions import (
    CSV_DIALECT,
    NULL_TOKENS,
    conform_to_schema,
    load_transactions,
)
from tests.builders import (
    at,
    collect_column,
    with_read_counter,
    make_dump_line,
    make_df,
)
from tests.compare import assert_same_rows, run_sql

LAYOUT_WITHOUT_DATES = [
    name for name in FULL_LAYOUT if name not in ("settlement_date", "due_date")
]


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_payments_round_trip_through_csv(spark, data_dir, output):
    txns = read_payments(spark, data_dir).replace(list(NULL_TOKENS), None)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    txns.select(*reversed(txns.columns)).write.options(
        **CSV_DIALECT, **whitespace_options, **timestamp_options
    ).csv(output, header=True)
    assert_same_rows(load_transactions(spark, output, "csv"), txns)


def test_loader_adds_missing_columns_and_preserves_extra_columns(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv",
        "note,id,transaction_amount,transaction_time,status",
        "hi,1,oops,,200.0",
    )
    loaded_df = load_transactions(spark, path)
    assert loaded_df.columns == [*TRANSACTIONS.names, "note"]
    non_null_values = {
        name: value
        for name, value in loaded_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {"id": 1, "status": "200", "note": "hi"}


def test_loader_rejects_invalid_event_times_only_in_strict_mode(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", "id,transaction_amount,transaction_time", "1,5,yesterday"
    )
    assert load_transactions(spark, path, strict=False).first().transaction_time is None
    with pytest.raises(SparkRuntimeException, match="yesterday"):
        load_transactions(spark, path).collect()
    with pytest.raises(InputError, match="transaction_time"):
        load_transactions(
            spark, write_lines(tmp_path / "b.csv", "id,transaction_amount", "1,5")
        )


def test_conform_to_schema_normalises_typed_input(spark):
    row = {
        "id": 1,
        "transaction_time": at(5).replace(tzinfo=None),
        "transaction_amount": float("nan"),
        "status": 200.0,
    }
    raw_df = make_df(
        spark,
        [row],
        "id int, transaction_time timestamp_ntz, transaction_amount double, status double",
    )
    conformed_df = conform_to_schema(raw_df).select(
        "id", col("transaction_time") == at(5), "transaction_amount", "status"
    )
    assert conformed_df.first() == (1, True, None, "200")


def test_arbitrary_text_round_trips_through_dump_line_quoting(spark):
    rng = Random(0)
    alphabet = [
        '"',
        ",",
        " ",
        "\\",
        "#",
        "'",
        "\t",
        "\n",
        "\r",
        "\0",
        "\ufeff",
        "\uffff",
        "a",
        "😀",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(3_000)
    ] + ['x"' * 50_000]

    def encode_csv_field(text: str, line_id: int) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",') or line_id % 2
            else text
        )

    lines = [
        {
            "line_id": line_id,
            "line_text": make_dump_line(
                id="1",
                terminal_owner=encode_csv_field(text, line_id),
                is_bespoke="true",
            ),
        }
        for line_id, text in enumerate(texts)
    ]
    parsed_df = parse_dump_lines(make_df(spark, lines, DUMP_LINES)).filter("is_bespoke")
    assert dict(parsed_df.select("line_id", "terminal_owner").collect()) == dict(
        enumerate(texts)
    )


def test_dump_folder_is_ingested_incrementally(spark, tmp_path, output):
    header = ",".join(FULL_LAYOUT)
    dump_dir = tmp_path / "dumps"
    valid_line = make_dump_line(id="1", transaction_time="2026-04-01")
    invalid_line = make_dump_line(id="2", transaction_time="pending")
    write_lines(
        dump_dir / "night_20260402.csv",
        header,
        valid_line,
        valid_line,
        "",
        invalid_line,
        "1,2,3",
    )
    with pytest.raises(InputError, match="line 5 of .*night_20260402.csv"):
        ingest_dump_folder(spark, str(dump_dir), output, strict=True)
    assert not Path(output).exists()

    ingest_dump_folder(spark, str(dump_dir), output)
    write_lines(dump_dir / "night_20260401.csv", header, make_dump_line(id="3"))
    ingested = ingest_dump_folder(spark, str(dump_dir), output)
    assert sorted(
        (row.dump_date.day, row.line_id, row.id) for row in ingested.payments.collect()
    ) == [
        (1, 2, 3),
        (2, 2, 1),
        (2, 3, 1),
    ]
    assert collect_column(ingested.quarantine, "reject_reason", "line_id") == [
        "bad_time",
        "bad_shape",
    ]
    assert Path(output, "payments", "transaction_day=2026-04-01").is_dir()


def test_boundary_timestamps_can_be_stored(spark, output):
    timestamps = ["0001-01-01", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    lines = [
        {"line_id": n, "line_text": make_dump_line(id="1", transaction_time=ts)}
        for n, ts in enumerate(timestamps)
    ]
    stored_df = ingest_dump_lines(make_df(spark, lines, DUMP_LINES), output).payments
    assert collect_column(
        stored_df, col("transaction_day").cast("string"), "line_id"
    ) == [ts[:10] for ts in timestamps]


def test_layout_can_omit_optional_date_columns(spark, output):
    lines_df = make_df(
        spark,
        [{"line_id": 1, "line_text": "7,TX7,2026-04-01,12.5" + "," * 15}],
        DUMP_LINES,
    )
    row = ingest_dump_lines(lines_df, output, LAYOUT_WITHOUT_DATES).payments.first()
    assert (row.id, row.transaction_amount, row.settlement_date, row.due_date) == (
        7,
        12.5,
        None,
        None,
    )


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path, output):
    layouts = [
        FULL_LAYOUT,
        FULL_LAYOUT[::-1],
        LAYOUT_WITHOUT_DATES,
        ["note", *LAYOUT_WITHOUT_DATES],
        FULL_LAYOUT[:7],
        [*FULL_LAYOUT, "msc"],
    ]
    for index, layout in enumerate(layouts):
        values = {
            "id": str(index),
            "transaction_amount": "5000",
            "msc": "25",
            "note": "note",
        }
        write_lines(
            tmp_path / "dumps" / f"{index}.csv",
            ",".join(layout),
            ",".join(values.get(n, "") for n in layout),
        )
    ingested = ingest_dump_folder(spark, str(tmp_path / "dumps"), output)
    loaded_rows = ingested.payments.select("id", "transaction_amount", "msc").collect()
    assert sorted(loaded_rows) == [(index, 5000, 25) for index in range(4)]
    reasons = collect_column(ingested.quarantine, "reject_reason", "dump_file")
    assert (
        reasons == ["bad_header: lacks msc"] * 2 + ["bad_header: repeats a column"] * 2
    )


def test_files_are_deduplicated_by_path_and_content_regardless_of_split_size(
    spark, tmp_path, output
):
    loads = [
        ("n1", range(40), 500),
        ("n2", [40], 10**6),
        ("n1", [41], 10**6),
        ("n1", range(40), 10**6),
    ]
    for subdir, ids, split_bytes in loads:
        write_lines(
            tmp_path / subdir / "dump.csv",
            ",".join(FULL_LAYOUT),
            *(make_dump_line(id=str(n)) for n in ids),
        )
        with temporary_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            stored_df = ingest_dump_folder(
                spark, str(tmp_path / subdir), output
            ).payments
    assert collect_column(stored_df, "line_id") == [*range(2, 42), 2, 2]


def test_parse_messages_normalises_whole_numbers_in_text_fields_and_rejects_forged_sentinel(
    spark,
):
    text_fields = [field.name for field in MESSAGE_PAYLOAD if field.dataType == TEXT]
    prefix = '{"transaction_time":"2026-04-15"'
    payloads = [
        prefix + "".join(f',"{name}":{value}' for name in text_fields) + "}"
        for value in ("1234.0", "2E2", '"2.0"')
    ]
    payloads.append(prefix + '},{"_end_of_text":1}] junk')
    parsed_df = parse_messages(
        make_df(
            spark,
            [{"message_id": n, "payload": text} for n, text in enumerate(payloads)],
            MESSAGES,
        )
    )
    assert collect_column(
        parsed_df, array_distinct(array(*text_fields)), "message_id"
    ) == [["1234"], ["200"], ["2.0"], [None]]
    assert collect_column(parsed_df, "reject_reason", "message_id") == [
        None,
        None,
        None,
        "bad_json",
    ]


def test_messages_are_deduplicated_and_quarantine_preserves_payload(
    spark, awkward_dir, output
):
    messages_df = read_input(spark, awkward_dir, "txn_messages")
    ingest_messages(messages_df.filter(col("message_id") % 2 == 0), output)
    ingested = ingest_messages(messages_df, output)
    assert (
        ingested.payments.count() + ingested.quarantine.count()
        == messages_df.distinct().count()
    )
    assert ingested.quarantine.drop("reject_reason").exceptAll(messages_df).isEmpty()


def test_incremental_merge_after_partial_write_matches_full_merge(
    spark, awkward_dir, output, monkeypatch
):
    history = PaymentHistory(spark, output, ids_per_partition=500)
    history.create(read_payments(spark, awkward_dir))
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(output, "history", "id_range=1").iterdir()
    }
    lines_df = read_input(spark, awkward_dir, "dump_lines")
    nightly_batches = [
        lines_df.filter(col("dump_date") == at(days=day).date()) for day in range(3)
    ]
    replace_partitions = storage.replace_partitions

    def fail_after_partial_write(df, path, partition_by, is_laid_out):
        replace_partitions(df.limit(1), path, partition_by)
        raise OSError("stopped midway")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped midway"):
        patch.setattr(storage, "replace_partitions", fail_after_partial_write)
        history.merge(nightly_batches[1])
        history.compact()
    history.create(read_payments(spark, awkward_dir))
    for day in (2, 0, 2):
        history.merge(nightly_batches[day])

    assert_same_rows(history.read(), run_sql(ingest_sql.MERGED_HISTORY, awkward_dir))
    history.compact()
    assert_same_rows(history.read(), run_sql(ingest_sql.MERGED_HISTORY, awkward_dir))
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert 0 < quarantine_df.count() == quarantine_df.distinct().count()


def test_merging_late_dump_preserves_history_files_and_newer_compacted_records(
    spark, awkward_dir, output
):
    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(output, "history").rglob("*.parquet")
        }

    history = PaymentHistory(spark, output, ids_per_partition=500)
    history.create(read_payments(spark, awkward_dir))
    lines_df = read_input(spark, awkward_dir, "dump_lines")
    history.merge(lines_df.filter(col("dump_date") != at().date()))
    history.compact()
    compacted_mtimes = get_file_mtimes()

    history.compact()
    history.merge(lines_df.filter(col("dump_date") == at().date()))
    assert get_file_mtimes() == compacted_mtimes
    assert_same_rows(history.read(), run_sql(ingest_sql.MERGED_HISTORY, awkward_dir))


def test_history_matches_sql_with_broadcast_joins_disabled(spark, awkward_dir, output):
    history = PaymentHistory(spark, output)
    history.create(read_payments(spark, awkward_dir))
    history.merge(read_input(spark, awkward_dir, "dump_lines"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            history.read(), run_sql(ingest_sql.MERGED_HISTORY, awkward_dir)
        )


def test_new_files_are_appended_without_checkpoint_or_join(
    spark, tmp_path, output, monkeypatch
):
    plans, original_append = [], storage.append

    def append_spy(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_append(df, *args)

    monkeypatch.setattr(storage, "append", append_spy)
    for batch_id in ("1", "2"):
        write_lines(
            tmp_path / batch_id / "dump.csv",
            ",".join(FULL_LAYOUT),
            make_dump_line(id=batch_id),
            make_dump_line(id="x"),
        )
        ingested = ingest_dump_folder(spark, str(tmp_path / batch_id), output)
    assert collect_column(ingested.payments, "id") == [1, 2]
    assert (
        collect_column(ingested.quarantine, "line_text", "dump_file")
        == [make_dump_line(id="x")] * 2
    )
    assert len(plans) == 4 and not any(
        "Join" in plan or "LogicalRDD" in plan for plan in plans
    )


@pytest.mark.parametrize(
    "ids, tables_fed", [(["2", "3"], 1), (["2", "x"], 2), (["id", "id"], 0)]
)
def test_parsed_lines_are_scanned_once_per_table_written(
    spark, output, monkeypatch, ids, tables_fed
):
    def make_lines_df(dump_file: str, ids: list[str]):
        rows = [
            {
                "dump_file": dump_file,
                "line_id": n,
                "line_text": make_dump_line(id=raw_id),
            }
            for n, raw_id in enumerate(ids)
        ]
        return make_df(spark, rows, DUMP_LINES)

    ingest_dump_lines(make_lines_df("a", ["1"]), output)
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        ingest,
        "scratch_table",
        lambda df: with_read_counter(scratch_table(df), rows_read),
    )
    ingested = ingest_dump_lines(make_lines_df("b", ids), output)
    assert rows_read.value == tables_fed * len(ids)
    assert collect_column(ingested.payments, "id") == [
        1,
        *(int(raw_id) for raw_id in ids if raw_id.isdigit()),
    ]
    assert ingested.quarantine.count() == ids.count("x")


def test_key_based_ingest_handles_empty_batches_duplicate_lines_and_null_file_names(
    spark, output
):
    valid_line = {"line_id": 1, "line_text": make_dump_line(id="1")}
    invalid_line = {"line_id": 2, "line_text": None}
    file_rows = [
        {"dump_file": dump_file, **line}
        for dump_file in ("b", "a", "c", "c")
        for line in (valid_line, invalid_line)
    ]
    for rows, expected_count in (
        ([], 0),
        ([], 0),
        (file_rows[:2], 1),
        (file_rows, 4),
        (file_rows, 4),
        ([valid_line, invalid_line], 5),
        ([valid_line, invalid_line], 6),
    ):
        ingested = ingest_dump_lines(
            make_df(spark, rows, DUMP_LINES).coalesce(1), output
        )
        assert (
            ingested.payments.count()
            == spark.read.parquet(f"{output}/quarantine").count()
            == expected_count
        )
