"""Tests for the insight log and published reports."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, format_string

from paylens.plans.insights import (
    import_archives,
    publish_insights,
    publish_profile,
    run_drift_check,
)
from paylens.queries import business, fraud_sql, insights
from paylens.session import BLOCK_ROWS
from paylens.sources.catalog import input_path, read_input, read_payments
from paylens.sources.insight_log import (
    InsightLog,
    build_log_entries,
    read_archive_files,
    build_review_view,
)
from paylens.sources.schemas import INSIGHT_LOG
from tests.builders import collect_column, make_df
from tests.compare import assert_same_rows, run_sql


def make_note_entries(spark, *ids: int):
    df = spark.range(100).filter(col("id").isin(*ids))
    return build_log_entries(
        df, "test", col("id"), "NOTE", format_string('{"title": "%d"}', "id")
    )


def expected_archive_entries(text: str) -> list[dict]:
    try:
        parsed = json.loads(text)
    except ValueError:
        return []
    return (
        parsed
        if isinstance(parsed, list) and all(isinstance(entry, dict) for entry in parsed)
        else []
    )


def test_append_deduplicates_by_source_and_preserves_order_and_existing_files(
    spark, output, tune
):
    tune(BLOCK_ROWS, 1)
    log = InsightLog(spark, output)
    assert build_review_view(log.read()).isEmpty()
    log.append(make_note_entries(spark, 5, 6, 7, 8, 9))
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(output, "type=NOTE").rglob("*.parquet")
    }
    log.append(make_note_entries(spark, 1, 9))
    log.append(make_note_entries(spark, 1))
    assert collect_column(build_review_view(log.read()), "title", "position") == [
        "5",
        "6",
        "7",
        "8",
        "9",
        "1",
    ]
    assert original_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


def test_append_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        InsightLog(spark, str(tmp_path / "file" / "log")).append(
            make_note_entries(spark, 1)
        )


def test_missing_log_returns_empty_result_with_same_schema(spark, data_dir, tmp_path):
    result_df = insights.past_insights(spark, str(tmp_path))
    assert (
        result_df.isEmpty()
        and result_df.dtypes == insights.past_insights(spark, data_dir).dtypes
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_run_appends_fraud_flags_and_churn_alert_to_existing_entries(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    log_df = insights.insight_log_append(spark, input_dir)
    origin = col("origin")
    existing_df = (
        log_df.filter(origin == "old")
        .drop("origin", "trigger_reason")
        .withColumnRenamed("source_id", "entry_id")
    )
    assert_same_rows(existing_df, read_input(spark, input_dir, "insight_log"))
    assert_same_rows(
        log_df.filter(origin == "fraud").select("source_id", "trigger_reason"),
        run_sql(
            f"SELECT id AS source_id, trigger_reason FROM ({fraud_sql.RULE_SCORES}) WHERE is_flagged",
            input_dir,
        ),
    )
    fields = json.loads(log_df.filter(origin == "fraud").first().payload)
    assert {
        "pan",
        "due_date",
        "derived_velocity_60s",
        "risk_score",
        "is_flagged",
    } <= set(fields)
    assert log_df.filter(origin == "churn").select(
        "source_id", "insight_type"
    ).collect() == [(0, "CHURN_ALERT")]
    assert log_df.filter(
        (origin != "old") & (col("logged_at") != insights.DEFAULT_RUN_TIME)
    ).isEmpty()


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_imported_archives_match_reference_json_parser(spark, request, tables):
    def parse_timestamp(text: str | None) -> datetime | None:
        return (
            datetime.fromisoformat(f"{text}Z") if text and text[0].isdigit() else None
        )

    input_dir = request.getfixturevalue(tables)
    expected = {
        (archive.archive_id, position): (
            entry.get("type"),
            parse_timestamp(entry.get("timestamp")),
            entry.get("data"),
        )
        for archive in read_input(spark, input_dir, "insight_archives").collect()
        for position, entry in enumerate(expected_archive_entries(archive.file_text), 1)
    }
    rows = insights.import_insight_archives(spark, input_dir).toArrow().to_pylist()
    assert len(rows) == len(expected)
    for row in rows:
        data = json.loads(row["payload"] or "null")
        assert (row["insight_type"], row["logged_at"], data) == expected[
            row["archive_id"], row["position"]
        ]
        assert (row["transaction_id"], row["title"]) == (
            (data or {}).get("transaction_id"),
            (data or {}).get("title"),
        )


def test_archive_import_and_quarantine_are_idempotent(spark, tmp_path, output):
    archive_dir = tmp_path / "archives"
    log = InsightLog(spark, f"{output}/log")
    archive_dir.mkdir()
    text = json.dumps([{"type": "CHURN_ALERT", "data": {}}] * 2, indent=4)
    (archive_dir / "whole.json").write_text(text)
    # Deliberately truncated to produce malformed JSON.
    (archive_dir / "cut.json").write_text(text[:-1])
    for _ in range(2):
        import_archives(
            read_archive_files(spark, str(archive_dir)), log, f"{output}/quarantine"
        )
    assert log.read().count() == 2
    assert collect_column(
        spark.read.parquet(f"{output}/quarantine"), "file_text", "archive_id"
    ) == [text[:-1]]


def test_archives_with_same_file_name_are_all_imported(spark, tmp_path, output):
    log = InsightLog(spark, f"{output}/log")
    # The last input is synthetic and mimics the parser's end-of-text sentinel.
    for subdir, text in [
        ("a", '[{"type":"A"}]'),
        ("b", '[{"type":"A"}]'),
        ("a", '[{"type":"B"}]'),
        ("b", '[{}],"_end_of_text"] x'),
    ]:
        (tmp_path / subdir).mkdir(exist_ok=True)
        (tmp_path / subdir / "insight_log.json").write_text(text)
        import_archives(
            read_archive_files(spark, str(tmp_path / subdir)),
            log,
            f"{output}/quarantine",
        )
    assert collect_column(log.read(), "insight_type", "insight_type") == ["A", "A", "B"]


def test_review_view_validates_payload_json_and_field_types(spark):
    # The last payload is synthetic and mimics the parser's end-of-text sentinel.
    expected = {
        '{"title":"t","transaction_amount":12.5}': (True, "t", 12.5),
        '{"title":{"a":1},"transaction_amount":"12.5"}': (True, None, None),
        '{"title":"t"},{"_end_of_text":1}] junk': (False, None, None),
    }
    log_df = make_df(
        spark,
        [
            {"entry_id": entry_id, "payload": text}
            for entry_id, text in enumerate(expected)
        ],
        INSIGHT_LOG,
    )
    rows = (
        build_review_view(log_df)
        .select("payload", "payload_ok", "title", "transaction_amount")
        .collect()
    )
    assert {row.payload: tuple(row[1:]) for row in rows} == expected


def test_churn_query_logs_alert(spark, awkward_dir, output, monkeypatch):
    monkeypatch.setattr(business, "scratch_folder", lambda *_: output)
    alert = business.churn_alert(spark, awkward_dir).first().alert
    assert InsightLog(spark, output).read().select(
        "insight_type", "payload"
    ).collect() == [("CHURN_ALERT", alert)]


def test_reports_are_written_to_separate_directories(
    spark, awkward_dir, tmp_path, output
):
    txns = read_payments(spark, awkward_dir)
    log = InsightLog(spark, str(tmp_path / "log"))
    publish_insights(txns, output, log, run_id=1)
    publish_profile(txns, output)
    run_drift_check(spark, input_path(awkward_dir, "card_txns"), output)
    suffix_by_report = {
        path.parent.name: path.suffix for path in Path(output).glob("*/part-*")
    }
    json_reports = [
        "churn",
        "geography",
        "peak_times",
        "arpu",
        "settlement",
        "columns",
        "summary",
    ]
    parquet_reports = ["profile", "amount_histogram", "top_owners"]
    assert suffix_by_report == dict.fromkeys(json_reports, ".json") | dict.fromkeys(
        parquet_reports, ".parquet"
    )
    assert collect_column(log.read(), "insight_type", "entry_id") == ["CHURN_ALERT"]
    assert spark.read.json(f"{output}/summary").first().checked_columns == 4
