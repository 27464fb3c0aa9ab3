"""Tests for the command-line interface."""

import pytest

from paylens.cli import main
from paylens.sources.catalog import input_path
from paylens.sources.schemas import MESSAGES
from tests.builders import at, collect_column, make_df, make_message, payments


def test_job_runs_and_prints_result(spark, awkward_dir, output, capsys):
    main(["drift", "--input", input_path(awkward_dir, "card_txns"), "--output", output])
    assert "terminal_owner" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(spark, output):
    with pytest.raises(SystemExit, match="Cannot load payments from .*nowhere.csv"):
        main(["forecast", "--input", f"{output}/nowhere.csv", "--output", output])


def test_drift_accepts_baseline_and_reports_missing_monitored_column(
    spark, awkward_dir, tmp_path, output
):
    command = [
        "drift",
        "--baseline",
        input_path(awkward_dir, "txn_messages"),
        "--output",
        output,
        "--input",
    ]
    (tmp_path / "full.csv").write_text(
        "department,status,terminal_owner,transaction_amount\na,200.0,b,1\n"
    )
    main([*command, str(tmp_path / "full.csv")])
    assert {
        (row.cur_count, row.ref_count > 1)
        for row in spark.read.json(f"{output}/columns").collect()
    } >= {(1, True)}
    (tmp_path / "short.csv").write_text(
        "department,status,transaction_amount\na,200,1\n"
    )
    with pytest.raises(
        SystemExit, match="short.csv lacks the monitored columns .*terminal_owner"
    ):
        main([*command, str(tmp_path / "short.csv")])


def test_batch_and_streaming_jobs_accept_same_options(spark, tmp_path):
    options = ["--window", "300", "--velocity", "2", "--contamination", "0.5"]
    seconds = range(0, 6_000, 100)
    rows = [
        {"transaction_time": at(second), "transaction_amount": second}
        for second in seconds
    ]
    payments(spark, rows).write.parquet(str(tmp_path / "fraud"))
    make_df(
        spark, [make_message(second, second) for second in seconds], MESSAGES
    ).write.parquet(str(tmp_path / "live"))
    for job, *extra_args in (["fraud"], ["live", "--once"]):
        main(
            [
                job,
                "--input",
                str(tmp_path / job),
                "--output",
                f"{tmp_path}/out-{job}",
                *options,
                *extra_args,
            ]
        )
        reasons = collect_column(
            spark.read.parquet(f"{tmp_path}/out-{job}/scored"),
            "trigger_reason",
            "transaction_time",
        )
        assert reasons[-1].endswith("Velocity Breach (4 txns/300s)")
