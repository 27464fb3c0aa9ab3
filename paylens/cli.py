"""Run a job from the command line: ``python -m paylens JOB --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from paylens.errors import InputError, NotFittedError
from paylens.operators.anomaly import IsolationForest
from paylens.operators.fraud import FraudRules
from paylens.operators.segmentation import summarise_personas
from paylens.plans import forecast, fraud, ingest, insights, routing, segmentation
from paylens.plans.nightly import NightlyRefresh
from paylens.session import build_session
from paylens.sources.insight_log import InsightLog
from paylens.sources.transactions import load_transactions
from paylens.streaming import benchmarks, scoring
from paylens.streaming.feed import drain, read_feed

Options = argparse.Namespace


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Load a folder of CSV dumps into a typed table, with a quarantine."""
    ingested = ingest.ingest_dump_folder(
        spark, options.input, options.output, strict=options.strict
    )
    return ingested.quarantine.groupBy("reject_reason").count()


def _build_fraud_rules(options: Options) -> FraudRules:
    return FraudRules(
        options.velocity, options.deviation, options.percentile, options.window
    )


def _build_isolation_forest(options: Options) -> IsolationForest:
    return replace(
        fraud.FRAUD_FOREST, seed=options.seed, contamination=options.contamination
    )


def _fraud(spark: SparkSession, options: Options) -> DataFrame:
    """Train on the earliest payments, score the rest and raise alerts."""
    settings = {
        "rules": _build_fraud_rules(options),
        "contamination": options.contamination,
        "seed": options.seed,
    }
    return fraud.run_fraud_detection(
        spark, options.input, options.output, limit=options.limit, **settings
    ).alerts


def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Train the anomaly model on all payments, for the live job to load."""
    txns = load_transactions(spark, options.input)
    nodes = fraud.train_fraud_model(
        txns, options.output, _build_isolation_forest(options), options.window
    )
    return nodes.groupBy("train_rows", "threshold").agg(count("*").alias("nodes"))


def _run_streaming_job(
    spark: SparkSession, job: DataStreamWriter, options: Options
) -> None:
    if options.once:
        drain(spark, job)
    else:
        job.start().awaitTermination()


def _live(spark: SparkSession, options: Options) -> None:
    """Score the message files that land in the input folder."""
    model = scoring.rules_only
    if options.model:
        model = scoring.load_saved_model(spark, options.model)
    elif options.history:
        history = fraud.build_daily_fraud_features(
            load_transactions(spark, options.history), options.window
        )
        model = scoring.NightlyModel(
            history, options.output, _build_isolation_forest(options)
        )
    job = scoring.score_feed(
        read_feed(spark, options.input),
        options.output,
        model,
        rules=_build_fraud_rules(options),
    )
    _run_streaming_job(spark, job, options)


def _watch(spark: SparkSession, options: Options) -> None:
    """Alert when a merchant's running daily volume or value passes its benchmark from the history."""
    means = benchmarks.write_benchmarks(
        load_transactions(spark, options.history), options.output
    )
    job = benchmarks.monitor_benchmarks(
        read_feed(spark, options.input), means, options.output, limit=options.deviation
    )
    _run_streaming_job(spark, job, options)


def _forecast(spark: SparkSession, options: Options) -> DataFrame:
    """Forecast tomorrow's revenue."""
    outlook = forecast.run_revenue_forecast(
        spark, options.input, options.output, options.backtest
    )
    if options.backtest:
        spark.read.json(f"{options.output}/backtest").show()
    return outlook.select("narrative")


def _segment(spark: SparkSession, options: Options) -> DataFrame:
    """Cluster the terminal owners and name their personas."""
    return summarise_personas(
        segmentation.run_segmentation(
            spark, options.input, options.output, options.limit
        )
    )


def _route(spark: SparkSession, options: Options) -> DataFrame:
    """Learn the routing table and answer a Parquet table of requests."""
    requests = spark.read.parquet(options.requests)
    return routing.run_routing(
        load_transactions(spark, options.input), requests, options.output
    )


def _insights(spark: SparkSession, options: Options) -> DataFrame:
    """Publish churn, geography, peak times, revenue per user and settlement as JSON."""
    txns = load_transactions(spark, options.input)
    log = InsightLog(spark, f"{options.output}/insight_log")
    figures = insights.publish_insights(
        txns, options.output, log, run_id=int(f"{options.date:%Y%m%d}")
    )
    return figures.filter(col("item") == "all")


def _profile(spark: SparkSession, options: Options) -> DataFrame:
    """Profile missing values, amounts and the top owners."""
    return insights.publish_profile(
        load_transactions(spark, options.input), options.output
    )


def _drift(spark: SparkSession, options: Options) -> DataFrame:
    """Compare the payments with a baseline, or their later half with the earlier half."""
    if options.baseline:
        return insights.run_drift_comparison(
            spark, options.baseline, options.input, options.output
        )
    return insights.run_drift_check(spark, options.input, options.output)


def _nightly(spark: SparkSession, options: Options) -> DataFrame:
    """Run or resume the nightly refresh."""
    return NightlyRefresh(
        load_transactions(spark, options.input), options.date, options.output
    ).run()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paylens", description="Card-payment analytics on Spark"
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def job(run, **flags: dict) -> None:
        command = jobs.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.add_argument(
            "--input", required=True, help="file, folder or pattern to read"
        )
        command.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        for name, settings in flags.items():
            command.add_argument(f"--{name}", **settings)
        command.set_defaults(run=run)

    limit = {"type": int, "help": "use only this many of the earliest payments"}
    run_date = {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the run date (default: today)",
    }
    once = {
        "action": "store_true",
        "help": "stop when all files that have arrived are done",
    }

    def setting(default: float, meaning: str) -> dict:
        return {
            "type": type(default),
            "default": default,
            "help": f"{meaning} (default: {default})",
        }

    rules = {
        "velocity": setting(
            FraudRules.velocity,
            "payments on a card prefix within the window that are still fine",
        ),
        "percentile": setting(
            FraudRules.percentile,
            "rank among its merchant's amounts above which a payment is high",
        ),
        "deviation": setting(
            FraudRules.deviation, "swing in volume or value that is still fine"
        ),
    }
    training = {
        "window": setting(
            FraudRules.window_seconds,
            "seconds that velocity looks back, for rule and model",
        ),
        "contamination": setting(
            fraud.FRAUD_FOREST.contamination,
            "share of its training rows that a model flags",
        ),
        "seed": setting(fraud.FRAUD_FOREST.seed, "seed of the model"),
    }
    job(
        _ingest,
        strict={"action": "store_true", "help": "fail on an unreadable event time"},
    )
    job(_fraud, limit=limit, **rules, **training)
    job(_train, **training)
    job(
        _live,
        model={"help": "output folder of the train job"},
        history={
            "help": "else, payments from which to train a model every night; with neither, only the rules apply"
        },
        once=once,
        **rules,
        **training,
    )
    history = {"required": True, "help": "payments from which the benchmarks are built"}
    job(_watch, history=history, deviation=rules["deviation"], once=once)
    job(
        _forecast,
        backtest={
            "action": "store_true",
            "help": "also report the errors on the last day",
        },
    )
    job(_segment, limit=limit)
    job(
        _route,
        requests={
            "required": True,
            "help": "table with issuer_id, scheme and optionally alpha",
        },
    )
    job(_insights, date=run_date)
    job(_profile)
    job(
        _drift,
        baseline={"help": "payments or messages to compare the whole input with"},
    )
    job(_nightly, date=run_date)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the chosen job and print the start of its result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paylens").setLevel(logging.INFO)
    try:
        result = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (InputError, NotFittedError, FileExistsError) as error:
        raise SystemExit(f"paylens: {error}") from error
    if result is not None:
        result.show(25, truncate=False)
