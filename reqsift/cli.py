"""Train, apply and evaluate detectors of malicious HTTP requests on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import SparkSession

from reqsift.jobs import table_jobs
from reqsift.modeling.detectors import Detectors
from reqsift.operators.cleaning import deduplicate_traffic
from reqsift.plans.experiments import train_detector
from reqsift.plans.ingestion import CleanRequestStore, ingest_folder
from reqsift.session import build_session, removing_stored_tables
from reqsift.settings import ExperimentSettings, Settings, override
from reqsift.sources.outputs import write_table
from reqsift.streaming.runner import Pace


def _apply_settings_file(settings: Settings, path: Path | None) -> Settings:
    return (
        override(settings, json.loads(path.read_text(encoding="utf-8")))
        if path
        else settings
    )


def _create_spark_session(
    options: argparse.Namespace,
) -> AbstractContextManager[SparkSession]:
    spark = build_session(dict(entry.split("=", 1) for entry in options.conf))
    return removing_stored_tables(spark)


def _train(options: argparse.Namespace) -> None:
    """Train, tune and evaluate a detector on CSV files, then save the model and its reports."""
    settings = _apply_settings_file(ExperimentSettings(), options.settings)
    with _create_spark_session(options) as spark:
        train_detector(spark, options.input, options.output, settings)


def _score(options: argparse.Namespace) -> None:
    """Score a Parquet table of request_id, method, url and content with a saved detector."""
    with _create_spark_session(options) as spark:
        traffic_df = deduplicate_traffic(spark.read.parquet(options.input))
        scores_df = Detectors.load(spark, options.model).score(
            traffic_df, ["request_id"]
        )
        write_table(scores_df, f"{options.output}/scores")


def _ingest(options: argparse.Namespace) -> None:
    """Load CSV files into a raw table and report rejected files."""
    with _create_spark_session(options) as spark:
        ingest_folder(spark, options.input, options.output)


def _merge(options: argparse.Namespace) -> None:
    """Merge a Parquet batch of raw requests into the clean table in the output directory."""
    with _create_spark_session(options) as spark:
        CleanRequestStore(spark, options.output).merge_delivery(
            spark.read.parquet(options.input)
        )


def _run_job(options: argparse.Namespace) -> None:
    """Run one job on a directory of tables and write its main result to <output>/result."""
    job = table_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    kwargs = {"output_dir": options.output} if "output_dir" in job_params else {}
    trigger = Pace(options.files_per_batch, options.interval)
    for name, is_set in (("settings", options.settings), ("pace", trigger != Pace())):
        if is_set and name not in job_params:
            raise ValueError(f"{options.job} takes no {name}")
    if "settings" in job_params:
        kwargs["settings"] = _apply_settings_file(
            job_params["settings"].default, options.settings
        )
    if "pace" in job_params:
        kwargs["pace"] = trigger
    with _create_spark_session(options) as spark:
        write_table(job(spark, options.input, **kwargs), f"{options.output}/result")


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in table_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _show_defaults(_: argparse.Namespace) -> None:
    """Print the train command's default settings as a template for a settings file."""
    print(json.dumps(asdict(ExperimentSettings()), indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reqsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    actions = {
        "train": _train,
        "score": _score,
        "ingest": _ingest,
        "merge": _merge,
        "run": _run_job,
        "jobs": _list_jobs,
        "defaults": _show_defaults,
    }
    commands = {}
    for name, action in actions.items():
        commands[name] = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        commands[name].set_defaults(action=action)
    commands["run"].add_argument("job", choices=table_jobs(), metavar="job")
    commands["run"].add_argument(
        "--files-per-batch", type=int, help="streams: size of a batch"
    )
    commands["run"].add_argument(
        "--interval", help="streams: keep running, e.g. '1 minute'"
    )
    commands["score"].add_argument("model", help="the model folder that train wrote")
    for name in ("train", "score", "ingest", "merge", "run"):
        commands[name].add_argument("input", help="the file or folder to read")
        commands[name].add_argument("output", help="the folder to write into")
        commands[name].add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    for name in ("train", "run"):
        commands[name].add_argument(
            "--settings", type=Path, help="JSON file of changed settings"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid settings or input, exit with a message instead of a traceback."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reqsift").setLevel(logging.INFO)
    try:
        options.action(options)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(1, f"reqsift: {exc}\n")
