"""The command line: run one request, a queue of requests or a ready-made job, or set a cancel marker."""

import argparse
import importlib
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from coppice.events.lifecycle import COMPLETED, SCORING, TRAINING
from coppice.plans.execution import run_request
from coppice.plans.queue import execute_queue
from coppice.queries.tables import build_local_service
from coppice.session import build_session


def _run_request_command(spark: SparkSession, args: argparse.Namespace) -> int:
    service = build_local_service(spark, args.data, args.output)
    terminal_event = run_request(
        service, args.op_type, args.op_id, args.file.read_text(encoding="utf-8")
    )
    print(
        json.dumps({"event_type": terminal_event.event_type, **terminal_event.payload})
    )
    return int(terminal_event.event_type != COMPLETED)


def _run_queue_command(spark: SparkSession, args: argparse.Namespace) -> int:
    service = build_local_service(spark, args.data, args.output)
    outcomes = execute_queue(service, spark.read.parquet(args.entries))
    outcomes.groupBy("op_type", "end_type", "error_code").count().show(
        100, truncate=False
    )
    return 0


def _run_cancel_command(spark: SparkSession, args: argparse.Namespace) -> int:
    build_local_service(spark, args.data, args.output).cancel(args.op_type, args.op_id)
    return 0


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> int:
    args.job(spark, args.data).write.parquet(args.output)
    return 0


def _resolve_builtin_job(name: str):
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"coppice.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"coppice.queries has no job {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coppice", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder that holds <table>.parquet for each table",
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        subparser.set_defaults(action=action)
        return subparser

    request_parser = add_command(
        "request", _run_request_command, "run one JSON request and print its ending"
    )
    for run_parser in (
        request_parser,
        add_command("cancel", _run_cancel_command, "set a run's cancel marker"),
    ):
        run_parser.add_argument("op_type", choices=[TRAINING, SCORING])
        run_parser.add_argument("op_id")
    request_parser.add_argument("file", type=Path)
    add_command(
        "queue",
        _run_queue_command,
        "run every request in a Parquet table of queue entries",
    ).add_argument("entries")
    job_parser = add_command(
        "job", _run_job_command, "write the result of a ready-made job as Parquet"
    )
    job_parser.add_argument(
        "job",
        type=_resolve_builtin_job,
        help="<module>.<function>, such as audits.audit_counts",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.action(build_session(), args)


if __name__ == "__main__":
    sys.exit(main())
