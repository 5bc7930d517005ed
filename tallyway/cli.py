"""CLI: ``tallyway JOB DATA_DIR`` runs a job, and ``tallyway relay MODE`` runs one side of the relay."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyway.plans import (
    baselines,
    catalog,
    chat,
    deliveries,
    factors,
    filtering,
    places,
    trips,
)
from tallyway.session import start_session
from tallyway.sources.folder import LAYOUTS, DataFolder
from tallyway.sources.store import Store
from tallyway.sources.topics import KafkaTopic


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        places,
        trips,
        deliveries,
        chat,
        catalog,
        baselines,
        filtering,
        factors,
    )
    for name, job in inspect.getmembers(module, _is_job)
}


def tables(spark: SparkSession, path: str) -> DataFrame:
    """List the tables persisted by a job and their current data directories."""
    store = Store(spark, path)
    folders = [(name, folder) for name in store for folder in store.folders(name)]
    return spark.createDataFrame(folders, "table string, folder string")


def rejected(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """List the rejected lines of a CSV input with their rejection reasons."""
    return DataFolder(spark, data_dir).rejected_lines(table)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyway").setLevel(logging.INFO)
    result = _run(start_session(arguments.master), arguments)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=200)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyway", description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in {
        **JOBS,
        "relay": chat.relay,
        "tables": tables,
        "rejected": rejected,
    }.items():
        doc = inspect.getdoc(job)
        params = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        if "mode" in params:
            subparser.add_argument("mode", type=str.lower, choices=chat.RELAY_MODES)
            subparser.add_argument(
                "--follow", action="store_true", help="keep running until interrupted"
            )
        if "data_dir" in params:
            subparser.add_argument("data_dir", help="the folder of the input tables")
        else:
            subparser.add_argument(
                "path", help="the folder in which a job keeps its tables"
            )
        if "table" in params:
            subparser.add_argument("table", choices=LAYOUTS)
        for param in _get_job_parameters(job):
            _add_option(subparser, param)
        if "out_dir" in params:
            required = params["out_dir"].default is inspect.Parameter.empty
            subparser.add_argument(
                "--out-dir",
                required=required,
                help="where the job keeps its tables and resumes from",
            )
        if "topic" in params:
            subparser.add_argument(
                "--kafka",
                nargs=2,
                metavar=("SERVERS", "TOPIC"),
                help="use Kafka instead of a folder",
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="otherwise, print this many rows",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's keyword-only parameters, or all fields of a config dataclass."""
    params = inspect.signature(job).parameters.values()
    return [
        param
        for param in params
        if param.kind is param.KEYWORD_ONLY or is_dataclass(job)
    ]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = param.annotation
    flag = f"--{param.name.replace('_', '-')}"
    if is_dataclass(param_type):
        for field in _get_job_parameters(param_type):
            _add_option(parser, field)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        type_args = get_args(param_type) or [param_type]
        nargs = {tuple: len(type_args), Sequence: "+"}.get(get_origin(param_type))
        parser.add_argument(
            flag,
            type=type_args[0],
            nargs=nargs,
            default=param.default,
            help="default: %(default)s",
        )


def _build_job_kwargs(job: Callable, arguments: argparse.Namespace) -> dict:
    kwargs = {}
    for param in _get_job_parameters(job):
        param_type = param.annotation
        kwargs[param.name] = (
            param_type(**_build_job_kwargs(param_type, arguments))
            if is_dataclass(param_type)
            else vars(arguments)[param.name]
        )
    return kwargs


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.job == "tables":
        return tables(spark, arguments.path)
    if arguments.job == "rejected":
        return rejected(spark, arguments.data_dir, arguments.table)
    options = {"out_dir": arguments.out_dir} if "out_dir" in arguments else {}
    if getattr(arguments, "kafka", None):
        options["topic"] = KafkaTopic(spark, *arguments.kafka)
    if arguments.job == "relay":
        relay = chat.relay(arguments.mode, spark, arguments.data_dir, **options)
        return (
            relay.follow(_install_stop_handler())
            if arguments.follow
            else relay.catch_up()
        )
    job = JOBS[arguments.job]
    if "stopped" in inspect.signature(job).parameters:
        options["stopped"] = _install_stop_handler()
    return job(
        spark, arguments.data_dir, **options, **_build_job_kwargs(job, arguments)
    )


def _install_stop_handler() -> Callable[[], bool]:
    """Install SIGINT and SIGTERM handlers and return a callable that checks whether either was received.

    This lets a stream shut down gracefully and write its final report.
    """
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event.is_set
