"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
import signal
import threading
import tomllib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import fields, replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from furrow.plans.catalog import JOBS, JOB_MODULES
from furrow.session import build_session
from furrow.streaming.job import Settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. `argv` defaults to the process's command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
    elif args.command == "describe":
        _describe_job(args.job)
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("furrow").setLevel(logging.INFO)
        _run_job(args, parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="furrow", description="Jobs over keyed event logs, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe = subparsers.add_parser(
        "describe", help="show what a job does and its parameters"
    )
    describe.add_argument("job", choices=JOBS, metavar="JOB")

    run = subparsers.add_parser(
        "run", help="run a job and show the start of its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--config",
        type=Path,
        help="a TOML file of settings; the options below override it",
    )
    run.add_argument("--data-dir", help="the folder of the input tables")
    run.add_argument(
        "--output-dir",
        help="where outputs and checkpoints go; use the same one to resume",
    )
    run.add_argument(
        "--follow",
        action="store_true",
        default=None,
        help="keep running until SIGINT or SIGTERM",
    )
    run.add_argument(
        "--run-seconds", type=float, help="when following, stop after this long"
    )
    run.add_argument(
        "--trigger-seconds", type=float, help="when following, the time between batches"
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter: text or JSON",
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="also write the whole result to this new Parquet folder",
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    return parser


def _list_jobs() -> None:
    for module in JOB_MODULES:
        print(f"\n{inspect.getdoc(module)}")
        for name in module.__all__:
            print(f"  {name:32}{inspect.getdoc(JOBS[name]).splitlines()[0]}")


def _describe_job(name: str) -> None:
    print(inspect.getdoc(JOBS[name]), end="\n\n")
    for parameter in inspect.signature(JOBS[name]).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            default = (
                "required"
                if parameter.default is parameter.empty
                else f"default {parameter.default!r}"
            )
            print(f"  --set {parameter.name}=...  ({default})")


def _run_job(args: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    job = JOBS[args.job]
    signature = inspect.signature(job)
    config = (
        tomllib.loads(args.config.read_text(encoding="utf-8")) if args.config else {}
    )
    for name in ("data_dir", *(field.name for field in fields(Settings))):
        if getattr(args, name, None) is not None:
            config[name] = getattr(args, name)
    if "data_dir" not in config:
        parser.error(
            "give the input folder as --data-dir or as data_dir in the configuration"
        )
    data_dir = config.pop("data_dir")
    spark_conf = config.pop("spark", {})
    parameters = config.pop("parameters", {}) | dict(
        _parse_parameter(option, signature) for option in args.set
    )

    def show(df: DataFrame) -> None:
        df.show(args.show, truncate=False)

    try:
        settings = replace(Settings(**config), stop=threading.Event())
        if "settings" in signature.parameters:
            parameters["settings"] = settings
        elif settings.follow:
            parser.error(
                f"{args.job} is a report on the stored tables and cannot follow them"
            )
        if "deliver" in signature.parameters:
            parameters["deliver"] = show
        signature.bind(None, data_dir, **parameters)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    spark = build_session(f"furrow {args.job}", spark_conf)
    with _stop_on_signal(settings.stop) if settings.follow else nullcontext():
        result_df = job(spark, data_dir, **parameters)
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    show(result_df)


def _parse_parameter(option: str, signature: inspect.Signature) -> tuple[str, Any]:
    """Parse a `--set NAME=VALUE` option. The value stays a string if the job expects one or it is not valid JSON."""
    name, _, value = option.partition("=")
    if name in signature.parameters and signature.parameters[name].annotation in (
        str,
        str | None,
    ):
        return name, value
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


@contextmanager
def _stop_on_signal(stop: threading.Event) -> Iterator[None]:
    old_handlers = {
        signum: signal.signal(signum, lambda *_: stop.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)
