"""CLI with one subcommand per job, plus ``marts`` and ``stream``. Job options are derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from tallybook.channels import CHANNELS, Channel
from tallybook.jobs import JOBS, MART_MAINTENANCE_TASKS, STREAMS
from tallybook.params import FULL_RUN, INTRADAY_RUN, RunParams
from tallybook.plans.marts import Marts
from tallybook.session import build_session
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse
from tallybook.streaming.endpoints import Feed

SHARED_PARAMETERS = ("spark", "source", "run", "warehouse")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallybook").setLevel(logging.INFO)
    options.handle(spark or build_session(options.master), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallybook", description="Sportsbook reporting jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, description: str, reads_inputs: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if reads_inputs:
            subparser.add_argument(
                "--source",
                required=True,
                help="folder of the input tables, or catalog:<database>",
            )
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[8]; leave out under spark-submit",
        )
        return subparser

    for job in JOBS:
        _add_job_options(add_command(job.__name__, inspect.getdoc(job)), job)

    marts_parser = add_command(
        "marts",
        "Audit, profile, maintain or tie out the published marts.",
        reads_inputs=False,
    )
    marts_parser.add_argument("chore", choices=MART_MAINTENANCE_TASKS)
    _add_run_options(marts_parser)
    _add_warehouse_options(marts_parser, required=True)
    marts_parser.set_defaults(handle=_run_chore)

    stream_parser = add_command(
        "stream",
        "Keep a table up to date from the files that arrive in a landing folder.",
    )
    stream_parser.add_argument("table", choices=STREAMS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of Parquet files per table",
    )
    stream_parser.add_argument(
        "--every",
        help="interval such as '1 minute'; without it, handle what has arrived and stop",
    )
    _add_run_options(stream_parser)
    _add_warehouse_options(stream_parser, required=True)
    stream_parser.set_defaults(handle=_run_stream)
    return parser


def _add_warehouse_options(parser: argparse.ArgumentParser, required: bool) -> None:
    help_suffix = "" if required else "; a new trial database by default"
    parser.add_argument(
        "--database",
        required=required,
        help=f"catalog database to write to{help_suffix}",
    )
    parser.add_argument(
        "--location", help="folder of that database, if it has to be created"
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    today = datetime.now(timezone.utc).date()
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="today in UTC by default",
    )
    parser.add_argument("--lookback-days", type=int, default=RunParams.lookback_days)
    parser.add_argument(
        "--run-type",
        default=FULL_RUN,
        help=f"'{FULL_RUN}' (default) or '{INTRADAY_RUN}'",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    if "run" in parameters:
        _add_run_options(parser)
    if "warehouse" in parameters:
        _add_warehouse_options(parser, required=False)
    for name, parameter in parameters.items():
        if name not in SHARED_PARAMETERS:
            default = parameter.default
            is_tuple = isinstance(parameter.default, tuple)
            arg_type = _get_argument_parser(default[0] if is_tuple else default)
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                nargs="+" if is_tuple else None,
                default=default,
            )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    parser.set_defaults(handle=_run_job, job=job)


def _get_argument_parser(sample_value: Any) -> Callable[[str], Any]:
    if isinstance(sample_value, Channel):
        return _channel
    return date.fromisoformat if isinstance(sample_value, date) else type(sample_value)


def _channel(key: str) -> Channel:
    channels_by_key = {channel.key: channel for channel in CHANNELS}
    if key not in channels_by_key:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(channels_by_key)}")
    return channels_by_key[key]


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = inspect.signature(options.job).parameters
    job_kwargs = {
        name: getattr(options, name)
        for name in parameters
        if name not in SHARED_PARAMETERS
    }
    if "run" in parameters:
        job_kwargs["run"] = _build_run_params(options)
    if "warehouse" in parameters and options.database:
        job_kwargs["warehouse"] = Warehouse(spark, options.database, options.location)
    result_df = options.job(spark, options.source, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _run_chore(spark: SparkSession, options: argparse.Namespace) -> None:
    task = MART_MAINTENANCE_TASKS[options.chore]
    report_df = task(
        Marts.open(Warehouse(spark, options.database, options.location)),
        **_get_run_kwargs(task, options),
    )
    report_df.show(report_df.count(), truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    source = Feed(options.landing, Inputs(spark, options.source), options.every)
    target = Warehouse(spark, options.database, options.location).table(options.table)
    start_stream = STREAMS[options.table]
    start_stream(
        source, target, **_get_run_kwargs(start_stream, options)
    ).awaitTermination()


def _get_run_kwargs(
    func: Callable, options: argparse.Namespace
) -> dict[str, RunParams]:
    return (
        {"run": _build_run_params(options)}
        if "run" in inspect.signature(func).parameters
        else {}
    )


def _build_run_params(options: argparse.Namespace) -> RunParams:
    return RunParams(options.run_date, options.lookback_days, run_type=options.run_type)
