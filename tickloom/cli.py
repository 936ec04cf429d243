"""Command-line interface for running a job by name."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    alerting,
    anomalies,
    audience,
    audits,
    dashboards,
    dispatch,
    feed,
    live,
    metrics,
    models,
    registry,
    storage,
)
from tickloom.session import session_builder
from tickloom.settings import DEFAULTS, Settings, load_settings
from tickloom.streaming.runtime import Pace

_MARKET_JOBS = (
    feed,
    storage,
    metrics,
    dashboards,
    live,
    anomalies,
    alerting,
    audits,
    models,
)
_SUBSCRIBER_JOBS = (registry, audience, dispatch)

# Register every public function defined in these modules as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_MARKET_JOBS, *_SUBSCRIBER_JOBS)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    job = JOBS[args.job]
    available_args = {**vars(args), "settings": _build_settings(args)}
    job_kwargs = {
        name: available_args[name]
        for name in inspect.signature(job).parameters
        if name in available_args
    }
    result_df = job(
        SparkSession.getActiveSession() or session_builder(args.job).getOrCreate(),
        **job_kwargs
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Run one market-data job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        parameters = inspect.signature(job).parameters
        add_argument = subparsers.add_parser(
            name, help=summary, description=summary
        ).add_argument
        add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        add_argument(
            "--result",
            help="new folder for the result as Parquet, instead of printing it",
        )
        add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        if "out_dir" in parameters:
            add_argument(
                "--out",
                dest="out_dir",
                help="folder for the job's tables and saved progress",
            )
        if "settings" in parameters:
            add_argument(
                "--settings", dest="settings_file", help="TOML file of settings"
            )
        if "pace" in parameters:
            add_argument(
                "--pace",
                type=Pace,
                default=Pace.CATCH_UP,
                help="live, catch-up (default) or final",
            )
        if "csv_path" in parameters:
            add_argument(
                "--csv",
                dest="csv_path",
                help="CSV file or folder to import instead of the table of uploads",
            )
        if "metrics_dir" in parameters:
            add_argument(
                "--metrics",
                dest="metrics_dir",
                help="output folder of a metrics service, to read as it stands",
            )
        if "failures_path" in parameters:
            add_argument(
                "--failures",
                dest="failures_path",
                help="Parquet log of alert_name, tick and error_text",
            )
        if "texts" in parameters:
            add_argument(
                "--text",
                dest="texts",
                action="append",
                required=True,
                help="a text to search for",
            )
        if "settings" in parameters and (
            job.__module__ == dashboards.__name__ or "end" in parameters
        ):
            add_argument(
                "--as-of",
                type=_instant,
                help="end of the range, in ISO-8601; UTC without an offset",
            )
    return parser


def _build_settings(args: argparse.Namespace) -> Settings:
    path = getattr(args, "settings_file", None)
    as_of = getattr(args, "as_of", None)
    settings = load_settings(path) if path else DEFAULTS
    return (
        replace(settings, dashboard=replace(settings.dashboard, as_of=as_of))
        if as_of
        else settings
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
