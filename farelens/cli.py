"""Command-line interface for generating the market report from CSV files and running jobs on a directory of tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from farelens import plans
from farelens.plans.report import report_from_files
from farelens.session import get_session
from farelens.sources.settings_json import load_settings_document

Job = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("farelens").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"farelens: {error}", file=sys.stderr)
        return 1
    return 0


def jobs() -> dict[str, Job]:
    """Return the public functions in ``farelens.plans`` that take ``spark`` and ``folder``, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "farelens.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelens", description="Airline market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    report_parser = subparsers.add_parser(
        "report", help="write the market report from quarterly CSV files"
    )
    report_parser.add_argument(
        "output",
        help="folder for the report, ending in .csv; an earlier report is replaced",
    )
    report_parser.add_argument(
        "inputs",
        nargs="+",
        help="CSV files of one quarter each, folders of them, or glob patterns",
    )
    report_parser.add_argument(
        "--settings",
        help="settings document; by default ./settings.json, or else a toy example",
    )
    report_parser.add_argument(
        "--loaded",
        help="new folder in which to keep the typed tickets and the bad lines",
    )
    report_parser.set_defaults(command=_report)

    run_parser = subparsers.add_parser(
        "run", help="run a job over a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job", choices=sorted(jobs()), metavar="job", help="a name from 'farelens jobs'"
    )
    run_parser.add_argument(
        "folder",
        help="folder with tickets.parquet and the other tables, or with stored facts",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as output=/data/facts or limits.carrier_floor=2",
    )
    run_parser.add_argument(
        "--output",
        help="new Parquet table for the result; without it, the first rows are shown",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _report(options: argparse.Namespace) -> None:
    _, settings_document = load_settings_document(options.settings)
    report_from_files(
        get_session(), options.output, options.inputs, settings_document, options.loaded
    )


def _run(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    job_kwargs = _parse_job_arguments(job, options.set)
    result = job(get_session(), options.folder, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _parse_job_arguments(job: Job, overrides: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` overrides into job kwargs, casting each to its default's type (``str`` if that is None)."""
    _, _, *optional_params = inspect.signature(job).parameters.values()
    job_kwargs = {parameter.name: parameter.default for parameter in optional_params}
    defaults = {}
    for name, default in job_kwargs.items():
        if is_dataclass(default):
            defaults |= {
                f"{name}.{field.name}": getattr(default, field.name)
                for field in fields(default)
            }
        else:
            defaults[name] = default
    for override in overrides:
        key, separator, raw_value = override.partition("=")
        if not separator or key not in defaults:
            raise ValueError(
                f"Cannot set {override}: {job.__name__} takes {', '.join(defaults) or 'no parameters'}"
            )
        value = raw_value if defaults[key] is None else type(defaults[key])(raw_value)
        name, _, field = key.partition(".")
        job_kwargs[name] = (
            replace(job_kwargs[name], **{field: value}) if field else value
        )
    return job_kwargs


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(jobs().items()):
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
