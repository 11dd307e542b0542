"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, is_dataclass, replace
from typing import Any

from tallywatch.catalog import Job, get_all_jobs
from tallywatch.schemas import INPUT_SCHEMAS
from tallywatch.session import job_session
from tallywatch.sources.inputs import get_input_path
from tallywatch.sources.tables import write_table


class SettingError(ValueError):
    """Raised when a job setting is unknown or has an invalid value."""


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    tables: Iterable[str] = INPUT_SCHEMAS,
) -> None:
    """Run the CLI with `argv`, falling back to the process arguments.

    `jobs` defaults to the job catalog and `tables` to the bank input tables.
    """
    jobs = jobs or get_all_jobs()
    parser = _build_parser(list(jobs))
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job_fn in jobs.items():
            print(f"{name:32}{inspect.getdoc(job_fn).splitlines()[0]}")
    elif options.command == "describe":
        print(describe(jobs[options.job]))
    else:
        try:
            settings = parse_job_settings(jobs[options.job], dict(options.set))
        except SettingError as error:
            parser.error(str(error))
        _run_job(jobs[options.job], options, settings, tables)


def describe(job_fn: Job) -> str:
    """Return a job's docstring, followed by its settings and their defaults."""
    settings = [
        f"  {name}={_format_value(value)}"
        for name, value in _flatten_settings(_get_default_settings(job_fn))
    ]
    heading = ["", "Settings:"] if settings else []
    return "\n".join([inspect.getdoc(job_fn), *heading, *settings])


def parse_job_settings(job_fn: Job, overrides: Mapping[str, str]) -> dict[str, Any]:
    """Build a job's keyword arguments from overrides such as `rules.low_balance_limit` = "500"."""
    settings = _get_default_settings(job_fn)
    defaults = dict(_flatten_settings(settings))
    for path, text in overrides.items():
        if path not in defaults:
            choices = ", ".join(defaults) or "none"
            raise SettingError(
                f"{job_fn.__name__} has no setting {path}; it has: {choices}"
            )
        try:
            value = _parse_value(text, defaults[path])
        except (TypeError, ValueError) as error:
            raise SettingError(f"{path} cannot be {text}: {error}") from error
        name, *subpath = path.split(".")
        settings[name] = _replace_nested_value(settings[name], subpath, value)
    return settings


def _run_job(
    job_fn: Job,
    options: argparse.Namespace,
    settings: dict[str, Any],
    tables: Iterable[str],
) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallywatch").setLevel(logging.INFO)
    inputs = {
        name: get_input_path(options.inputs, name) for name in tables if options.inputs
    }
    inputs |= dict(options.table)
    with job_session(f"tallywatch {options.job}", options.log_level) as spark:
        if "output_dir" in inspect.signature(job_fn).parameters:
            result = job_fn(spark, inputs, options.output, **settings)
        else:
            result = job_fn(spark, inputs, **settings)
            if options.output:
                result = write_table(result, options.output, options.job)
        if options.show or not options.output:
            result.show(options.show or 20)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallywatch", description="Bank transaction monitoring."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does, and its settings"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=job_names, metavar="JOB")

    assignment_kwargs = {"action": "append", "default": [], "type": _assignment}
    run_parser.add_argument(
        "--inputs", metavar="FOLDER", help="holds each table as <name>.parquet"
    )
    run_parser.add_argument(
        "--table", metavar="NAME=PATH", help="where one table lies", **assignment_kwargs
    )
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="without it, nothing is kept"
    )
    run_parser.add_argument(
        "--set",
        metavar="SETTING=VALUE",
        help="text as it is, else JSON",
        **assignment_kwargs,
    )
    run_parser.add_argument(
        "--show", metavar="ROWS", type=int, help="print the result's first rows"
    )
    run_parser.add_argument("--log-level", default="WARN", help="of Spark's own log")
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _get_default_settings(job_fn: Job) -> dict[str, Any]:
    return dict(job_fn.__kwdefaults__ or {})


def _flatten_settings(
    settings: Mapping[str, Any], prefix: str = ""
) -> Iterator[tuple[str, Any]]:
    for name, value in settings.items():
        if is_dataclass(value):
            yield from _flatten_settings(vars(value), f"{prefix}{name}.")
        else:
            yield f"{prefix}{name}", value


def _format_value(value: Any) -> str:
    return value if isinstance(value, str) else json.dumps(value, default=asdict)


def _parse_value(text: str, default: Any) -> Any:
    """Parse `text` to match the default's type. For a None default, try JSON, then plain text."""
    if isinstance(default, str):
        return text
    if default is None:
        with suppress(json.JSONDecodeError):
            return json.loads(text)
        return text
    value = json.loads(text)
    for value_type in (bool, int | float, list | tuple, dict):
        if isinstance(value, value_type) != isinstance(default, value_type):
            raise TypeError(f"it should look like {_format_value(default)}")
    if not isinstance(default, tuple):
        return value
    return tuple(
        type(default[0])(**item) if is_dataclass(default[0]) else item for item in value
    )


def _replace_nested_value(setting: Any, path: Sequence[str], value: Any) -> Any:
    if not path:
        return value
    name, *subpath = path
    return replace(
        setting, **{name: _replace_nested_value(getattr(setting, name), subpath, value)}
    )
