"""Command-line interface: one subcommand per job, with options generated from the job's signature."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException

from tallyhouse.errors import SettingsError, TallyhouseError
from tallyhouse.operators.retail.settings import NamedConditions, Period
from tallyhouse.plans.catalog import get_all_jobs
from tallyhouse.session import build_session
from tallyhouse.sources.reports import watch_outcome
from tallyhouse.sources.workspace import write_table

log = logging.getLogger(__name__)

OUTPUT_DIR = "output_dir"
MAX_DISPLAY_ROWS = 50

_VALUE_FORMATS_HELP = """\
value formats:
  date      2024-09-01             period    2010-12:2011-11
  pair      0.8:0.95               list      70,364  or  900001:20417,900002:20418
  paths     name=PATH,name=PATH    no value  none
  rules     "name=CONDITION;name=CONDITION"
  --data takes a folder that holds <table>.parquet, or a path for each table
"""


def parse_value(kind: Any, text: str) -> Any:
    """Parse an option string according to the type annotation `kind`."""
    origin = get_origin(kind)
    type_args = get_args(kind)
    if origin is UnionType:
        if NoneType in type_args:
            return None if text.lower() == "none" else parse_value(type_args[0], text)
        is_path_mapping = text.partition("=")[0].isidentifier() and "=" in text
        return parse_value(Mapping[str, str], text) if is_path_mapping else text
    if kind is NamedConditions:
        return tuple(
            dict(rule.split("=", 1) for rule in text.split(";") if rule).items()
        )
    if origin is Mapping:
        return dict(entry.split("=", 1) for entry in text.split(","))
    if origin is tuple and type_args[-1] is ...:
        return tuple(
            parse_value(type_args[0], entry) for entry in text.split(",") if entry
        )
    if origin is tuple:
        return tuple(
            parse_value(*entry)
            for entry in zip(type_args, text.split(":"), strict=True)
        )
    return {date: date.fromisoformat, Period: Period.parse}.get(kind, kind)(text)


def format_value(kind: Any, value: Any) -> str:
    """Format a value in command-line syntax."""
    type_args = get_args(kind)
    if kind is NamedConditions:
        return ";".join(map("=".join, value))
    if get_origin(kind) is not tuple:
        return str(value).encode("unicode_escape").decode()
    if type_args[-1] is ...:
        return ",".join(format_value(type_args[0], entry) for entry in value)
    return ":".join(map(format_value, type_args, value))


def _parse_option_value(kind: Any, text: str) -> Any:
    try:
        return parse_value(kind, text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"cannot read {text!r}: {error}") from error


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _build_job_description(job: Callable) -> str:
    """Concatenate the docstrings of the job and its settings dataclasses."""
    annotations = [parameter.annotation for parameter in _get_job_parameters(job)]
    return "\n\n".join(
        map(inspect.getdoc, [job, *filter(dataclasses.is_dataclass, annotations)])
    )


def _escape_help_text(text: str) -> str:
    """Escape percent signs so that argparse does not treat them as format specifiers."""
    return text.replace("%", "%%")


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=partial(_parse_option_value, kind),
        required=required,
        default=default,
        metavar="VALUE",
        help=(
            "required"
            if required
            else _escape_help_text(f"default: {format_value(kind, default)}")
        ),
    )


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Each settings dataclass field becomes a separate option."""
    parser_kwargs = {
        "epilog": _VALUE_FORMATS_HELP,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    parser = argparse.ArgumentParser(prog="tallyhouse", **parser_kwargs)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        doc = _build_job_description(job)
        command = commands.add_parser(
            name,
            help=_escape_help_text(doc.splitlines()[0]),
            description=doc,
            **parser_kwargs,
        )
        command.set_defaults(function=job)
        command.add_argument(
            "--output-dir",
            help="folder for the result, exports and reports; else they are shown",
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_option(command, field.name, field.type, field.default)
            elif parameter.name != OUTPUT_DIR:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def build_job_kwargs(job: Callable, options: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments from parsed options, reconstructing its settings dataclasses."""
    kwargs = {}
    for parameter in _get_job_parameters(job):
        kind = parameter.annotation
        if dataclasses.is_dataclass(kind):
            field_values = {
                field.name: getattr(options, field.name)
                for field in dataclasses.fields(kind)
            }
            kwargs[parameter.name] = kind(**field_values)
        else:
            kwargs[parameter.name] = getattr(options, parameter.name)
    return kwargs


def _run_job(options: argparse.Namespace) -> None:
    job = options.function
    kwargs = build_job_kwargs(job, options)
    result_df = job(build_session(f"tallyhouse {options.job}"), **kwargs)
    if result_df is None:
        return
    if options.output_dir:
        write_table(result_df, f"{options.output_dir}/{options.job}")
        log.info("result written to %s/%s", options.output_dir, options.job)
    else:
        result_df.orderBy(result_df.columns).show(MAX_DISPLAY_ROWS, truncate=40)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run one job. The exit code is 1 for missing data or a failed data check, and 2 for invalid options."""
    parser = build_parser(jobs)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        with watch_outcome() as outcome:
            _run_job(options)
    except SettingsError as error:
        parser.error(str(error))
    except (TallyhouseError, AnalysisException) as job_error:
        log.error("%s", job_error)
        return 1
    return outcome.exit_status
