"""Command-line interface: one subcommand per job, with options generated from its keyword-only parameters."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from hearthbook.jobs import JOBS
from hearthbook.operators.rules import Rule
from hearthbook.operators.semantic import Filter
from hearthbook.plans.desk import flag_application
from hearthbook.plans.maintenance import compact_store, generate_demo_data
from hearthbook.plans.views import run_statement
from hearthbook.session import build_session
from hearthbook.sources.scratch import temporary_steps

TOOLS = {
    "sql": run_statement,
    "flag_application": flag_application,
    "generate_demo_data": generate_demo_data,
    "compact_store": compact_store,
}
COMMANDS = JOBS | TOOLS


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp or ``now`` into a naive UTC datetime. Input without an offset is treated as UTC."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


def number(text: str) -> Decimal:
    """Parse a number as an exact ``Decimal``."""
    try:
        return Decimal(text)
    except ArithmeticError as error:
        raise ValueError(text) from error


def rules_file(path: str) -> list[Rule]:
    """Load rules from a JSON file containing a list of objects with the fields of ``Rule``."""
    try:
        return [
            Rule(**fields)
            for fields in json.loads(Path(path).read_text(), parse_float=Decimal)
        ]
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def filter_list(text: str) -> list[Filter]:
    """Parse filters from JSON such as ``[["LTV", ">", 80], ["status", "in", ["Pending"]]]``."""
    return [
        Filter(*filter_args) for filter_args in json.loads(text, parse_float=Decimal)
    ]


_OPTION_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Decimal: {"type": number},
    datetime: {"type": utc_time, "metavar": "TIME"},
    timedelta: {"type": minutes, "metavar": "MINUTES"},
    Sequence[str]: {"nargs": "*"},
    tuple[str, ...]: {"nargs": "*"},
    Sequence[Rule]: {
        "type": rules_file,
        "metavar": "JSON_FILE",
        "help": "replaces the standing limits",
    },
    Sequence[Filter]: {"type": filter_list, "metavar": "JSON"},
}


def _keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    subparser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add a CLI option for a parameter. A dataclass, such as a stream's schedule, expands to one option per field."""
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(subparser, field.name, field.type, getattr(default, field.name))
    elif annotation in _OPTION_KWARGS_BY_TYPE:
        is_required = default is inspect.Parameter.empty
        base_kwargs = (
            {"required": True}
            if is_required
            else {"default": default, "help": "default: %(default)s"}
        )
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            **base_kwargs | _OPTION_KWARGS_BY_TYPE[annotation],
        )


def _resolve_option_value(options: argparse.Namespace, name: str, default: Any) -> Any:
    if not dataclasses.is_dataclass(default):
        return getattr(options, name, default)
    field_names = [field.name for field in dataclasses.fields(default)]
    return dataclasses.replace(
        default,
        **{
            name: _resolve_option_value(options, name, getattr(default, name))
            for name in field_names
        },
    )


def build_parser(
    jobs: Mapping[str, Callable] = COMMANDS, program: str = "hearthbook"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "folder", metavar=list(inspect.signature(job).parameters)[1].upper()
        )
        for parameter in _keyword_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print when not saving",
        )
    return parser


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=120)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = COMMANDS,
    program: str = "hearthbook",
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(jobs, program)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = jobs[options.job]
    job_kwargs = {
        parameter.name: _resolve_option_value(
            options, parameter.name, parameter.default
        )
        for parameter in _keyword_parameters(job)
    }
    try:
        with temporary_steps():
            _output_result(job(build_session(), options.folder, **job_kwargs), options)
    except (AnalysisException, PermissionError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
