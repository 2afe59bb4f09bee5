"""Command-line interface for listing jobs, running a job and managing saved tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import Union, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cohortgauge.catalogue import JOBS, JOBS_BY_SUBJECT, Job, get_job_description
from cohortgauge.functions.categories import Bands
from cohortgauge.session import build_session
from cohortgauge.sources.inputs import Source, get_input_paths
from cohortgauge.sources.schemas import SCHEMAS
from cohortgauge.sources.workspace import Workspace
from cohortgauge.study import (
    CODING_ERAS,
    CodingEra,
    CodingEras,
    DateRange,
    Years,
    YearsByType,
)

# Job options populated from ``--output``: where to write results and where to read saved ones.
_OUTPUT_FOLDER_OPTIONS = ("output", "saved_in")
_TABLE_COMMANDS = ("tables", "restore")

logger = logging.getLogger(__name__)


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` pair."""
    name, value = text.split("=", 1)
    return name, value


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def date_range(text: str) -> DateRange:
    """Parse a date range such as ``2011-01-01..2022-12-31``."""
    start, end = text.split("..")
    return DateRange(date.fromisoformat(start), date.fromisoformat(end))


def year_range(text: str) -> Years:
    """Parse a single year or an inclusive range such as ``2011..2021``."""
    start, _, end = text.partition("..")
    return range(int(start), int(end or start) + 1)


def years_by_type(text: str) -> YearsByType:
    """Parse year ranges by record type, such as ``apc=2011..2021,ae=2011..2019``."""
    return {
        record_type: year_range(years)
        for record_type, years in map(assignment, text.split(","))
    }


def bands(text: str) -> Bands:
    """Parse band lower bounds and labels, such as ``0=child,18=adult``."""
    breaks, labels = zip(*map(assignment, text.split(",")))
    try:
        return Bands(tuple(map(int, breaks)), labels)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def coding_eras(text: str) -> CodingEras:
    """Parse comma-separated coding eras in ``YYYY:TABLE:DIAGNOSIS:STATUS`` format.

    Example: ``2010:hes_{type}_extra:diag_4_01:operstat,2020:{type}_hes_{year}_std:diag:status``
    """
    eras = (era.split(":") for era in text.split(","))
    return [
        CodingEra(int(first_year), ":".join(table_parts), diagnosis, status)
        for first_year, *table_parts, diagnosis, status in eras
    ]


# Maps each job option type to its argparse converter and metavar.
_OPTION_TYPES: dict[object, tuple[Callable[[str], object], str]] = {
    int: (int, "N"),
    float: (float, "NUMBER"),
    str: (str, "TEXT"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (instant, "YYYY-MM-DD[THH:MM]"),
    DateRange: (date_range, "YYYY-MM-DD..YYYY-MM-DD"),
    Years: (year_range, "YYYY..YYYY"),
    Bands: (bands, "BREAK=LABEL,..."),
    CodingEras: (coding_eras, "YYYY:TABLE:DIAGNOSIS:STATUS,..."),
    YearsByType: (years_by_type, "TYPE=YYYY..YYYY,..."),
}
_REPEATABLE_OPTION_KWARGS = {"type": assignment, "action": "append", "default": []}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _unwrap_optional_type(option: inspect.Parameter) -> object:
    """Return an option's type annotation without ``| None``."""
    is_optional = get_origin(option.annotation) in (Union, UnionType)
    return get_args(option.annotation)[0] if is_optional else option.annotation


def _build_session_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--database", help="the database in which tables are registered"
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        help="a Spark setting",
        **_REPEATABLE_OPTION_KWARGS,
    )
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    parser = _build_session_parser()
    parser.add_argument(
        "--input", metavar="FOLDER", help="a folder of NAME.parquet inputs"
    )
    parser.add_argument(
        "--table",
        metavar="NAME=LOCATION",
        help="read one input from a path, a table or a family of tables with {year} in its name",
        **_REPEATABLE_OPTION_KWARGS,
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="where results and state are saved"
    )
    parser.add_argument(
        "--show", metavar="N", type=int, default=20, help="result rows to print"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="cohortgauge", description=__doc__)
    command_names = " | ".join(["list", *_TABLE_COMMANDS, "JOB"])
    subparsers = parser.add_subparsers(
        dest="command", required=True, metavar=command_names
    )
    subparsers.add_parser("list")
    output_parser = _build_session_parser()
    output_parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="an output folder"
    )
    subparsers.add_parser(
        "tables", parents=[output_parser], description="List the saved tables."
    )
    restore_parser = subparsers.add_parser(
        "restore", parents=[output_parser], description="Undo a save."
    )
    restore_parser.add_argument(
        "name", help="the table that is to go back to its earlier version"
    )
    common_parser = _build_common_parser()
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], description=description
        )
        for option in _get_job_options(job):
            if option.name in _OUTPUT_FOLDER_OPTIONS:
                continue
            flag = "--" + option.name.replace("_", "-")
            if option.annotation is bool:
                kwargs = {"action": argparse.BooleanOptionalAction}
            else:
                kwargs = dict(
                    zip(
                        ("type", "metavar"),
                        _OPTION_TYPES[_unwrap_optional_type(option)],
                    )
                )
            job_parser.add_argument(flag, default=option.default, **kwargs)
    return parser


def _print_jobs() -> None:
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(f"{subject}:")
        for name, job in jobs.items():
            print(f"  {name}\n      {get_job_description(job)}")


def _create_spark_session(args: argparse.Namespace) -> SparkSession:
    spark = build_session(dict(args.conf))
    if args.database:
        spark.catalog.setCurrentDatabase(args.database)
    return spark


def _resolve_source(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> Source:
    source = (get_input_paths(args.input) if args.input else {}) | dict(args.table)
    has_custom_eras = vars(args).get("eras", CODING_ERAS) != CODING_ERAS
    if not (source or has_custom_eras) or not source.keys() <= SCHEMAS.keys():
        parser.error(f"give --input, or --table for some of: {', '.join(SCHEMAS)}")
    return source


def _manage_tables(args: argparse.Namespace) -> None:
    workspace = Workspace(_create_spark_session(args), args.output)
    if args.command == "restore":
        workspace.restore_previous(args.name)
    for name, version, n_bytes, can_restore in workspace.saved_tables():
        restore_status = (
            "the one before can be restored" if can_restore else "no other is kept"
        )
        print(f"{name}: version {version}, {n_bytes:,} bytes; {restore_status}")


def _run_job(args: argparse.Namespace, source: Source) -> None:
    spark = _create_spark_session(args)
    job = JOBS[args.command]
    arg_values = vars(args) | dict.fromkeys(_OUTPUT_FOLDER_OPTIONS, args.output)
    options = {option.name: arg_values[option.name] for option in _get_job_options(job)}
    if "output" in options and not args.output:
        logger.warning("without --output, results are saved only to the scratch folder")
    result_df = job(spark, source, **options)
    if args.output and "output" not in options:
        result_df = Workspace(spark, args.output).save_csv(result_df, args.command)
    result_df.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cohortgauge").setLevel(logging.INFO)
    try:
        if args.command in _TABLE_COMMANDS:
            _manage_tables(args)
        else:
            _run_job(args, _resolve_source(parser, args))
    except (ValueError, AnalysisException) as error:
        print(f"error: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0
