"""Command-line interface: ``python -m civicmill <job> --data <folder> --output <folder> [options]``.

A job's keyword parameters become CLI options. Settings dataclasses are flattened into one option per field.
"""

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
import types
import typing
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from civicmill.catalog import all_jobs
from civicmill.session import create_session
from civicmill.sources.sinks import sink_table
from civicmill.sources.tables import TABLES

_NON_OPTION_PARAMETERS = ("spark", "data", "output_dir")


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("civicmill").setLevel(logging.INFO)
    spark = create_session(f"civicmill {args.job}")
    try:
        result_df = run_job(spark, args)
        if args.show:
            result_df.show(args.show, truncate=40)
    except (ValueError, ImportError, OSError, AnalysisException) as exc:
        raise SystemExit(
            f"civicmill {args.job}: error: {str(exc).splitlines()[0]}"
        ) from exc
    finally:
        spark.stop()


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
    tables: Collection[str] = TABLES.keys(),
    description: str = "Reports and corpora from public-policy records.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job (default: all catalog jobs), using ``tables`` as the inputs."""
    parser = argparse.ArgumentParser(prog="civicmill", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (jobs or all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(function=job, tables=tables)
        subparser.add_argument(
            "--data", metavar="FOLDER", help="the folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--table",
            metavar="NAME=LOCATION",
            action="append",
            default=[],
            type=lambda text: _parse_table_location(text, tables),
            help="another location for one table, or a folder of raw files",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            required=True,
            help="the folder to write under",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=10,
            help="rows of the result to print",
        )
        for option, annotation, default in _get_job_options(job):
            _add_option(subparser, option, annotation, default)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and write its result to ``<output>/results/<job>``."""
    job, arg_values = args.function, vars(args)
    data = {name: f"{args.data}/{name}.parquet" for name in args.tables if args.data}
    data.update(args.table)
    option_values = {
        name: (
            dict(arg_values[name])
            if typing.get_origin(annotation) is Mapping
            else arg_values[name]
        )
        for name, annotation, _ in _get_job_options(job)
    }
    kwargs = {}
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "output_dir":
            kwargs[name] = args.output
        elif dataclasses.is_dataclass(parameter.default):
            fields = dataclasses.fields(parameter.default)
            kwargs[name] = dataclasses.replace(
                parameter.default,
                **{field.name: option_values[field.name] for field in fields},
            )
        else:
            kwargs[name] = option_values[name]
    return sink_table(job(spark, data, **kwargs), f"{args.output}/results/{args.job}")


def _get_job_options(job: Callable) -> list[tuple[str, object, object]]:
    options = []
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            fields = dataclasses.fields(parameter.default)
            options += [
                (field.name, field.type, getattr(parameter.default, field.name))
                for field in fields
            ]
        elif name not in _NON_OPTION_PARAMETERS:
            options.append((name, parameter.annotation, parameter.default))
    return options


def _add_option(
    subparser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif origin is Sequence:
        kwargs = {"nargs": "+", "type": _get_value_parser(type_args[0])}
    elif origin is Mapping:
        kwargs = {
            "nargs": "+",
            "type": _get_value_parser(tuple[type_args], "="),
            "metavar": "NAME=VALUE",
        }
    else:
        kwargs = {"type": _get_value_parser(annotation)}
    subparser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=f"default: {_format_value(default)}",
        **kwargs,
    )


def _get_value_parser(
    annotation: object, separator: str = ".."
) -> Callable[[str], object]:
    """Return a parser for one option value. Dates are yyyy-mm-dd, None is 'none' and pairs are 'first..second'."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)

    def parse_optional(text: str) -> object:
        return None if text in ("", "none") else _get_value_parser(type_args[0])(text)

    def parse_pair(text: str) -> tuple:
        return tuple(
            _get_value_parser(item_type)(value)
            for item_type, value in zip(
                type_args, text.rsplit(separator, 1), strict=True
            )
        )

    if origin is types.UnionType:
        return parse_optional
    if origin is tuple:
        return parse_pair
    return dt.date.fromisoformat if annotation is dt.date else annotation


def _format_value(value: object, separator: str = " ") -> str:
    """Format a value in command-line syntax."""
    if isinstance(value, Mapping):
        return " ".join(f"{name}={item}" for name, item in value.items())
    if isinstance(value, tuple):
        return separator.join(_format_value(item, "..") for item in value)
    return "none" if value is None else repr(value) if " " in str(value) else str(value)


def _parse_table_location(text: str, tables: Collection[str]) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in tables or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with one of {', '.join(tables)}"
        )
    return name, location
