"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fieldlens.errors import FieldlensError
from fieldlens.jobs import JOBS
from fieldlens.operators.semantic import Request
from fieldlens.plans.synthetic.demo import write_demo_sources
from fieldlens.session import build_session
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import scratch_scope

# argparse settings by type annotation. Parameters of other types require the Python API.
OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDThh:mm"},
    "Sequence[str]": {"type": str, "nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Mapping[str, float]": {"type": json.loads, "metavar": "JSON"},
    "Request": {"type": Request.from_json, "metavar": "JSON"},
}


def show_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Preview a stored table by its qualified name, such as ``app.briefs``."""
    return Lake(spark, output_dir)[table].read()


def compact_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Compact a stored table into fewer files and list its superseded directories."""
    lake_table = Lake(spark, output_dir)[table]
    lake_table.compact()
    return spark.createDataFrame(
        zip(lake_table.superseded()), "superseded_folder string"
    )


TOOLS = (write_demo_sources, show_table, compact_table)
COMMANDS = JOBS | {tool.__name__: tool for tool in TOOLS}


def build_parser(offered: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser, using each command's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="fieldlens", description="Run a Fieldlens job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, function in offered.items():
        doc = inspect.getdoc(function).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_arguments(subparser, function)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="new Parquet folder for the result"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] = COMMANDS
) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser(offered).parse_args(argv))
    command, n_rows, save_path = (
        args.pop(name) for name in ("command", "show", "save")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fieldlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            result_df = offered[command](spark, **args)
            if save_path:
                result_df.write.parquet(save_path)
                result_df = spark.read.parquet(save_path)
            result_df.show(n_rows, truncate=100)
    except (FieldlensError, AnalysisException, ValueError) as error:
        print(f"fieldlens {command}: {error}", file=sys.stderr)
        return 1
    return 0


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        option_kwargs = OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"))
        if option_kwargs is None:
            continue
        required = parameter.default is parameter.empty
        hint = (
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        )
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option,
            required=required,
            default=argparse.SUPPRESS,
            help=hint,
            **option_kwargs,
        )
