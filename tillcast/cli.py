"""Command-line interface: `tillcast JOB --data-dir DIR ...`.

Options are generated from each job's function signature, so the two stay in sync. A dataclass
parameter, such as the model settings, expands to one option per field.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException

from tillcast.errors import TillcastError
from tillcast.jobs import Job, all_jobs
from tillcast.session import session_builder
from tillcast.sources.outputs import Table

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or save its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)

    job, job_name = args.job, args.job.__name__
    spark = session_builder(f"tillcast {job_name}").getOrCreate()
    try:
        result_df = job(
            spark, **{p.name: _value(p, args) for p in _get_job_parameters(job)}
        )
    except (TillcastError, AnalysisException, ValueError) as error:
        logger.error("%s failed: %s", job_name, error)
        return 1
    if args.save_to:
        result_df = Table(spark, args.save_to).replace(result_df)
    if args.show:
        result_df.show(args.show, truncate=40)
    logger.info("%s succeeded", job_name)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Forecast daily store sales."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job_name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name.replace("_", "-"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    default = getattr(parameter.default, field.name)
                    _get_argument_value(subparser, field.name, field.type, default)
            else:
                _get_argument_value(
                    subparser,
                    parameter.name,
                    parameter.annotation,
                    _get_option_default(job, parameter),
                )
        subparser.add_argument(
            "--save-to", help="also store the returned rows as a table here"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _get_option_default(job: Job, parameter: inspect.Parameter) -> Any:
    """Return the option's default, or `Parameter.empty` if it would use a temporary directory."""
    has_model_dir = "model_dir" in inspect.signature(job).parameters
    uses_temp_dir = parameter.name == "output" or (
        parameter.name == "run_log" and not has_model_dir
    )
    return parameter.empty if uses_temp_dir else parameter.default


def _get_argument_value(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    options: dict[str, Any] = {}
    if default is inspect.Parameter.empty:
        options["required"] = True
    elif default is not None:
        options.update(default=default, help=f"default: {default}")

    if typing.get_origin(kind) is Sequence:
        options["nargs"] = "+"
    kind = next(iter(typing.get_args(kind)), kind)
    if kind is bool:
        options["action"] = argparse.BooleanOptionalAction
    else:
        options["type"] = date.fromisoformat if kind is date else kind
    parser.add_argument(f"--{name.replace('_', '-')}", **options)


def _value(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    param_type = parameter.annotation
    if dataclasses.is_dataclass(param_type):
        return param_type(
            **{f.name: getattr(args, f.name) for f in dataclasses.fields(param_type)}
        )
    return getattr(args, parameter.name)
