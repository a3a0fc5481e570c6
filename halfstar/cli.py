"""Command-line interface: ``python -m halfstar <job> --data-dir <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import (
    diagnostics,
    features,
    files,
    loading,
    models,
    profiles,
    quality,
    recommendations,
    splitting,
    tuning,
    updates,
    validation,
    views,
)
from halfstar.runtime.session import build_session

TABLE_JOB_MODULES = (
    loading,
    quality,
    features,
    views,
    profiles,
    splitting,
    models,
    tuning,
    validation,
    diagnostics,
    recommendations,
    updates,
)
JOB_MODULES = (files, *TABLE_JOB_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public DataFrame-returning functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Analyse and predict ratings with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(*modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type={"int": int, "float": float}.get(parameter.annotation, str),
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=100, help="rows to show (default: %(default)s)"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    job, output_path, n_rows = (args.pop(name) for name in ("job", "save_to", "show"))
    result = job(spark or build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=False)
