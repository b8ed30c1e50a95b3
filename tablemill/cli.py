"""Run any job from the command line.

A job is a public function in ``tablemill.plans`` or ``tablemill.streaming`` that takes a session and returns a
DataFrame. Its docstring becomes the help text, required parameters become positional arguments, and optional
parameters become options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tablemill import plans, streaming
from tablemill.session import build_session
from tablemill.sources.tables import save_table


def discover_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``modules``, keyed by name. Defaults to all plan and streaming modules."""
    modules = modules or [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tablemill", description="Run a Spark job and show or save its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablemill").setLevel(logging.INFO)
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    result = job(build_session(), **options)
    if output_path is not None:
        result = save_table(result, output_path, mode="errorifexists")
    result.show(num_rows, truncate=False)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is tuple:
        kwargs = {"nargs": "*", "type": get_args(param_type)[0]}
    else:
        kwargs = {"type": date.fromisoformat if param_type is date else param_type}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )
