"""Command-line interface that exposes each job in ``shelflink.plans`` as a subcommand, with parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from shelflink import plans
from shelflink.session import session_builder

JobRegistry = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and name[0] != "_"
    }


def discover_jobs() -> JobRegistry:
    """Import all plan modules and return their jobs, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.ispkg:
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif parameter.default is False:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is None:
        parser.add_argument(
            flag, nargs="+" if parameter.annotation == Sequence[str] | None else None
        )
    else:
        parser.add_argument(
            flag,
            type=type(parameter.default),
            default=parameter.default,
            help="default: %(default)s",
        )


def _build_parser(jobs: JobRegistry, summary: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelflink", description=summary)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--report",
            help="write the job's report to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: JobRegistry | None = None,
    description: str = "Clean, link and publish a library catalog.",
) -> None:
    options = vars(
        _build_parser(commands or discover_jobs(), description).parse_args(argv)
    )
    job = options.pop("job")
    report_path = options.pop("report")
    logging.basicConfig()
    logging.getLogger("shelflink").setLevel(logging.INFO)
    report_df = job(
        session_builder(f"shelflink {job.__name__}").getOrCreate(), **options
    )
    if report_path:
        report_df.write.parquet(report_path)
    else:
        report_df.show(truncate=60)
