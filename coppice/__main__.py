"""Run a job from the command line: ``python -m coppice JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from coppice.jobs import (
    baselines,
    classes,
    features,
    loading,
    metrics,
    models,
    sampling,
    splits,
    streams,
    training,
)
from coppice.session import build_session
from coppice.sources.folders import publish_table

JOB_MODULES = (
    loading,
    features,
    sampling,
    classes,
    splits,
    training,
    baselines,
    models,
    metrics,
    streams,
)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that require only a session and a data folder, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and all(option.default is not option.empty for option in _get_job_options(job))
    }


def build_parser(
    modules: Sequence[ModuleType], program: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each optional job parameter."""
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--save",
            help="publish the result in this folder instead of showing its first rows",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        for option in _get_job_options(job):
            arg_type = str if option.default is None else type(option.default)
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag, type=arg_type, default=option.default, help="default: %(default)s"
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = "coppice",
) -> None:
    """Parse the command-line arguments and run the selected job from ``modules``."""
    args = build_parser(modules, program).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("coppice").setLevel(logging.INFO)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result_df = args.job(build_session(args.master), args.data, **options)
    if args.save:
        publish_table(result_df, args.save)
    else:
        result_df.show(truncate=40)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


if __name__ == "__main__":
    main()
