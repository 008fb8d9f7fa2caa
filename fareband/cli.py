"""Command-line interface: ``fareband <job> --data <tables> --output <directory>``.

A job's keyword-only parameters become its CLI options, and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from fareband.plans import (
    banding,
    cleaning,
    coding,
    csv_exchange,
    deliveries,
    features,
    importance,
    inspection,
    monitoring,
    preparation,
    pricing,
    profiling,
    promotion,
    quality,
    scoring,
    timing,
    training,
    validation,
)
from fareband.session import build_session
from fareband.sources.outputs import OutputDir
from fareband.streaming import models as streamed_models
from fareband.streaming import offers as streamed_offers

DEFAULT_OUTPUT_DIR = "Result"

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    preparation,
    training,
    cleaning,
    csv_exchange,
    profiling,
    quality,
    banding,
    timing,
    coding,
    features,
    inspection,
    validation,
    importance,
    pricing,
    scoring,
    promotion,
    monitoring,
    deliveries,
    streamed_offers,
    streamed_models,
)


def all_jobs() -> dict[str, Job]:
    """Return the jobs registered in each module's ``JOBS``, keyed by name."""
    return {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and preview its result. If the job takes no ``output_dir``, write its result under the job name."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    preview_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fareband").setLevel(logging.INFO)

    spark = build_session(f"fareband {job.__name__}")
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, **options)
    else:
        output_dir = OutputDir(spark, options.pop("output_dir"))
        output_dir.write(job.__name__, job(spark, **options))
        result_df = output_dir.read(job.__name__)
    if preview_rows:
        result_df.show(preview_rows)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fareband", description="Run one of the jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    needs_data = parameters["data_dir"].default is inspect.Parameter.empty
    parser.add_argument(
        "--data", dest="data_dir", required=needs_data, help="where the input is"
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        default=DEFAULT_OUTPUT_DIR,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="rows of the result to print",
    )
    for parameter in parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
            continue
        parser.add_argument(
            flag,
            default=parameter.default,
            type=parameter.annotation if parameter.annotation in (int, float) else str,
            choices=(
                get_args(parameter.annotation)
                if get_origin(parameter.annotation) is Literal
                else None
            ),
            help="default: %(default)s",
        )
