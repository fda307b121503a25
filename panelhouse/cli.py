"""Command-line interface with one subcommand per job and job-specific options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from panelhouse import jobs
from panelhouse.errors import InputError
from panelhouse.session import build_session

logger = logging.getLogger("panelhouse")

_OPTION_READERS = {int: int, float: float, str: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print or write its result. Return exit code 1 if the job raises `InputError`."""
    options = vars(build_parser().parse_args(argv))
    job, master, spark_conf, output_path, n_rows = map(
        options.pop, ("job", "master", "conf", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result_df = job(build_session(master, dict(spark_conf)), **options)
    except InputError as error:
        logger.error("%s", error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelhouse", description="Run a warehouse job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source_dir", help="folder with the landed Parquet tables; never written"
        )
        subparser.add_argument(
            "--warehouse-dir",
            help="folder that the jobs maintain; omit it for a trial run",
        )
        subparser.add_argument(
            "--output", help="store the result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if there is no --output"
        )
        subparser.add_argument(
            "--master", help="Spark master URL, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        _add_job_options(subparser, job)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + parameter.name.replace("_", "-")
        option_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        common_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if option_type is bool:
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif option_type in _OPTION_READERS:
            subparser.add_argument(
                flag, type=_OPTION_READERS[option_type], **common_kwargs
            )
