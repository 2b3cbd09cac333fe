"""The command line: ``python -m panelrank JOB DATA_DIR [--output-dir DIR] ...``."""

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from panelrank.errors import JobError
from panelrank.jobs import discover_jobs, get_required_arguments
from panelrank.runtime import build_session

log = logging.getLogger("panelrank")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run one of ``jobs``, which defaults to all ranking jobs. Return 1 if its inputs or settings are invalid."""
    options = vars(_build_parser(jobs or discover_jobs()).parse_args(argv))
    name = options.pop("name")
    job = options.pop("job")
    result_dir = options.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except JobError as error:
        log.error("%s failed: %s", name, error)
        return 1
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=False)
    log.info("%s succeeded", name)
    return 0


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each optional job parameter."""
    parser = argparse.ArgumentParser(
        prog="panelrank", description="Rank listed shares by date with Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        for argument in get_required_arguments(job):
            subparser.add_argument(argument)
        subparser.add_argument(
            "--save-result",
            metavar="DIR",
            help="write the rows to this new folder as Parquet",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                flag = f"--{parameter.name.replace('_', '-')}"
                default = parameter.default
                help_text = None if default is None else f"default: {default}"
                required = parameter.name == "output_dir" and getattr(
                    job, "keeps_state", False
                )
                converter = _get_arg_converter(parameter.annotation)
                subparser.add_argument(
                    flag,
                    type=converter,
                    default=default,
                    required=required,
                    help=help_text,
                )
    return parser


def _get_arg_converter(annotation: object) -> Callable[[str], object]:
    arg_type = next(iter(typing.get_args(annotation)), annotation)
    return dt.date.fromisoformat if arg_type is dt.date else arg_type
