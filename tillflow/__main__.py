"""Command line: `python -m tillflow JOB INPUT_DIR [--output-dir FOLDER] [options]`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from tillflow.jobs import discover_jobs, get_job_options
from tillflow.session import build_session
from tillflow.sources.shop import open_shop

_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    int | None: int,
    float: float,
}

_HELP = {
    "output_dir": "where the job commits its snapshot",
    "inbox": "a folder that log files arrive in; without it, the log in the input is replayed",
    "batches": "how many parts a replayed log is delivered in",
    "close": "the log in the inbox has ended, so its last hour is settled too",
    "clock": "the time that the job takes as now",
}


def _add_job_command(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> None:
    """Register a job as a subcommand, deriving its options from the job's signature."""
    docstring = inspect.getdoc(job)
    command = subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )
    command.set_defaults(job=job)
    command.add_argument(
        "input_dir",
        help="an export of the shop, or the output folder of an earlier job",
    )
    command.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    options = get_job_options(job)
    for option in options:
        required = option.default is option.empty
        help_suffix = (
            "" if required or option.default is None else " (default: %(default)s)"
        )
        command.add_argument(
            f"--{option.name.replace('_', '-')}",
            **(
                {"action": "store_true"}
                if option.annotation is bool
                else {"type": _PARSERS.get(option.annotation, str)}
            ),
            required=required,
            default=None if required else option.default,
            help=_HELP.get(option.name, "") + help_suffix,
        )
    if all(option.name != "output_dir" for option in options):
        command.add_argument(
            "--output-dir",
            dest="result_dir",
            metavar="OUTPUT_DIR",
            help="publish the result here",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Run one of the shop's Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        _add_job_command(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    n_rows = options.pop("show")
    result_dir = options.pop("result_dir", None)

    spark = build_session(f"tillflow {job.__name__}")
    result = job(spark, **options)
    if result_dir:
        result = open_shop(spark, options["input_dir"]).publish(
            result_dir, **{job.__name__: result}
        )[job.__name__]
    result.show(n_rows)


if __name__ == "__main__":
    main()
