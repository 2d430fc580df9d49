"""Command-line interface: ``python -m closepass JOB DATA_DIR [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from typing import get_args

from closepass.jobs import JOBS, JOBS_BY_AREA
from closepass.session import build_session
from closepass.streaming.job import StreamSettings

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

_HELP = {
    "output": "folder for the job's tables; without it they are temporary",
    "topic": "kafka://host:port/name, or a folder that stands in for a topic",
    "store": "namespace.table, or cassandra://host/keyspace.table",
    "batch_size": "most files of a folder, or messages of a Kafka topic, per batch",
    "follow": "keep running until stopped, instead of ending once drained",
    "poll_seconds": "time between batches when following",
    "url": "address of the feed; may hold {feed_id}",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options["job"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closepass").setLevel(logging.INFO)

    result_df = job(
        build_session(f"closepass {job.__name__}"),
        options["data_dir"],
        **_build_kwargs(job, options),
    )
    if options["save"]:
        result_df.write.parquet(options["save"])
    elif options["show"]:
        result_df.show(options["show"], truncate=40)


def build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "closepass", epilog=_format_job_list(), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="see JOB --help"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print (20)"
        )
        for parameter in _iter_job_options(job):
            _add_option(subparser, parameter)
    return parser


def _format_job_list() -> str:
    return "\n\n".join(
        f"{area}:\n"
        + textwrap.indent(
            textwrap.fill(", ".join(job.__name__ for job in jobs), 100), "  "
        )
        for area, jobs in JOBS_BY_AREA.items()
    )


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir")
    ]


def _iter_job_options(job: Callable) -> Iterator[inspect.Parameter]:
    for parameter in _get_cli_parameters(job):
        yield from (
            _get_cli_parameters(StreamSettings)
            if parameter.annotation is StreamSettings
            else [parameter]
        )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = _HELP.get(parameter.name, "")
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.default is parameter.empty:
        parser.add_argument(
            flag, type=_PARSERS.get(arg_type, arg_type), required=True, help=help_text
        )
    else:
        help_text += "" if parameter.default is None else f" ({parameter.default})"
        parser.add_argument(
            flag,
            type=_PARSERS.get(arg_type, arg_type),
            default=parameter.default,
            help=help_text,
        )


def _build_kwargs(function: Callable, options: dict) -> dict:
    return {
        parameter.name: (
            StreamSettings(**_build_kwargs(StreamSettings, options))
            if parameter.annotation is StreamSettings
            else options[parameter.name]
        )
        for parameter in _get_cli_parameters(function)
    }
