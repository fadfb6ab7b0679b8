"""Command-line interface. Run `python -m millrace --help` to list the jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import UTC, datetime

from millrace.commands import COMMANDS, Invocation
from millrace.run import Run
from millrace.session import build_session
from millrace.streaming.runner import StreamRunner


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_cli_parameters(command: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(command).parameters
    return [
        parameter
        for name, parameter in parameters.items()
        if name not in ("job", "runner")
    ]


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a command's required parameters as positional arguments and those with defaults as options."""
    parser.set_defaults(command=command)
    for parameter in _get_cli_parameters(command):
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            is_integer = parameter.annotation in (int, int | None)
            parser.add_argument(
                option, default=parameter.default, type=int if is_integer else str
            )

    parser.add_argument(
        "--run-id",
        help="give a failed run's id to finish it without repeating anything",
    )
    parser.add_argument(
        "--clock", type=_instant, help="ISO time to stamp rows with instead of now"
    )
    if runner_param := inspect.signature(command).parameters.get("runner"):
        parser.add_argument(
            "--checkpoint",
            required=runner_param.default is runner_param.empty,
            help="run as a stream over new input only, keeping its progress here",
        )
        parser.add_argument(
            "--interval",
            help="with --checkpoint: keep running, with a batch every e.g. '1 minute'",
        )
        parser.add_argument("--max-files-per-batch", type=int)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Event and file ETL on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_command_arguments(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print any counts it returns as JSON."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        "checkpoint" in args
        and not args.checkpoint
        and (args.interval or args.max_files_per_batch)
    ):
        parser.error("--interval and --max-files-per-batch need --checkpoint")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)

    kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_cli_parameters(args.command)
    }
    if getattr(args, "checkpoint", None):
        kwargs["runner"] = StreamRunner(
            args.checkpoint, args.interval, args.max_files_per_batch, args.clock
        )
    default_run = Run()
    job = Invocation(
        build_session(),
        Run(args.run_id or default_run.id, args.clock or default_run.clock),
    )
    logging.getLogger(__name__).info(
        "Starting %s as run %s", args.command.__name__, job.run.id
    )

    counts = args.command(job, **kwargs)
    if counts is not None:
        print(json.dumps(asdict(counts) if is_dataclass(counts) else counts))
