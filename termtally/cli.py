"""Command-line interface. Run it with ``python -m termtally <command> ...`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from termtally import commands
from termtally.errors import TermTallyError
from termtally.plans.staged_run import STAGES
from termtally.session import session_builder
from termtally.sources.filesystem import require_no_path_overlap

log = logging.getLogger("termtally")

_NON_PATH_ARGS = ("batch", "name")
_OUTPUT_OPTIONS = ("snapshot", "quarantine", "report")

_OPTIONS = {
    "files_table": {
        "help": "read the folders from this table of (path, content) instead of the file system"
    },
    "strict": {
        "help": "fail on rows or classes that would otherwise be set aside with a warning"
    },
    "sort": {"help": "order the lines of each text output by key"},
    "resume": {"help": "skip the stages that an earlier start has finished"},
    "stop_after": {"help": "end the run after this stage", "choices": list(STAGES)},
    "only": {
        "help": "run just this stage, from the stored output of the others",
        "choices": list(STAGES),
    },
    "quarantine": {
        "help": "the folder for invalid lines; by default a new one under spark.checkpoint.dir"
    },
    "report": {
        "help": "for a table of predictions, also keep the report as a table in this folder"
    },
    "single_file": {"help": "write one file per layout, through a single task"},
    "interval": {
        "help": "keep polling at this interval, such as '1 minute', instead of ending when caught up"
    },
    "snapshot": {
        "help": "once caught up, also write the job's result to this folder as a plain table"
    },
}


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name)
            continue
        action = "store_true" if parameter.default is False else "store"
        kwargs = _OPTIONS.get(name, {"help": "default: %(default)s"})
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            action=action,
            default=parameter.default,
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termtally", description="Naive Bayes text classification on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in vars(commands).items():
        if (
            inspect.isfunction(command)
            and command.__module__ == commands.__name__
            and not name.startswith("_")
        ):
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=command.__doc__,
                description=command.__doc__,
            )
            subparser.set_defaults(command=command)
            _add_arguments(subparser, command)
            if inspect.signature(command).return_annotation is commands.Following:
                _add_arguments(subparser, commands.Following.run)
    return parser


def _check_paths(
    spark: SparkSession,
    command: Callable[..., object],
    arguments: dict[str, str | bool | None],
) -> None:
    """Reject output paths that overlap an input path. With multiple positional paths, the last is the output."""
    positional_names = inspect.getfullargspec(command).args[1:]
    inputs = [
        arguments[name] for name in positional_names if name not in _NON_PATH_ARGS
    ]
    outputs = [inputs.pop()] if len(inputs) > 1 else []
    if files_table := arguments.get("files_table"):
        inputs = [files_table, arguments.get("model")]
    for output in filter(None, [*outputs, *map(arguments.get, _OUTPUT_OPTIONS)]):
        require_no_path_overlap(spark, output, filter(None, inputs))


def _execute(
    command: Callable[..., commands.Following | None], **arguments: str | bool | None
) -> None:
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    _check_paths(spark, command, arguments)
    stream_options = {
        name: arguments.pop(name)
        for name in ("interval", "snapshot")
        if name in arguments
    }
    streaming_job = command(spark, **arguments)
    if streaming_job is not None:
        streaming_job.run(**stream_options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _execute(**arguments)
    except TermTallyError as error:
        log.error("%s", error)
        return 1
    return 0
