"""Command registration and shared CLI options."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from operator import methodcaller
from typing import Any

from funnelcast.errors import InvalidInput
from funnelcast.functions.draws import DEFAULT_SEED
from funnelcast.functions.times import as_utc
from funnelcast.jobs.session_file import SessionRecipe
from funnelcast.jobs.workspace import Workspace
from funnelcast.model.metrics import THRESHOLD
from funnelcast.plans.reconstruction import ABANDON_RATIO
from funnelcast.sources.exports import Exports
from funnelcast.sources.online_store import OnlineStore
from funnelcast.sources.topics import FolderTopic, KafkaTopic, Topic

Summaries = Iterator[dict[str, Any]]
Command = Callable[[Workspace, Namespace], Summaries]


def option(*names: str, **kwargs: Any) -> methodcaller:
    return methodcaller("add_argument", *names, **kwargs)


class CommandRegistry:
    """A decorator that registers commands. A function's name and docstring become the command's name and help text."""

    def __init__(self) -> None:
        self._options: dict[Command, tuple[methodcaller, ...]] = {}

    def __call__(self, *options: methodcaller) -> Callable[[Command], Command]:
        def register(command: Command) -> Command:
            self._options[command] = options
            return command

        return register

    def add_to(self, subparsers: Any) -> None:
        for command, options in self._options.items():
            name = command.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            )
            parser.set_defaults(run=command)
            for add_option in options:
                add_option(parser)


def truthy(text: str) -> bool:
    return text.strip().lower() in ("1", "true", "yes")


def utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


SESSIONS_OPTION = option(
    "--sessions", help="Parquet session file (default: in the workspace)"
)
MODEL_OPTION = option("--model", help="model folder (default: in the workspace)")
STORE_OPTION = option("--store", help="online store folder (default: in the workspace)")
OUTPUT_OPTION = option("--output", required=True, help="where to write the result")
REQUESTS_OPTION = option(
    "--requests", help="Parquet score requests (default: in the workspace)"
)
REQUEST_LOG_OPTION = option("--log", required=True, help="Parquet request log")
REFERENCE_OPTION = option(
    "--reference",
    help="Parquet drift reference (default: that of the workspace's model)",
)
MAX_SESSIONS_OPTION = option(
    "--max-sessions", type=int, help="use only this many of the latest sessions"
)
REBUILD_OPTION = option(
    "--rebuild-sessions",
    action="store_true",
    help="build the session file even if it exists",
)
SCORE_THRESHOLD_OPTION = option(
    "--threshold",
    type=float,
    default=THRESHOLD,
    help="least probability to predict a purchase",
)
SESSION_BUILD_OPTIONS = (
    option("--raw-dir", help="folder of the four CSV exports"),
    option(
        "--export",
        type=assignment,
        action="append",
        metavar="TABLE=FILE",
        help="an export's own file name",
    ),
    option("--seed", type=int, default=DEFAULT_SEED),
    option("--max-orders", type=int, help="use only this many of the latest orders"),
    option(
        "--abandon-ratio",
        type=float,
        default=ABANDON_RATIO,
        help="abandoned sessions per order",
    ),
    option(
        "--strict",
        action="store_true",
        help="fail on a malformed record or a time that cannot be read",
    ),
    option(
        "--single-line",
        action="append",
        metavar="TABLE",
        help="split this export: no value of it spans lines",
    ),
)
TOPIC_OPTIONS = (
    option(
        "--topic",
        help="Kafka topic, or folder of messages (default: a folder in the workspace)",
    ),
    option("--kafka", metavar="SERVERS", help="Kafka bootstrap servers"),
    option(
        "--kafka-option",
        type=assignment,
        action="append",
        metavar="NAME=VALUE",
        help="for the Kafka connector",
    ),
)


def resolve_session_config(
    args: Namespace, *, required: bool = False
) -> SessionRecipe | None:
    if args.raw_dir is None:
        if required:
            raise InvalidInput("--raw-dir is required")
        return None
    exports = Exports(
        args.raw_dir, dict(args.export or ()), tuple(args.single_line or ())
    )
    return SessionRecipe(
        exports, args.seed, args.max_orders, args.abandon_ratio, args.strict
    )


def resolve_topic(
    workspace: Workspace, args: Namespace, files_per_batch: int | None = None
) -> Topic:
    if not args.kafka:
        return FolderTopic(args.topic or workspace.path("topic"), files_per_batch)
    if not args.topic:
        raise InvalidInput("--kafka needs --topic")
    return KafkaTopic(args.kafka, args.topic, dict(args.kafka_option or ()))


def resolve_store(workspace: Workspace, args: Namespace) -> OnlineStore:
    return OnlineStore(workspace.spark, args.store) if args.store else workspace.store
