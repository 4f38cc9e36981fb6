"""CLI with one subcommand per job. Each prints a JSON summary and exits with status 1 on an expected failure."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from funnelcast.cli import batch, streams
from funnelcast.errors import FunnelcastError
from funnelcast.jobs.workspace import Workspace
from funnelcast.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="funnelcast", description="Purchase-conversion analytics on Spark."
    )
    parser.add_argument(
        "--workspace",
        default="workspace",
        help="root of the warehouse, online store and model",
    )
    parser.add_argument(
        "--schema-prefix",
        default="",
        help="put before the catalog schemas raw, staging and marts",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    batch.commands.add_to(subparsers)
    streams.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelcast").setLevel(logging.INFO)
    spark = spark or build_session(f"funnelcast {args.command}")
    try:
        # Commands yield their summary so that it is printed even if a quality gate fails afterwards.
        for summary in args.run(
            Workspace(spark, args.workspace, args.schema_prefix), args
        ):
            print(json.dumps(summary, indent=2, default=str))
    except FunnelcastError as error:
        print(f"funnelcast {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
