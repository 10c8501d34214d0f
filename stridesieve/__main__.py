"""Command-line interface: ``python -m stridesieve run|inspect|preview|query``."""

from __future__ import annotations

import argparse
import tomllib
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import SparkSession

from stridesieve.console import show
from stridesieve.plans.curation_job import run_curation
from stridesieve.quality.profiles import summarize_curated, preview_curated, row_count
from stridesieve.queries import get_all_queries
from stridesieve.schemas import CONSENT_COLUMNS, FEEDS
from stridesieve.session import session_builder
from stridesieve.settings import ALIGNMENT_MODES, Settings, parse_job_arguments
from stridesieve.sources.feeds import read_feed
from stridesieve.sources.tables import read_files, store

DEFAULT_SETTINGS_FILE = Path("stridesieve.toml")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "run":
        try:
            args.job = _resolve_job_arguments(args)
        except (OSError, ValueError) as error:
            parser.error(str(error))
    args.action(spark or session_builder().getOrCreate(), args)


def _resolve_job_arguments(args: argparse.Namespace) -> tuple[str, str, Settings]:
    """Load job arguments from the settings file and apply command-line overrides."""
    path = args.settings or DEFAULT_SETTINGS_FILE
    config = tomllib.loads(path.read_text()) if args.settings or path.exists() else {}
    names = ["input_dir", "output_dir", *(field.name for field in fields(Settings))]
    overrides = {name: getattr(args, name, None) for name in names}
    return parse_job_arguments(
        config | {name: v for name, v in overrides.items() if v is not None}
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = run_curation(spark, *args.job, args.run_id)
    show("Validation summary", result.validation_summary)
    show("Headline metrics", result.headline_metrics)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    df = read_files(spark, args.pattern)
    if {"serial_number", "event_ts"} <= set(df.columns):
        show("First rows", preview_curated(df, args.rows), args.rows)
        show("Profile", summarize_curated(df))
    else:
        show("First rows", df, args.rows)
        show("Profile", row_count(df, "row_count"))


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    for feed in FEEDS:
        show(
            f"First rows of {feed.name}",
            read_feed(spark, args.input_dir, feed),
            args.rows,
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df = store(result_df, args.output, mode="errorifexists")
    show(args.name, result_df, args.rows)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stridesieve",
        description="Validate and curate sensor feeds. @FILE reads arguments, one per line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("run", help="curate the JSON Lines feeds of a folder")
    run.set_defaults(action=_run)
    run.add_argument("input_dir", nargs="?")
    run.add_argument("output_dir", nargs="?")
    run.add_argument(
        "--settings", type=Path, help=f"a TOML file like {DEFAULT_SETTINGS_FILE}"
    )
    run.add_argument("--run-id", help="repeat it to resume a run that stopped")
    run.add_argument("--axis-min", type=float, metavar="G")
    run.add_argument("--axis-max", type=float, metavar="G")
    run.add_argument(
        "--duplicate-keys", type=lambda keys: tuple(keys.split(",")), metavar="A,B"
    )
    run.add_argument(
        "--no-consent", dest="enforce_consent", action="store_false", default=None
    )
    run.add_argument("--consent-purpose", choices=list(CONSENT_COLUMNS))
    run.add_argument("--alignment", choices=ALIGNMENT_MODES)
    run.add_argument("--tolerance-seconds", type=int, metavar="N")
    run.add_argument(
        "--device-zone", metavar="ZONE", help="such as +11:00 or Australia/Sydney"
    )

    inspect = commands.add_parser(
        "inspect", help="show and profile any stored Parquet files"
    )
    inspect.set_defaults(action=_inspect)
    inspect.add_argument("pattern")
    inspect.add_argument("--rows", type=int, default=10)

    preview = commands.add_parser(
        "preview", help="show the first rows of each feed as it loads"
    )
    preview.set_defaults(action=_preview)
    preview.add_argument("input_dir")
    preview.add_argument("--rows", type=int, default=3)

    query = commands.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query.set_defaults(action=_query)
    query.add_argument("name", choices=list(get_all_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="a new Parquet folder for the whole result")
    query.add_argument("--rows", type=int, default=20)
    return parser


if __name__ == "__main__":
    main()
