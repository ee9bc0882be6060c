"""Command-line interface for the load jobs, live tables and named queries.

Each command runs once and prints a JSON summary, so a scheduler can launch it and rely on its exit
code. The master and all other Spark settings come from ``spark-submit``.
"""

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from chartstate.catalog import QUERIES
from chartstate.operators.pages import DEFAULT_REGIONS, PAGE_LIMIT
from chartstate.plans import log_upkeep
from chartstate.plans.ingest import ingest_pages
from chartstate.plans.migration import add_columns
from chartstate.plans.records import load_records, rebuild_state
from chartstate.plans.refresh import refresh_from_log, refresh_range, refresh_strict
from chartstate.plans.workflow import RETRY_DELAY, ingest_and_refresh
from chartstate.reports.reconciliation import table_differences
from chartstate.sources.datasets import RECORD_SCHEMA
from chartstate.sources.files import CommitLog, Location
from chartstate.sources.log import FileLog, open_log
from chartstate.sources.pages import (
    PAGE_FORMATS,
    read_chart_pages,
    save_chart_pages,
    stream_chart_pages,
)
from chartstate.sources.polling import poll_charts
from chartstate.sources.table import Table
from chartstate.sources.upserts import KeyedTable, Target, open_target
from chartstate.spec import VIDEOS
from chartstate.streaming import videos, windows
from chartstate.streaming.ingest import ingest_arriving_pages
from chartstate.streaming.refresh import refresh_incremental

CommandResult = dict[str, Any]


def _parse_timestamp_arg(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_OPTIONS: dict[str, dict[str, Any]] = {
    "--charts": {"help": "CSV file with the header chart_id,region"},
    "--url": {
        "help": "address to poll, which may hold {region}, {limit} and $VARIABLES"
    },
    "--pages": {"help": "folder of saved chart responses"},
    "--format": {
        "choices": PAGE_FORMATS,
        "default": "parquet",
        "help": "format of the pages",
    },
    "--regions": {
        "nargs": "*",
        "default": DEFAULT_REGIONS,
        "help": "regions; name none for all",
    },
    "--limit": {
        "type": int,
        "default": PAGE_LIMIT,
        "help": "items to publish from each page",
    },
    "--log": {"help": "path of a file log, or kafka://host:port/topic"},
    "--table": {
        "help": "path of the video table, postgresql://user@host/db or sqlite:/path"
    },
    "--against": {"help": "a second video table, named like --table"},
    "--quarantine": {"help": "path of the table of refused messages"},
    "--offsets": {"help": "folder of saved log positions to resume from"},
    "--checkpoint": {"help": "folder in which the stream keeps its progress"},
    "--retry-delay": {
        "type": float,
        "default": RETRY_DELAY,
        "help": "seconds before the retry",
    },
    "--name": {"default": "videos", "help": "name of the video table in a database"},
    "--start": {
        "type": _parse_timestamp_arg,
        "help": "ISO 8601 time to replay from; UTC without an offset",
    },
    "--until": {"type": _parse_timestamp_arg, "help": "ISO 8601 time to replay up to"},
    "--records": {"help": "Parquet files of exported records"},
    "--source": {"help": "Parquet files with the video columns and one row per id"},
    "--data": {"help": "dataset folder with the standard inputs"},
    "--output": {"help": "path to write to"},
}

_LIVE_TABLES = {
    "versions": videos.record_versions,
    "sessions": videos.track_sessions,
    "milestones": videos.record_milestones,
    "counts": windows.monitor_feed,
    "gains": windows.rank_view_gains,
}


def _table(spark: SparkSession, path: str) -> Table:
    return Table(Location(spark, path))


def _open_target_table(spark: SparkSession, args: Namespace) -> Target:
    return open_target(spark, args.table, args.name)


def _open_offset_store(spark: SparkSession, args: Namespace) -> CommitLog | None:
    return CommitLog(Location(spark, args.offsets)) if args.offsets else None


def _poll(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fetch one page per chart and append the responses to the saved pages."""
    charts = spark.read.csv(args.charts, "chart_id bigint, region string", header=True)
    observation = Observation()
    success_count = count_if(col("status") < 400).alias("answered")
    pages = poll_charts(charts, os.path.expandvars(args.url), args.limit)
    pages = pages.observe(observation, count("*").alias("polls"), success_count)
    save_chart_pages(pages, Location(spark, args.pages), args.format)
    return observation.get


def _ingest(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish saved pages to the log, incrementally if a checkpoint is given."""
    source = Location(spark, args.pages)
    log = open_log(spark, args.log)
    regions = args.regions or None
    if not args.checkpoint:
        return asdict(
            ingest_pages(
                read_chart_pages(source, args.format), log, regions, args.limit
            )
        )
    pages = stream_chart_pages(source, args.format)
    checkpoint = Location(spark, args.checkpoint)
    return asdict(ingest_arriving_pages(pages, log, checkpoint, regions, args.limit))


def _refresh(spark: SparkSession, args: Namespace) -> CommandResult:
    """Replay the log into the video table, resuming from saved offsets if given."""
    log = open_log(spark, args.log)
    table = _open_target_table(spark, args)
    quarantine = _table(spark, args.quarantine)
    return asdict(
        refresh_from_log(log, table, quarantine, _open_offset_store(spark, args))
    )


def _refresh_range(spark: SparkSession, args: Namespace) -> CommandResult:
    """Refresh the videos that have messages in the given time range."""
    table = _open_target_table(spark, args)
    quarantine = _table(spark, args.quarantine)
    log = open_log(spark, args.log)
    return asdict(refresh_range(log, args.start, args.until, table, quarantine))


def _refresh_strict(spark: SparkSession, args: Namespace) -> CommandResult:
    """Replay the log into the video table, failing if a row to load violates its constraints."""
    return asdict(
        refresh_strict(
            open_log(spark, args.log).read(), _open_target_table(spark, args)
        )
    )


def _refresh_stream(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge new log messages into the video table; late messages never overwrite newer data."""
    messages = open_log(spark, args.log).stream()
    checkpoint = Location(spark, args.checkpoint)
    table = _open_target_table(spark, args)
    quarantine = _table(spark, args.quarantine)
    return {"batches": refresh_incremental(messages, table, quarantine, checkpoint)}


def _widen(spark: SparkSession, args: Namespace) -> CommandResult:
    """Add favourite count, category and tags to a Parquet video table, backfilled from the log."""
    table = KeyedTable(Location(spark, args.table))
    quarantine = _table(spark, args.quarantine)
    return {"added": add_columns(open_log(spark, args.log).read(), table, quarantine)}


def _workflow(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish all pending pages, then replay the log into the video table."""
    report = ingest_and_refresh(
        stream_chart_pages(Location(spark, args.pages), args.format),
        open_log(spark, args.log),
        _open_target_table(spark, args),
        _table(spark, args.quarantine),
        Location(spark, args.checkpoint),
        args.regions or None,
        args.limit,
        args.retry_delay,
        _open_offset_store(spark, args),
    )
    return asdict(report)


def _import_table(spark: SparkSession, args: Namespace) -> CommandResult:
    """Migrate an existing table by upserting plain Parquet files into the video table."""
    source_df = spark.read.schema(VIDEOS.schema).parquet(args.source)
    table = _open_target_table(spark, args)
    table.ensure()
    table.upsert(source_df)
    return {"rows": source_df.count()}


def _load_records(spark: SparkSession, args: Namespace) -> CommandResult:
    """Upsert the latest valid exported record for each video into the video table."""
    records = spark.read.schema(RECORD_SCHEMA).parquet(args.records)
    load_records(records, _open_target_table(spark, args))
    return {"records": records.count()}


def _rebuild(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write a new video table from the exported records and the retained log."""
    records = spark.read.schema(RECORD_SCHEMA).parquet(args.records)
    state_df = rebuild_state(records, open_log(spark, args.log).read())
    return {"rows": _table(spark, args.output).replace(state_df)}


def _reconcile(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compare two video tables and write the mismatched videos to a new Parquet directory."""
    expected_df = open_target(spark, args.against, args.name).read()
    table_differences(
        _open_target_table(spark, args).read(), expected_df
    ).write.parquet(args.output)
    return {"differences": spark.read.parquet(args.output).count()}


def _archive(spark: SparkSession, args: Namespace) -> CommandResult:
    """Append new log messages to a typed archive partitioned by day."""
    archive = log_upkeep.LogArchive(Location(spark, args.output))
    return {
        "added": archive.catch_up(
            open_log(spark, args.log).read(after=archive.positions)
        )
    }


def _compact(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write a compacted log with only the first and last message for each video."""
    target = FileLog(Location(spark, args.output))
    return asdict(log_upkeep.compact_log(open_log(spark, args.log).read(), target))


def _republish(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish every row of the video table to a log."""
    videos_df = _open_target_table(spark, args).read()
    return {"messages": log_upkeep.republish(videos_df, open_log(spark, args.log))}


def _live(spark: SparkSession, args: Namespace) -> CommandResult:
    """Incrementally update a live table from the log."""
    locations = Location(spark, args.output), Location(spark, args.checkpoint)
    return {
        "rows": _LIVE_TABLES[args.kind](
            open_log(spark, args.log).stream(), *locations
        ).count()
    }


def _live_new_videos(spark: SparkSession, args: Namespace) -> CommandResult:
    """Update the live table of videos that are not yet in the video table."""
    messages = open_log(spark, args.log).stream()
    known_videos = _open_target_table(spark, args).read()
    locations = Location(spark, args.output), Location(spark, args.checkpoint)
    return {
        "rows": videos.announce_new_videos(messages, known_videos, *locations).count()
    }


def _live_delivery_lag(spark: SparkSession, args: Namespace) -> CommandResult:
    """Update the live delivery lag table from the pages and the log."""
    pages = stream_chart_pages(Location(spark, args.pages), args.format)
    locations = Location(spark, args.output), Location(spark, args.checkpoint)
    lags = windows.measure_delivery_lag(
        pages, open_log(spark, args.log).stream(), *locations
    )
    return {"rows": lags.count()}


def _query(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a named query on a dataset directory and write the result to a new Parquet directory."""
    QUERIES[args.query](spark, args.data).write.parquet(args.output)
    return {"rows": spark.read.parquet(args.output).count()}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chartstate", description=__doc__)
    parser.add_argument("--web-ui", action="store_true", help="serve Spark's web page")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split() + (["--name"] if "--table" in required else []):
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command("poll", _poll, "--charts --url --pages", "--format --limit")
    add_command(
        "ingest", _ingest, "--pages --log", "--format --regions --limit --checkpoint"
    )
    add_command("refresh", _refresh, "--log --table --quarantine", "--offsets")
    add_command(
        "refresh-range", _refresh_range, "--log --table --quarantine --start --until"
    )
    add_command("refresh-strict", _refresh_strict, "--log --table")
    add_command(
        "refresh-stream", _refresh_stream, "--log --table --quarantine --checkpoint"
    )
    add_command(
        "workflow",
        _workflow,
        "--pages --log --table --quarantine --checkpoint",
        "--format --regions --limit --retry-delay --offsets",
    )
    add_command("widen", _widen, "--log --table --quarantine")
    add_command("import-table", _import_table, "--source --table")
    add_command("load-records", _load_records, "--records --table")
    add_command("rebuild", _rebuild, "--records --log --output")
    add_command("reconcile", _reconcile, "--table --against --output")
    add_command("archive", _archive, "--log --output")
    add_command("compact", _compact, "--log --output")
    add_command("republish", _republish, "--table --log")
    add_command("live", _live, "--log --output --checkpoint").add_argument(
        "kind", choices=_LIVE_TABLES
    )
    add_command(
        "live-new-videos", _live_new_videos, "--log --table --output --checkpoint"
    )
    add_command(
        "live-delivery-lag",
        _live_delivery_lag,
        "--pages --log --output --checkpoint",
        "--format",
    )
    add_command("query", _query, "--data --output").add_argument(
        "query", choices=QUERIES, metavar="NAME"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartstate").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"chartstate {args.command}")
        .config("spark.ui.enabled", args.web_ui)
        .getOrCreate()
    )
    print(json.dumps(args.run(spark, args)))
