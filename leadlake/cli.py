"""Command-line interface: ``python -m leadlake <command>``. Handler docstrings are the help text."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from leadlake.feeds import FEEDS, LEADS
from leadlake.jobs.registry import discover_jobs
from leadlake.lake import Lake
from leadlake.operators.compaction import compact
from leadlake.plans import (
    changes,
    consumption,
    curated,
    inventory,
    landing,
    legacy,
    report,
    retention,
    workflow,
)
from leadlake.plans.ingest import LoadMode, LoadOptions, ingest
from leadlake.quality.reconciliation import reconcile
from leadlake.session import build_session
from leadlake.sources.archive import delivery_schema
from leadlake.streaming import kpis, leads, messages

SOURCE_BRANCHES = {"clean": Lake.source, "raw": Lake.raw_source}
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
STREAMS = {
    "csv-messages": messages.load_csv_messages,
    "recent-messages": messages.load_recent_messages,
    "tagged-messages": messages.tag_messages,
    "channel-messages": kpis.keep_channel_messages,
    "daily-bookings": kpis.keep_daily_bookings,
    "daily-summary": kpis.keep_daily_summary,
    "lead-rate": leads.keep_lead_rate,
    "conversions": leads.match_conversions,
    "waiting-leads": leads.keep_waiting_leads,
}
MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Invalid arguments exit with a usage message before Spark starts."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if options.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session(options.master)
    if options.command == "job":
        _write_or_show(
            discover_jobs()[options.name](spark, options.archive), options.output
        )
    else:
        options.run(Lake(spark, options.root, options.landing), options)


def _ingest(lake: Lake, options: argparse.Namespace) -> None:
    """load the landed CSV files into the cleaned source layer"""
    print(ingest(lake, options.mode, FEEDS, _load_options(options)))


def _all(lake: Lake, options: argparse.Namespace) -> None:
    """ingest, propagate the changed days through every layer and validate the result"""
    _print_counts(workflow.run_all_layers(lake, options.mode, _load_options(options)))


def _raw_source(lake: Lake, _: argparse.Namespace) -> None:
    """build the raw source layer from the landed files"""
    _print_counts(landing.build_raw_source(lake))


def _legacy(lake: Lake, _: argparse.Namespace) -> None:
    """build the date-partitioned text tables from the landed files"""
    _print_counts(legacy.build_dated_tables(lake))


def _curated(lake: Lake, options: argparse.Namespace) -> None:
    """rebuild the curated layer from a source layer"""
    _print_counts(curated.build_curated(lake, _source_layer(lake, options.source)))


def _consumption(lake: Lake, _: argparse.Namespace) -> None:
    """rebuild the consumption layer from the curated layer"""
    _print_counts(
        consumption.build_consumption(lake, specs=tuple(consumption.DERIVATIONS))
    )


def _refresh(lake: Lake, _: argparse.Namespace) -> None:
    """refresh the curated and consumption layers for days whose source data has changed"""
    _print_counts(workflow.refresh_layers(lake))


def _erase(lake: Lake, options: argparse.Namespace) -> None:
    """purge inactive leads from the source and curated layers"""
    purge_stats_df = retention.purge_inactive_leads(lake, options.active_since)
    _print_counts(
        dict(
            purge_stats_df.groupBy("feed").sum("erased_rows").orderBy("feed").collect()
        )
    )


def _report(lake: Lake, options: argparse.Namespace) -> None:
    """export the daily summary as text"""
    feeds = report.REPORT_FEEDS
    date_col = "event_date" if options.source in SOURCE_BRANCHES else "dt"
    table_getters = {
        **SOURCE_BRANCHES,
        "legacy": legacy.dated_table,
        "flat": legacy.flat_table,
    }
    source_dfs = [table_getters[options.source](lake, feed).require() for feed in feeds]
    if options.source == "flat":
        legacy.register_flat(lake, feeds)
        source_dfs = [legacy.read_flat_table(lake, feed) for feed in feeds]
    summary_df = report.daily_summary(*source_dfs, date_col)
    report.publish_summary(lake, summary_df, not options.parts, options.null_text)
    print(report.export_folder(lake))


def _register(lake: Lake, _: argparse.Namespace) -> None:
    """register the stored tables of all layers in the catalog and list them"""
    print(*inventory.register_all(lake), sep="\n")


def _sql(lake: Lake, options: argparse.Namespace) -> None:
    """run a Spark SQL statement over the tables of all layers"""
    inventory.register_all(lake)
    _write_or_show(lake.spark.sql(options.statement), options.output)


def _reconcile(lake: Lake, options: argparse.Namespace) -> None:
    """reconcile the source, curated and KPI tables by day, and fail if they differ"""
    mismatches_df = reconcile(lake, _source_layer(lake, options.source)).filter(
        "NOT balanced"
    )
    stale_days = [
        f"{row.feed} {row.dt}" for row in mismatches_df.orderBy("feed", "dt").collect()
    ]
    if stale_days:
        raise SystemExit("\n".join(["the layers differ on:", *stale_days]))
    print("the layers agree")


def _compact(lake: Lake, _: argparse.Namespace) -> None:
    """compact small files in the cleaned source tables"""
    for feed in FEEDS:
        file_count = zeroifnull(F.sum("files"))
        file_stats = compact(lake.source_with_landings(feed))
        before, after = (
            stats_df.select(file_count).first()[0] for stats_df in file_stats
        )
        print(f"{feed.name}: {before} files before, {after} after")


def _merge(lake: Lake, options: argparse.Namespace) -> None:
    """upsert a typed delivery into the source layer, handling late, duplicate and updated rows"""
    feed = FEEDS_BY_NAME[options.feed]
    delivery_df = lake.spark.read.schema(delivery_schema(feed)).parquet(
        options.delivery
    )
    result = changes.merge_records(lake, feed, delivery_df)
    print(f"{feed.name}: {result.rows} rows written to {len(result.partitions)} days")


def _stream(lake: Lake, options: argparse.Namespace) -> None:
    """update a streaming table with new data, resuming from its checkpoint"""
    start_query = STREAMS[options.name]
    if start_query is messages.tag_messages:
        messages.store_lead_origins(lake, lake.source(LEADS).require())
    start_query(lake, options.every).awaitTermination()


def _load_options(options: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        options.in_order, options.drop_absent_days, options.lookback_days
    )


def _source_layer(lake: Lake, branch: str) -> curated.SourceLayer:
    return lambda feed: SOURCE_BRANCHES[branch](lake, feed).require()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_counts(counts: Mapping[str, int]) -> None:
    for name, row_count in counts.items():
        print(f"{name}: {row_count} rows")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadlake", description="Build and query a lead lake."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--verbose", action="store_true", help="log what each step has written"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_lake_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=handler.__doc__)
        command.add_argument("--root", required=True, help="root folder of the lake")
        command.add_argument(
            "--landing", help="folder of the feeds' CSV folders (ROOT/landing)"
        )
        command.set_defaults(run=handler)
        return command

    _add_load_arguments(add_lake_command("ingest", _ingest))
    _add_load_arguments(add_lake_command("all", _all))
    add_lake_command("raw-source", _raw_source)
    add_lake_command("legacy", _legacy)
    for command in (
        add_lake_command("curated", _curated),
        add_lake_command("reconcile", _reconcile),
    ):
        command.add_argument("--source", choices=list(SOURCE_BRANCHES), default="clean")
    add_lake_command("consumption", _consumption)
    add_lake_command("refresh", _refresh)
    erase = add_lake_command("erase", _erase)
    erase.add_argument(
        "--active-since", type=datetime.date.fromisoformat, required=True
    )
    export = add_lake_command("report", _report)
    export.add_argument(
        "--source", choices=[*SOURCE_BRANCHES, "legacy", "flat"], default="clean"
    )
    export.add_argument(
        "--parts", action="store_true", help="write many ordered files in parallel"
    )
    export.add_argument(
        "--null-text", default="", help="what to write for null, such as \\N"
    )
    add_lake_command("register", _register)
    sql = add_lake_command("sql", _sql)
    sql.add_argument("statement")
    add_lake_command("compact", _compact)
    merge = add_lake_command("merge", _merge)
    merge.add_argument("feed", choices=list(FEEDS_BY_NAME))
    merge.add_argument("delivery", help="Parquet with the feed's fields and landed_at")
    stream = add_lake_command("stream", _stream)
    stream.add_argument("name", choices=list(STREAMS))
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )

    subparsers.add_parser("jobs", help="list the jobs that run over a delivery archive")
    job = subparsers.add_parser("job", help="run one of those jobs")
    job.add_argument("name", choices=list(discover_jobs()), metavar="name")
    job.add_argument("--archive", required=True, help="folder of the delivery archive")
    for command in (sql, job):
        command.add_argument(
            "--output", help="new folder for the result as Parquet, else show it"
        )
    return parser


def _add_load_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("mode", choices=[mode.value for mode in LoadMode])
    command.add_argument(
        "--in-order", action="store_true", help="load one feed after the other"
    )
    command.add_argument(
        "--drop-absent-days",
        action="store_true",
        help="FullLoad: keep no day that the files lack",
    )
    command.add_argument(
        "--lookback-days",
        type=int,
        help="IncrementalLoad: also take new rows this many days late",
    )
