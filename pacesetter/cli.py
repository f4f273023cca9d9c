"""Fund returns and basket leaders on Spark. Each command runs one job, either manually or from a scheduler."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pacesetter.plans import (
    daily_refresh,
    quoted_returns,
    repairs,
    reporting,
    seeding,
    setup,
)
from pacesetter.plans.notices import read_notices, utc_now
from pacesetter.queries.catalog import all_queries
from pacesetter.session import build_session
from pacesetter.sources.baskets import read_baskets
from pacesetter.sources.tables import read_landed, read_table
from pacesetter.storage.folder import Folder
from pacesetter.storage.store import Store
from pacesetter.streaming.fetch_sessions import FetchSessions
from pacesetter.streaming.ingest import FeedIngest
from pacesetter.streaming.month_close import MonthClose
from pacesetter.streaming.monthly_bars import MonthlyBars
from pacesetter.streaming.quotes import PageLeaders, SnapshotChanges

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_BASKET_STREAMS = (FeedIngest, MonthClose, PageLeaders)
_STREAMS = {
    stream.name: stream
    for stream in (*_BASKET_STREAMS, MonthlyBars, FetchSessions, SnapshotChanges)
}

_CLI_ARGUMENTS = {
    "query": {
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "a name that `list` shows",
    },
    "table": {
        "choices": [*Store.table_names(), "notices"],
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(_STREAMS)},
    "--store": {"help": "the folder of the stored tables"},
    "--data": {"help": "a folder of <table>.parquet inputs"},
    "--baskets": {"help": "baskets as Parquet, or in a .json or .yaml file"},
    "--feed": {"help": "the landed feed, as Parquet"},
    "--pages": {"help": "the archived fund pages, as Parquet"},
    "--published": {"help": "the issuers' published returns, as Parquet"},
    "--downloads": {"help": "the folder that holds history/ and published/"},
    "--landing": {"help": "the folder in which the stream's Parquet files land"},
    "--run-id": {
        "help": "names the run, so that a retry of a finished one does nothing (default: the time)"
    },
    "--pulled-at": {
        "type": dt.datetime.fromisoformat,
        "help": "the time of the pull (default: now, in UTC)",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 hour'"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a data directory."""
    return all_queries()[args.query](spark, args.data)


def run_setup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize a store, with an optional one-time load from a data directory."""
    store = Store(spark, args.store)
    setup.initialize_store(store)
    if args.data:
        history_dfs = {
            name: read_table(spark, args.data, name) for name in setup.HISTORY_TABLES
        }
        setup.append_batches(store, history_dfs, label="setup")
    return setup.summarize_history_tables(store)


def run_seed(spark: SparkSession, args: Namespace) -> None:
    """Load historical data from a directory of CSV files."""
    seeding.seed(Store(spark, args.store), Folder(spark, args.downloads))


def run_onboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load historical CSV data for funds newly added to the baskets."""
    baskets = read_baskets(spark, args.baskets)
    return seeding.onboard_tickers(
        Store(spark, args.store), baskets, Folder(spark, args.downloads)
    )


def run_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare nine return calculation methods against published returns."""
    return seeding.study_methods(
        Store(spark, args.store), Folder(spark, args.downloads)
    )


def run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the feed and report on baskets that have entered a new month."""
    baskets = read_baskets(spark, args.baskets)
    run_id = args.run_id or f"{utc_now():%Y%m%dT%H%M%S}"
    return daily_refresh.refresh(Store(spark, args.store), baskets, args.feed, run_id)


def run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Write and log any missed monthly reports."""
    reporting.catch_up_reports(
        Store(spark, args.store), read_baskets(spark, args.baskets)
    )


def run_page_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on every basket using the returns quoted on fund pages."""
    baskets = read_baskets(spark, args.baskets)
    pages_df = read_landed(spark, args.pages, "quote_pages")
    return quoted_returns.report_page_leaders(
        Store(spark, args.store), baskets, pages_df
    )


def run_snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Snapshot the returns quoted on fund pages and report any changes."""
    store = Store(spark, args.store)
    baskets = read_baskets(spark, args.baskets)
    pulled_at = args.pulled_at or utc_now()
    quoted_returns.take_snapshot(
        store, baskets, read_landed(spark, args.pages, "quote_pages"), pulled_at
    )
    return quoted_returns.summarize_snapshot(store, baskets, pulled_at)


def run_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing rows from the full feed and update the stored monthly returns."""
    return repairs.backfill(
        Store(spark, args.store), read_landed(spark, args.feed, "market_feed")
    )


def run_correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update stored bars to their latest version in the feed."""
    return repairs.apply_corrections(
        Store(spark, args.store), read_landed(spark, args.feed, "market_feed")
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the prices table to one valid row per ticker and date."""
    repairs.compact_prices(Store(spark, args.store))


def run_repair_splits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Back-adjust history for unrecorded unit splits confirmed by published returns."""
    return repairs.repair_splits(
        Store(spark, args.store),
        read_landed(spark, args.published, "published_returns"),
    )


def run_retire(spark: SparkSession, args: Namespace) -> None:
    """Archive the history of funds that are no longer in any basket."""
    repairs.archive_untracked_tickers(
        Store(spark, args.store), read_baskets(spark, args.baskets)
    )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files in the landing directory."""
    stream_cls = _STREAMS[args.stream]
    store = Store(spark, args.store)
    if stream_cls in _BASKET_STREAMS and not args.baskets:
        raise SystemExit(f"the {stream_cls.name} stream needs --baskets")
    stream = (
        stream_cls(store, read_baskets(spark, args.baskets))
        if stream_cls in _BASKET_STREAMS
        else stream_cls(store)
    )
    stream.start(args.landing, args.interval).awaitTermination()


def run_read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show or export a stored table."""
    store = Store(spark, args.store)
    return (
        read_notices(store)
        if args.table == "notices"
        else store.table(args.table).read()
    )


def run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List fully superseded directories, which are safe to delete when there are no unfinished jobs."""
    for path in Store(spark, args.store).superseded():
        print(path)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI argument parser."""
    parser = argparse.ArgumentParser(prog="pacesetter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Command, required: str, optional: str = ""
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(option, **_CLI_ARGUMENTS[option]).required = True
        for option in optional.split():
            subparser.add_argument(option, **_CLI_ARGUMENTS[option])

    add_command("query", run_query, "query --data", "--output")
    add_command("setup", run_setup, "--store", "--data --output")
    add_command("seed", run_seed, "--store --downloads")
    add_command("onboard", run_onboard, "--store --baskets --downloads", "--output")
    add_command("study", run_study, "--store --downloads", "--output")
    add_command("refresh", run_refresh, "--store --baskets --feed", "--run-id --output")
    add_command("catch-up", run_catch_up, "--store --baskets")
    add_command("page-report", run_page_report, "--store --baskets --pages", "--output")
    add_command(
        "snapshot", run_snapshot, "--store --baskets --pages", "--pulled-at --output"
    )
    add_command("backfill", run_backfill, "--store --feed", "--output")
    add_command("correct", run_correct, "--store --feed", "--output")
    add_command("compact", run_compact, "--store")
    add_command("repair-splits", run_repair_splits, "--store --published", "--output")
    add_command("retire", run_retire, "--store --baskets")
    add_command(
        "stream", run_stream, "stream --store --landing", "--baskets --interval"
    )
    add_command("read", run_read, "table --store", "--output")
    add_command("superseded", run_superseded, "--store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    result_df = args.run(
        SparkSession.getActiveSession() or build_session(f"pacesetter {args.command}"),
        args,
    )
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
