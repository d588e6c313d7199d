"""Command-line interface. Any failure or interrupt prints a message and exits with code 1."""

from __future__ import annotations

import argparse
import inspect
import signal
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tickloom.catalog import find_queries
from tickloom.functions.times import Day
from tickloom.plans.adjustment import (
    INPUT_TABLES,
    run_price_adjustment,
    write_tick_audit,
)
from tickloom.plans.deviations import run_rolling_stdev
from tickloom.plans.incremental import (
    adjust_new_days,
    adjusted_price_table,
    backfill_deviations,
    deviation_table,
)
from tickloom.plans.intake import load_text_ticks, load_ticks, validate_snapshots
from tickloom.plans.revisions import (
    RollingStdevStore,
    AdjustedPriceStore,
    stored_snapshots,
)
from tickloom.session import start_session
from tickloom.sources.tables import read_table, read_tables
from tickloom.streaming.feeds import read_feed_stream
from tickloom.streaming.quotes import (
    coverage_table,
    latest_spot_table,
    start_latest_spot,
    start_quote_coverage,
)
from tickloom.streaming.results import start_price_adjustment, start_rolling_stdev
from tickloom.streaming.ticks import bar_table, start_hourly_bars, start_tick_ingest

# Stores that accept revisions: kind -> (store factory, input tables, revisions table).
_STORES = {
    "snapshots": (stored_snapshots, ["price_snapshots"], "snapshot_revisions"),
    "prices": (AdjustedPriceStore, INPUT_TABLES, "spot_revisions"),
    "deviations": (RollingStdevStore, ["price_snapshots"], "snapshot_revisions"),
}

# Streaming jobs: kind -> (start function, streaming input tables, static input tables).
_STREAMS = {
    "prices": (start_price_adjustment, ["price_ticks", "spot_quotes"], ["ccy_rules"]),
    "deviations": (start_rolling_stdev, ["price_snapshots"], []),
    "ticks": (start_tick_ingest, ["price_ticks"], []),
    "bars": (start_hourly_bars, ["price_ticks"], []),
    "latest-spot": (start_latest_spot, ["spot_quotes"], []),
    "coverage": (start_quote_coverage, ["spot_quotes"], []),
}

# Factories for the stores and streaming sink tables that are updated by upsert.
_UPSERTED = {
    f"store-{kind}": open_store for kind, (open_store, _, _) in _STORES.items()
} | {
    "stream-prices": adjusted_price_table,
    "stream-deviations": deviation_table,
    "stream-bars": bar_table,
    "stream-latest-spot": latest_spot_table,
    "stream-coverage": coverage_table,
}


def _load_text(spark: SparkSession, folder: str, table: str, quarantine: str) -> None:
    """Load ticks with string timestamps, quarantining rows whose timestamp cannot be parsed."""
    load_text_ticks(read_table(spark, folder, "text_price_ticks"), table, quarantine)


def _validate(spark: SparkSession, folder: str, table: str) -> None:
    """Split the raw snapshots into a clean table and a quarantine table."""
    validate_snapshots(read_table(spark, folder, "price_snapshots"), table)


def _load_store(spark: SparkSession, kind: str, folder: str, table: str) -> None:
    """Run the initial load of a store that accepts later revisions."""
    open_store, input_tables, _ = _STORES[kind]
    open_store(spark, table).load(*read_tables(spark, folder, *input_tables))


def _apply_revisions(
    spark: SparkSession, kind: str, folder: str, table: str, delivery: str
) -> None:
    """Apply a batch of late-arriving and corrected rows to a store."""
    open_store, _, revisions_table = _STORES[kind]
    open_store(spark, table).revise(
        read_table(spark, folder, revisions_table), delivery
    )


def _compact(spark: SparkSession, kind: str, table: str) -> None:
    """Compact pending changes into a table's base files, so that any Parquet reader sees them."""
    _UPSERTED[kind](spark, table).compact()


def _run_stream(
    spark: SparkSession,
    kind: str,
    folder: str,
    table: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job that updates a table as new feed files arrive."""
    start_query, streaming_tables, static_tables = _STREAMS[kind]
    streams = [
        read_feed_stream(spark, folder, feed, files_per_batch)
        for feed in streaming_tables
    ]
    start_query(
        *streams, *read_tables(spark, folder, *static_tables), table, every
    ).awaitTermination()


def _run_query(spark: SparkSession, name: str, folder: str, table: str) -> None:
    """Run a query by name, and write its result to a new Parquet table."""
    queries = find_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name!r}; 'tickloom list' names them all")
    queries[name](spark, folder).write.parquet(table)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        raise ValueError(f"{message}\n{self.format_usage().strip()}")


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="tickloom", description="Spark jobs for ticks, quotes and snapshots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name and describe the queries.").set_defaults(
        job=None
    )

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        """Register a subcommand whose options map to the job's parameters and defaults."""
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job),
            description=_get_doc_summary(job),
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        parameters = inspect.signature(job).parameters
        defaults = {
            key: p.default for key, p in parameters.items() if p.default is not p.empty
        }
        subparser.set_defaults(job=job, **defaults)
        if "folder" in parameters:
            subparser.add_argument(
                "--from", dest="folder", required=True, help="folder of tables"
            )
            subparser.add_argument(
                "--to", dest="table", required=True, help="where the result lies"
            )
        return subparser

    prices_parser = add_command("adjust-prices", run_price_adjustment)
    prices_parser.add_argument("--price-file", help="Parquet prices")
    prices_parser.add_argument("--spot-file", help="Parquet spot quotes")
    prices_parser.add_argument("--ccy-file", help="CSV conversion rules")
    prices_parser.add_argument(
        "--ccy-separator", help="what divides a rule's fields; \\t for a tab"
    )
    prices_parser.add_argument("--output-file", help="folder for the CSV parts")
    prices_parser.add_argument(
        "--keep-duplicates",
        action="store_true",
        help="keep all prices of one pair and instant",
    )

    rolling_parser = add_command("rolling-stdev", run_rolling_stdev)
    rolling_parser.add_argument("--input-file", help="Parquet snapshots")
    rolling_parser.add_argument("--output-file", help="folder for the CSV parts")
    rolling_parser.add_argument("--start-date", help="first time to report")
    rolling_parser.add_argument("--end-date", help="last time to report")
    rolling_parser.add_argument(
        "--lookback-days", type=int, help="days of history before the start"
    )
    rolling_parser.add_argument("--rolling-window", type=int, help="rows in a window")
    rolling_parser.add_argument(
        "--date-column", help="date by which the input may be partitioned"
    )

    for report_parser in (prices_parser, rolling_parser):
        report_parser.add_argument(
            "--single-part",
            action="store_true",
            help="write one part; only for small reports",
        )

    for name, job in (
        ("adjust-days", adjust_new_days),
        ("backfill", backfill_deviations),
    ):
        incremental_parser = add_command(name, job)
        incremental_parser.add_argument(
            "--through", type=Day.parse, help="last complete day"
        )
        incremental_parser.add_argument(
            "--rerun", type=Day.parse, nargs="+", help="days to do again"
        )
        incremental_parser.add_argument(
            "--days-per-run", type=int, help="days to commit at a time"
        )

    add_command("audit-ticks", write_tick_audit)
    add_command("validate-snapshots", _validate)
    add_command("load-ticks", load_ticks)
    text_ticks_parser = add_command("load-text-ticks", _load_text)
    text_ticks_parser.add_argument(
        "--quarantine", required=True, help="where the other rows go"
    )

    add_command("store", _load_store).add_argument("kind", choices=_STORES)
    revise_parser = add_command("revise", _apply_revisions)
    revise_parser.add_argument("kind", choices=_STORES)
    revise_parser.add_argument(
        "--delivery", required=True, help="a name for this batch of revisions"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("kind", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most new files per micro-batch"
    )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("kind", choices=_UPSERTED)
    compact_parser.add_argument("table", help="where it lies")

    add_command("query", _run_query).add_argument("name")
    return parser


def _format_error(error: Exception) -> str:
    """Return the message of an error, or of its JVM root cause, without a stack trace."""
    cause = getattr(error, "java_exception", None)
    if cause is None:
        return str(error)
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString()


def _interruptible_session() -> SparkSession:
    spark = start_session()
    # PySpark's SIGINT handler turns an interrupt during a job into an obscure network error.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    return spark


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, in the given session or a new one, and return the exit code."""
    try:
        options = vars(_build_parser().parse_args(arguments))
        job = options.pop("job")
        if job is None:
            for name, query in find_queries().items():
                print(f"{name:32}{_get_doc_summary(query)}")
        else:
            job(spark or _interruptible_session(), **options)
            print(f"Result in {options.get('output_file') or options['table']}")
    except KeyboardInterrupt:
        print("tickloom: interrupted", file=sys.stderr)
        return 1
    except Exception as error:
        print(f"tickloom: {_format_error(error)}", file=sys.stderr)
        return 1
    return 0
