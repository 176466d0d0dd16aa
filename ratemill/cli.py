"""Command-line interface. Commands exit with 0 on success and 1 if any of their work failed."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratemill import schemas
from ratemill.analytics.serving import build_sorted_serving_rows
from ratemill.catalogue import discover_queries
from ratemill.ingest.calendar import resolve_backfill_windows, find_invalid_windows
from ratemill.plans import backfill, daily, loading, pages, snapshot, staged
from ratemill.session import build_session
from ratemill.sources import fetch
from ratemill.sources.database import Database
from ratemill.sources.http import HttpSession
from ratemill.sources.landing import read_landed, stream_landed
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.payloads import load_warehouse

log = logging.getLogger(__name__)

JDBC_URL_ENV_VAR = "RATEMILL_JDBC_URL"

Options = argparse.Namespace


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text} is not a whole number above 0")
    return int(text)


_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--database": {"help": "catalog database in which SQL sees the warehouse"},
    "--landing": {"required": True, "help": "folder of the landed payloads"},
    "--feeds": {"required": True, "help": "Parquet table of the feeds"},
    "--offline": {
        "action": "store_true",
        "help": "use what has landed and ask no feed",
    },
    "--parallel": {
        "type": _positive_int,
        "default": 8,
        "help": "requests under way at once",
    },
    "--pause": {
        "type": float,
        "default": fetch.PAUSE_SECONDS,
        "help": "seconds that a host rests",
    },
    "--undated": {
        "action": "store_true",
        "help": "ask for the latest publication, not today's",
    },
    "--refresh-export": {
        "action": "store_true",
        "help": "apply the changed rows to the export",
    },
    "--today": {**_DATE_ARG_OPTIONS, "help": "by default the date in UTC"},
    "--start": {**_DATE_ARG_OPTIONS, "help": "first day for all feeds"},
    "--end": {**_DATE_ARG_OPTIONS, "help": "last day for all feeds"},
    "--years": {
        "type": int,
        "help": "length of the window for all feeds, if there is no start",
    },
    "--skip-weekends": {
        "action": "store_true",
        "help": "leave out Saturdays and Sundays",
    },
    "--instalments": {
        "type": _positive_int,
        "default": 1,
        "help": "parts to store one by one",
    },
    "--snapshot": {"required": True, "help": "folder of the snapshot"},
    "--days": {
        "type": _positive_int,
        "default": snapshot.DEFAULT_DAYS,
        "help": "days in the snapshot",
    },
    "--live-export": {"help": "export to replace with the snapshot's rows"},
    "--staged": {"required": True, "help": "Parquet table of staged rates"},
    "--selections": {"required": True, "help": "Parquet table of saved selections"},
    "--pages": {"required": True, "help": "folder of the dashboard's datasets"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--out": {"help": "new folder for the result; without it the first rows are shown"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of those below",
    },
    "statement": {
        "help": "Spark SQL over v_rates_with_change, dim_currency and fact_rates"
    },
}
_WAREHOUSE_ARGS = ("--warehouse", "--database")
_WINDOW_ARGS = ("--start", "--end", "--years", "--skip-weekends")
_FETCH_ARGS = ("--feeds", "--landing", "--today", "--offline", "--parallel", "--pause")


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    connect: fetch.Connector = HttpSession,
) -> int:
    """Run a command and return its exit code. `connect` opens connections to feed publishers."""
    parser = _build_parser()
    options = parser.parse_args(argv, Options(connect=connect))
    if options.run is _cmd_publish and JDBC_URL_ENV_VAR not in os.environ:
        parser.error(f"set {JDBC_URL_ENV_VAR} to the JDBC address of the database")
    options.today = getattr(options, "today", None) or datetime.now(UTC).date()
    if getattr(options, "start", None) and options.start > (
        options.end or options.today
    ):
        parser.error("the window starts after its end")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratemill").setLevel(logging.INFO)
    return 1 if options.run(spark or build_session(), options) else 0


def _cmd_daily(spark: SparkSession, options: Options) -> int:
    """Load today's (or the latest) rates for every feed and refresh the export."""
    if options.undated and not options.offline:
        requests = fetch.undated_requests(_read_feeds(spark, options), options.today)
        report = daily.run_latest_load(
            requests, _build_collector(options), _open_warehouse(spark, options)
        )
        return report.filter(col("outcome") != "loaded").count()
    requested_date = lit(options.today).alias("requested_date")
    requests = _read_feeds(spark, options).select("feed_id", requested_date)
    payloads = _build_payload_source(spark, options)(requests)
    result = daily.run_daily_load(payloads, _open_warehouse(spark, options))
    return requests.count() - result.feeds_loaded


def _cmd_backfill(spark: SparkSession, options: Options) -> int:
    """Backfill the missing days in each feed's window; rerun to resume."""
    window_overrides = {
        "start": options.start,
        "end": options.end,
        "years": options.years,
    }
    windows = resolve_backfill_windows(
        _read_feeds(spark, options), options.today, **window_overrides
    )
    source = _build_payload_source(spark, options)
    warehouse = _open_warehouse(spark, options)
    backfill.run_backfill_in_chunks(
        windows,
        source,
        warehouse,
        options.instalments,
        skip_weekends=options.skip_weekends,
    )
    invalid_windows = find_invalid_windows(windows)
    if invalid_count := invalid_windows.count():
        log.warning(
            "Refused %d windows that start after their end, as %s",
            invalid_count,
            invalid_windows.first(),
        )
    return invalid_count


def _stream(spark: SparkSession, options: Options) -> None:
    """Incrementally load the payloads that have landed since the last run."""
    warehouse = _open_warehouse(spark, options)
    load_warehouse(
        stream_landed(spark, options.landing), warehouse, f"{warehouse.root}/progress"
    )


def _cmd_rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild the warehouse from all landed payloads."""
    loading.rebuild_warehouse(
        read_landed(spark, options.landing), _open_warehouse(spark, options)
    )


def _cmd_store(spark: SparkSession, options: Options) -> int:
    """Load the batches of staged rates that pass the constraint checks."""
    batches = spark.read.schema(schemas.STAGED_RATES).parquet(options.staged)
    result = staged.run_star_load(
        batches, _open_warehouse(spark, options), refresh=options.refresh_export
    )
    return result.refused.count()


def _cmd_snapshot(spark: SparkSession, options: Options) -> int:
    """Write the most recent days as serving rows and extracts, without a warehouse."""
    return snapshot.build_snapshot(
        _read_feeds(spark, options),
        _build_payload_source(spark, options),
        options.snapshot,
        today=options.today,
        days=options.days,
        live_export=options.live_export,
    ).feeds_failed


def _cmd_restore(spark: SparkSession, options: Options) -> None:
    """Upsert the extracts of a snapshot into a warehouse."""
    snapshot.restore_snapshot(options.snapshot, _open_warehouse(spark, options))


def _cmd_export(spark: SparkSession, options: Options) -> None:
    """Replace the warehouse's serving export."""
    _open_nonempty_warehouse(spark, options).export()


def _cmd_compact(spark: SparkSession, options: Options) -> None:
    """Compact the warehouse tables, merging in all corrections."""
    _open_warehouse(spark, options).compact()


def _cmd_dashboard(spark: SparkSession, options: Options) -> None:
    """Write every dashboard page for every saved selection."""
    serving = build_sorted_serving_rows(
        *_open_nonempty_warehouse(spark, options).star()
    )
    selections = spark.read.schema(schemas.SELECTIONS).parquet(options.selections)
    pages.refresh_dashboard(serving, selections, options.pages)


def _cmd_publish(spark: SparkSession, options: Options) -> None:
    """Publish the fact and dimension tables to the database at RATEMILL_JDBC_URL."""
    database = Database(spark, os.environ[JDBC_URL_ENV_VAR])
    database.publish(*_open_nonempty_warehouse(spark, options).star())


def _cmd_sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL query on the warehouse."""
    warehouse = _open_nonempty_warehouse(spark, options)
    warehouse.register()
    query_session = spark.newSession()
    query_session.catalog.setCurrentDatabase(warehouse.database)
    _write_or_show(query_session.sql(options.statement), options)


def _cmd_query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a directory of input tables."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


# Handlers that can partially fail without raising return their failure count.
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Options], int | None], Sequence[str]]
] = {
    "daily": (_cmd_daily, (*_WAREHOUSE_ARGS, *_FETCH_ARGS, "--undated")),
    "backfill": (
        _cmd_backfill,
        (*_WAREHOUSE_ARGS, *_FETCH_ARGS, *_WINDOW_ARGS, "--instalments"),
    ),
    "stream": (_stream, (*_WAREHOUSE_ARGS, "--landing")),
    "rebuild": (_cmd_rebuild, (*_WAREHOUSE_ARGS, "--landing")),
    "store": (_cmd_store, (*_WAREHOUSE_ARGS, "--staged", "--refresh-export")),
    "snapshot": (
        _cmd_snapshot,
        ("--snapshot", *_FETCH_ARGS, "--days", "--live-export"),
    ),
    "restore": (_cmd_restore, (*_WAREHOUSE_ARGS, "--snapshot")),
    "export": (_cmd_export, _WAREHOUSE_ARGS),
    "compact": (_cmd_compact, _WAREHOUSE_ARGS),
    "dashboard": (_cmd_dashboard, (*_WAREHOUSE_ARGS, "--selections", "--pages")),
    "publish": (_cmd_publish, _WAREHOUSE_ARGS),
    "sql": (_cmd_sql, ("statement", *_WAREHOUSE_ARGS, "--out")),
    "query": (_cmd_query, ("name", "--data", "--out")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratemill", description="Daily exchange rates on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "\n".join(
        f"{name:25}{query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    return parser


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _open_nonempty_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    """Open the warehouse, exiting if it is empty so a mistyped path cannot wipe published data."""
    warehouse = _open_warehouse(spark, options)
    if warehouse.facts.is_empty() or warehouse.currencies.is_empty():
        raise SystemExit(f"No rates are stored in {warehouse.root}")
    return warehouse


def _read_feeds(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.schema(schemas.FEEDS).parquet(options.feeds)


def _build_payload_source(spark: SparkSession, options: Options) -> fetch.PayloadSource:
    if options.offline:
        return fetch.archive_source(read_landed(spark, options.landing))
    return _build_collector(options).source(_read_feeds(spark, options))


def _build_collector(options: Options) -> fetch.Collector:
    return fetch.Collector(
        options.landing,
        parallel_requests=options.parallel,
        pause_seconds=options.pause,
        connect=options.connect,
    )


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show()
