"""The command line. Secrets come from the environment, since arguments show in process lists."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.catalog import find_queries
from tickerloom.operators.alerts import Thresholds
from tickerloom.operators.changes import snapshot_as_of
from tickerloom.plans import (
    archive,
    cleansing,
    corrections,
    daily,
    maintenance,
    mirror,
    profiles,
    quota,
    relayout,
    retry,
    snapshots,
    staged,
)
from tickerloom.plans.append import SnapshotAppend
from tickerloom.sinks.bucketed import BucketedStockTable
from tickerloom.sinks.database import DIALECTS, Database, DatabaseTable, Dialect
from tickerloom.sinks.key_buckets import KeyBuckets
from tickerloom.sinks.mail import Mailer, mail_new_alerts
from tickerloom.sinks.ranges import KeyRanges
from tickerloom.sinks.stock import StockTable, write_clustered
from tickerloom.sinks.store import QuoteStore
from tickerloom.sources.client import HttpQuoteService
from tickerloom.sources.rate import RequestRate
from tickerloom.sources.service import RequestLimits
from tickerloom.sources.tables import read_path
from tickerloom.streaming import alerts, loads, quotes, service
from tickerloom.streaming.feed import Feed
from tickerloom.workspace import scratch_scope

STREAMS: dict[str, Callable[[SparkSession, Feed, Namespace], StreamingQuery]] = {
    "snapshots": lambda spark, feed, args: loads.stream_snapshots(
        spark,
        feed,
        args.runs,
        QuoteStore(spark, args.target),
        _build_snapshot_rules(args),
    ),
    "cleansed": lambda spark, feed, args: loads.stream_cleansed_quotes(
        spark, feed, QuoteStore(spark, args.target)
    ),
    "alerts": lambda spark, feed, args: alerts.stream_price_alerts(
        spark, feed, args.target, _build_snapshot_rules(args).thresholds
    ),
    "crossings": lambda spark, feed, args: alerts.stream_threshold_crossings(
        spark, feed, args.target, _build_snapshot_rules(args).thresholds
    ),
    "distinct": lambda spark, feed, args: quotes.stream_distinct_quotes(
        spark, feed, args.target
    ),
    "latest": lambda spark, feed, args: quotes.stream_latest_quotes(
        spark, feed, args.target
    ),
    "bars": lambda spark, feed, args: quotes.stream_trade_bars(
        spark, feed, args.target
    ),
    "health": lambda spark, feed, args: service.stream_feed_health(
        spark, feed, args.target
    ),
    "outages": lambda spark, feed, args: service.stream_feed_outages(
        spark, feed, args.target
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. ``spark-submit`` and ``spark-defaults.conf`` decide where Spark runs."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    args.command(args)


def _create(args: Namespace) -> None:
    """Create a store whose hours are divided by ticker, which makes small upserts cheap."""
    spark = _get_spark_session()
    if args.ranges is None:
        division = KeyBuckets("ticker", args.buckets)
    elif args.watchlist is None:
        raise SystemExit("--ranges needs --watchlist")
    else:
        tickers = read_path(spark, args.watchlist, "watchlist").selectExpr(
            "symbol AS ticker"
        )
        division = KeyRanges.covering(tickers, "ticker", args.ranges)
    table = QuoteStore(spark, args.store, division).stock
    if table.exists():
        raise SystemExit(
            f"{table.path} exists already; relayout copies it into another layout"
        )
    table.ensure()


def _relayout(args: Namespace) -> None:
    """Copy a store into one with other ranges or buckets. Run it again to catch up with later loads."""
    source, target = (
        QuoteStore(_get_spark_session(), root) for root in (args.store, args.target)
    )
    if target.stock.exists():
        print(f"{target.stock.path} exists already, and keeps its layout")
    elif args.ranges is None:
        target.stock.ranges = KeyBuckets("ticker", args.buckets)
    else:
        target.stock.ranges = KeyRanges.covering(
            source.stock.read(), "ticker", args.ranges
        )
    print(f"copied {len(relayout.copy_store(source, target))} hours")


def _register(args: Namespace) -> None:
    """Enter a store's stock table, which must have buckets, into Spark's catalog."""
    QuoteStore(_get_spark_session(), args.store).stock.read_colocated(args.name)


def _run(args: Namespace) -> None:
    """Fetch the watchlist's quotes and load them as the current hour."""
    spark = _get_spark_session()
    store = QuoteStore(spark, args.store)
    client = HttpQuoteService(args.endpoint, _get_secret("QUOTE_API_TOKEN"))
    given = {
        "clock": args.clock,
        "process_date": args.process_date,
        "token": args.token,
    }
    request = daily.RunRequest(
        **{name: v for name, v in given.items() if v is not None}
    )
    print(
        f"to resume this run: --clock {request.clock.isoformat()} --token {request.token}"
    )

    watchlist = read_path(spark, args.watchlist, "watchlist")
    if args.quota is not None:
        watchlist = quota.reserve_symbols(
            watchlist, store, request, args.quota, args.symbols_per_request
        )
    job = (watchlist, client, store, request)
    limits = _build_request_limits(args, symbols_per_request=args.symbols_per_request)
    if args.cleanse:
        warehouse = _open_database_table(spark, args.table) if args.table else None
        hour = daily.cleanse_watchlist(*job, limits, warehouse)
    else:
        hour = daily.run_watchlist(*job, _build_snapshot_rules(args), limits)
        if args.table:
            staged.publish_hour(
                store.stock, _open_database_table(spark, args.table), hour
            )
    print(f"loaded {hour}")


def _retry(args: Namespace) -> None:
    """Send the failed requests of landed runs again, and write the repaired responses."""
    responses = read_path(_get_spark_session(), args.responses, "api_responses")
    client = HttpQuoteService(args.endpoint, _get_secret("QUOTE_API_TOKEN"))
    retry.retry_failed_requests(
        responses, client, args.target, _build_request_limits(args), args.attempts
    )


def _load(args: Namespace) -> None:
    """Let each good landed run replace its hour, and write the alerts."""
    spark = _get_spark_session()
    snapshots.load_snapshots(
        *_read_landed_runs(spark, args),
        QuoteStore(spark, args.store),
        _build_snapshot_rules(args),
    )


def _cleanse(args: Namespace) -> None:
    """Upsert each landed run's first complete quote per ticker."""
    spark = _get_spark_session()
    cleansing.load_cleansed(
        *_read_landed_runs(spark, args), QuoteStore(spark, args.store)
    )


def _append(args: Namespace) -> None:
    """Append each good landed run to the database."""
    SnapshotAppend(_database_from_env(), args.table).run(
        *_read_landed_runs(_get_spark_session(), args)
    )


def _staged(args: Namespace) -> None:
    """Load converted rows, replacing their hours or, with --upsert, their keys."""
    spark = _get_spark_session()
    load = staged.upsert_staged if args.upsert else staged.replace_staged_hours
    load(read_path(spark, args.rows, "staged_stock"), _resolve_table(spark, args))


def _correct(args: Namespace) -> None:
    """Upsert only the converted rows that are new or differ, and keep the rows that they supersede."""
    spark = _get_spark_session()
    rows = read_path(spark, args.rows, "staged_stock")
    counts = corrections.apply_corrections(rows, QuoteStore(spark, args.store))
    print(
        "{insert} keys are new, {update} changed and {none} unchanged".format_map(
            counts
        )
    )


def _rewind(args: Namespace) -> None:
    """Read the stock table as it was known at some time, before the corrections made since."""
    store = QuoteStore(_get_spark_session(), args.store)
    with scratch_scope(store.spark):
        _write_or_show(
            snapshot_as_of(store.stock.read(), store.revisions.read(), args.to), args
        )


def _mirror(args: Namespace) -> None:
    """Make the store's stock table a copy of the database's, rewriting the hours that differ."""
    spark = _get_spark_session()
    copy = QuoteStore(spark, args.store).stock
    print(
        f"changed {len(mirror.refresh_mirror(_open_database_table(spark, args.table), copy))} hours"
    )


def _clear(args: Namespace) -> None:
    """Delete the hours that the run requests name."""
    spark = _get_spark_session()
    runs = read_path(spark, args.runs, "load_runs")
    maintenance.clear_run_hours(runs, _resolve_table(spark, args))


def _dedupe(args: Namespace) -> None:
    """Leave each ticker one row per hour."""
    maintenance.dedupe_stock(QuoteStore(_get_spark_session(), args.store).stock)


def _compact(args: Namespace) -> None:
    """Merge the stock table's small files, leaving its other ranges and hours alone."""
    merged = maintenance.compact_table(
        QuoteStore(_get_spark_session(), args.store).stock, args.since
    )
    print(f"merged files in {len(merged)} hours")


def _cluster(args: Namespace) -> None:
    """Renew the store's copy of the stock table that is sorted by ticker."""
    write_clustered(
        QuoteStore(_get_spark_session(), args.store).stock.read(),
        args.store,
        buckets=args.buckets,
    )


def _colocate(args: Namespace) -> None:
    """Add the store's new hours to a catalog table that is bucketed by ticker."""
    spark = _get_spark_session()
    stock = QuoteStore(spark, args.store).stock
    table = BucketedStockTable(spark, args.name, args.location, args.buckets)
    hours = [
        hour for hour in stock.partitions() if args.before is None or hour < args.before
    ]
    print(
        f"added {len(table.append_new_hours(stock.read(table.new_hours(hours))))} hours"
    )


def _archive(args: Namespace) -> None:
    """Move old hours from the store's stock table into its archive."""
    store = QuoteStore(_get_spark_session(), args.store)
    print(
        f"archived {len(archive.archive_hours(store.stock, store.archive, args.before))} hours"
    )


def _profile(args: Namespace) -> None:
    """Describe the stored measures exactly, summarising only the hours that have changed."""
    store = QuoteStore(_get_spark_session(), args.store)
    with scratch_scope(store.spark):
        _write_or_show(
            profiles.profile_history(store, args.per, args.since, args.before), args
        )


def _mail(args: Namespace) -> None:
    """Send the alerts that have not been sent yet."""
    account = (_get_secret("SMTP_USER"), _get_secret("SMTP_PASSWORD"))
    mailer = Mailer(args.host, args.sender, args.recipient, *account, args.port)
    print(
        f"sent {mail_new_alerts(QuoteStore(_get_spark_session(), args.store), mailer, args.hours)} alerts"
    )


def _stream(args: Namespace) -> None:
    """Keep a table current from a landing folder."""
    if args.job == "snapshots" and args.runs is None:
        raise SystemExit("the snapshots stream needs --runs")
    feed = Feed(args.landing, args.checkpoint, args.files_per_batch, args.every)
    STREAMS[args.job](_get_spark_session(), feed, args).awaitTermination()


def _query(args: Namespace) -> None:
    """Run a query on a data folder, and show or write its result."""
    spark = _get_spark_session()
    with scratch_scope(spark):
        _write_or_show(find_queries()[args.name](spark, args.data), args)


def _list(_: Namespace) -> None:
    """List the queries."""
    print(
        "\n".join(f"{name:28}{query.__doc__}" for name, query in find_queries().items())
    )


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("tickerloom")
    return builder.config("spark.ui.enabled", "false").getOrCreate()


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_request_limits(args: Namespace, **more: int) -> RequestLimits:
    rate = None if args.rate is None else RequestRate(args.rate, args.burst)
    return RequestLimits(
        concurrent_requests=args.concurrent_requests, rate=rate, **more
    )


def _get_secret(variable: str) -> str:
    if variable not in os.environ:
        raise SystemExit(f"set the environment variable {variable}")
    return os.environ[variable]


def _build_snapshot_rules(args: Namespace) -> snapshots.SnapshotRules:
    return snapshots.SnapshotRules(Thresholds(args.low, args.high))


def _read_landed_runs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    runs = read_path(spark, args.runs, "load_runs")
    return runs, read_path(spark, args.responses, "api_responses")


def _database_from_env() -> Database:
    url = _get_secret("JDBC_URL")
    login = {
        "user": os.environ.get("JDBC_USER"),
        "password": os.environ.get("JDBC_PASSWORD"),
    }
    dialect = DIALECTS.get(
        os.environ.get("JDBC_DIALECT") or url.split(":")[1], Dialect()
    )
    properties = {name: value for name, value in login.items() if value}
    return Database(url, properties, dialect, driver=os.environ.get("JDBC_DRIVER"))


def _open_database_table(spark: SparkSession, name: str) -> DatabaseTable:
    return DatabaseTable(spark, _database_from_env(), name)


def _resolve_table(spark: SparkSession, args: Namespace) -> StockTable | DatabaseTable:
    return (
        _open_database_table(spark, args.table)
        if args.table
        else QuoteStore(spark, args.store).stock
    )


_HELP = {
    "--store": "folder of the stock table and its side tables",
    "--table": "name of the table in the database at $JDBC_URL",
    "--watchlist": "Parquet table of ord and symbol",
    "--endpoint": "address of the quote service, called with $QUOTE_API_TOKEN",
    "--runs": "Parquet table of run requests",
    "--responses": "Parquet table of landed responses",
    "--rows": "Parquet table of converted rows",
    "--landing": "folder in which Parquet files land",
    "--checkpoint": "folder in which the job keeps its progress",
    "--target": "folder of the table or store to keep",
    "--host": "mail server, entered with $SMTP_USER and $SMTP_PASSWORD",
    "--sender": "address from which alerts come",
    "--recipient": "address to which alerts go",
    "--data": "folder of <table>.parquet inputs, or a store",
    "--name": "name of the table in Spark's catalog",
    "--location": "folder of the catalog table's files",
    "--since": "take only the hours from this key on",
    "--before": "take only the hours whose key sorts before this, such as 2024_03_08",
    "--output": "new folder for the result; default show its first rows",
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tickerloom", description="Load, check and analyse stock quotes."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable[[Namespace], None], *required: str) -> ArgumentParser:
        text = handler.__doc__
        options = commands.add_parser(
            handler.__name__.lstrip("_"), help=text, description=text
        )
        options.set_defaults(command=handler)
        for name in required:
            options.add_argument(name, required=True, help=_HELP[name])
        return options

    def add_thresholds(options: ArgumentParser) -> None:
        options.add_argument(
            "--low", type=float, default=Thresholds.low, help="buy below this"
        )
        options.add_argument(
            "--high", type=float, default=Thresholds.high, help="sell above this"
        )

    def add_either_table(options: ArgumentParser) -> None:
        target = options.add_mutually_exclusive_group(required=True)
        for name in ("--store", "--table"):
            target.add_argument(name, help=_HELP[name])

    def add_limits(options: ArgumentParser) -> None:
        options.add_argument(
            "--concurrent-requests", type=int, default=RequestLimits.concurrent_requests
        )
        options.add_argument(
            "--rate", type=float, help="requests a second of all tasks; default any"
        )
        options.add_argument(
            "--burst", type=int, default=0, help="requests that may be saved up"
        )

    def add_division(options: ArgumentParser) -> None:
        division = options.add_mutually_exclusive_group(required=True)
        division.add_argument(
            "--ranges", type=int, help="number of ticker ranges in an hour"
        )
        division.add_argument(
            "--buckets", type=int, help="or of buckets, which queries can use too"
        )

    create = command(_create, "--store")
    create.add_argument(
        "--watchlist", help=f"{_HELP['--watchlist']}, from which ranges are cut"
    )
    add_division(create)
    add_division(command(_relayout, "--store", "--target"))
    command(_register, "--store", "--name")

    run = command(_run, "--watchlist", "--endpoint", "--store")
    run.add_argument("--table", help=f"{_HELP['--table']}, to be given the hour")
    run.add_argument(
        "--cleanse", action="store_true", help="upsert complete quotes only"
    )
    run.add_argument(
        "--process-date", help="year-month-day, to backfill that day's hour 00"
    )
    run.add_argument(
        "--clock", type=datetime.fromisoformat, help="the run's time; default now"
    )
    run.add_argument("--token", help="the run's random token; default a new one")
    run.add_argument(
        "--symbols-per-request", type=int, default=RequestLimits.symbols_per_request
    )
    run.add_argument(
        "--quota",
        type=int,
        help="requests in this run, for the symbols longest unasked",
    )
    add_limits(run)
    add_thresholds(run)

    ask_again = command(_retry, "--responses", "--endpoint", "--target")
    ask_again.add_argument(
        "--attempts", type=int, default=retry.MAX_ATTEMPTS, help="for each request"
    )
    add_limits(ask_again)

    add_thresholds(command(_load, "--runs", "--responses", "--store"))
    command(_cleanse, "--runs", "--responses", "--store")
    command(_append, "--runs", "--responses", "--table")
    load_staged = command(_staged, "--rows")
    load_staged.add_argument(
        "--upsert", action="store_true", help="keep the hour's other tickers"
    )
    add_either_table(load_staged)
    command(_correct, "--rows", "--store")
    rewind = command(_rewind, "--store")
    rewind.add_argument(
        "--to", type=datetime.fromisoformat, required=True, help="the time, in UTC"
    )
    rewind.add_argument("--output", help=_HELP["--output"])
    add_either_table(command(_clear, "--runs"))
    command(_mirror, "--table", "--store")
    command(_dedupe, "--store")
    command(_compact, "--store").add_argument(
        "--since", default="", help=_HELP["--since"]
    )
    command(_cluster, "--store").add_argument(
        "--buckets", type=int, help="default sorted ranges"
    )
    command(_archive, "--store", "--before")

    colocate = command(_colocate, "--store", "--name", "--location")
    colocate.add_argument(
        "--buckets", type=int, help="for a new table; default the shuffle partitions"
    )
    colocate.add_argument("--before", help=_HELP["--before"])

    profile = command(_profile, "--store")
    profile.add_argument(
        "--per",
        choices=profiles.PERIOD_PREFIX_LENGTHS,
        help="default all hours together",
    )
    profile.add_argument("--since", default="", help=_HELP["--since"])
    for name in ("--before", "--output"):
        profile.add_argument(name, help=_HELP[name])

    mail = command(_mail, "--store", "--host", "--sender", "--recipient")
    mail.add_argument("--port", type=int, default=Mailer.port)
    mail.add_argument("--hours", nargs="+", help="hour keys to send; default all")

    stream = command(_stream, "--landing", "--checkpoint", "--target")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--runs", help=f"{_HELP['--runs']}, for the snapshots stream")
    stream.add_argument(
        "--every", help='keep polling, such as "1 minute"; default stop when done'
    )
    stream.add_argument("--files-per-batch", type=int)
    add_thresholds(stream)

    query = command(_query, "--data")
    query.add_argument(
        "name", choices=find_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--output", help=_HELP["--output"])
    command(_list)
    return parser
