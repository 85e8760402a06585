"""Command-line interface for maintaining and querying a cryptocurrency market-data warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from wickline.analytics.candles import default_symbol_map
from wickline.analytics.dashboard import CHART_DAYS, INDICATOR_DAYS
from wickline.functions.times import to_utc, add_days_clamped
from wickline.operators.profiling import control_totals
from wickline.plans.catalog import all_queries
from wickline.session import build_session
from wickline.sources.folders import HadoopDirectory
from wickline.sources.inputs import read_input, read_input_stream
from wickline.sources.payloads import LANDING_TABLES, Landing
from wickline.sources.tables import BUCKET_BYTES, Table
from wickline.streaming.candles import (
    VOLUME_ALERTS,
    start_candle_revisions_stream,
    start_volume_alerts_stream,
)
from wickline.streaming.quotes import (
    NAMED_QUOTES,
    QUOTE_BOARD,
    start_quote_enrichment_stream,
    start_price_panes_stream,
    start_latest_quotes_stream,
    price_ranges,
)
from wickline.streaming.refresh import start_landing_stream
from wickline.streaming.uptime import start_uptime_stream, uptime_sessions
from wickline.warehouse.indicators import upsert_indicators
from wickline.warehouse.loads import replace_reports
from wickline.warehouse.lookups import get_coin_history
from wickline.warehouse.migration import REQUIRED, dumped_rows, export_dump, import_dump
from wickline.warehouse.onboarding import onboard
from wickline.warehouse.refresh import STAGES, RunStopped, rebuild, refresh
from wickline.warehouse.repairs import correct_clock_shifts
from wickline.warehouse.store import Warehouse
from wickline.warehouse.verification import verify
from wickline.warehouse.views import PANELS, Dashboard, read_report_rows
from wickline.warehouse.watchlist import publish

STREAM_NAMES = (
    "landing",
    "candle_revisions",
    "volume_alerts",
    "named_quotes",
    "quote_board",
    "price_panes",
    "uptime",
)

parse_coin_list = partial(str.split, sep=",")

# Options of the ``query`` command that are forwarded to the queries that accept them.
QUERY_OPTIONS = {
    "as_of": (datetime.fromisoformat, "the report time"),
    "today": (date.fromisoformat, "the last day of charts and profiles"),
    "first_day": (date.fromisoformat, "the first day to forecast"),
    "coins": (parse_coin_list, "the coin ids to cover, separated by commas"),
    "days": (int, "the days of candles to cover"),
    "out_dir": (str, "where to keep the tables that the query stores"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    arguments.run(arguments)


def run_refresh(arguments: argparse.Namespace) -> None:
    """Ingest landed API responses and refresh every warehouse table."""
    warehouse = _open_warehouse(arguments)
    options = {
        "run_id": arguments.run_id,
        "stop_after": arguments.stop_after,
        "history_dir": arguments.history,
    }
    if arguments.default_pairs:
        options["symbol_map"] = default_symbol_map(warehouse.spark)
    try:
        print(refresh(warehouse, arguments.input, arguments.as_of, **options))
    except RunStopped as exc:
        raise SystemExit(str(exc)) from None


def run_rebuild(arguments: argparse.Namespace) -> None:
    """Rebuild the derived tables from the warehouse's raw logs."""
    warehouse = _open_warehouse(arguments)
    if not any(log.ledger.batches() for log in warehouse.logs):
        raise SystemExit(f"{warehouse.root} has no raw logs to rebuild from")
    log_dfs = (log.read() for log in warehouse.logs)
    rebuild(
        warehouse,
        *log_dfs,
        arguments.as_of,
        _read_bar_history(arguments),
        _read_symbol_map(arguments),
    )


def run_verify(arguments: argparse.Namespace) -> None:
    """Summarize what a rebuild would update, insert or delete per table and coin, and save the affected keys."""
    summary_df = verify(
        _open_existing_warehouse(arguments),
        arguments.findings,
        _read_bar_history(arguments),
        _read_symbol_map(arguments),
    )
    _output_result(summary_df, arguments)


def run_repair(arguments: argparse.Namespace) -> None:
    """Convert candle timestamps recorded in a collector's local time to UTC and correct the downstream tables."""
    offset = timedelta(minutes=arguments.offset_minutes)
    _output_result(
        correct_clock_shifts(
            _open_existing_warehouse(arguments), offset, arguments.as_of
        ),
        arguments,
    )


def run_reports(arguments: argparse.Namespace) -> None:
    """Republish both reports atomically."""
    warehouse = _open_existing_warehouse(arguments)
    replace_reports(warehouse, arguments.as_of)
    _output_result(read_report_rows(warehouse), arguments)


def run_lookup(arguments: argparse.Namespace) -> None:
    """Fetch one coin's rows for a time range from the raw, staging and daily tables."""
    history = get_coin_history(
        _open_existing_warehouse(arguments),
        arguments.coin,
        arguments.start,
        arguments.end,
    )
    _output_results(history, arguments)


def run_import(arguments: argparse.Namespace) -> None:
    """Initialize a warehouse from a database text dump and report control totals for the imported tables."""
    warehouse = _open_warehouse(arguments)
    import_dump(warehouse, arguments.dump)
    _output_results(
        {name: control_totals(dumped_rows(warehouse, name)) for name in REQUIRED},
        arguments,
    )


def run_export(arguments: argparse.Namespace) -> None:
    """Export the warehouse tables as a text dump that a database can load."""
    warehouse = _open_existing_warehouse(arguments)
    export_dump(
        {name: dumped_rows(warehouse, name) for name in REQUIRED}, arguments.dump
    )


def run_onboard(arguments: argparse.Namespace) -> None:
    """Reassign history stored under the names of newly configured trading pairs to their coins."""
    moves_df = onboard(
        _open_existing_warehouse(arguments),
        _read_symbol_map(arguments),
        arguments.as_of,
    )
    _output_result(moves_df, arguments)


def run_compact(arguments: argparse.Namespace) -> None:
    """Compact raw log batches into large files and print the directories that can then be deleted."""
    warehouse = _open_existing_warehouse(arguments)
    for log in (*warehouse.logs, warehouse.raw_metadata):
        for obsolete_dir in log.compact():
            print(obsolete_dir)


def run_split(arguments: argparse.Namespace) -> None:
    """Split oversized buckets and print the new bucket count for each affected period."""
    for table, bucket_counts in (
        _open_existing_warehouse(arguments)
        .split_buckets(arguments.bucket_bytes)
        .items()
    ):
        for period, num_buckets in sorted(bucket_counts.items()):
            print(table, period, num_buckets)


def run_publish(arguments: argparse.Namespace) -> None:
    """Publish price and technical indicator series for the selected coins."""
    warehouse = _open_existing_warehouse(arguments)
    today = to_utc(arguments.as_of).date()
    candles_df = warehouse.stg_ohlcv.read_between(
        add_days_clamped(today, -arguments.days)
    )
    indicators_df = warehouse.agg_daily.read_between(
        add_days_clamped(today, -INDICATOR_DAYS)
    )
    _output_result(
        publish(
            candles_df,
            indicators_df,
            arguments.to,
            arguments.coins,
            arguments.as_of,
            arguments.days,
        ),
        arguments,
    )


def run_indicators(arguments: argparse.Namespace) -> None:
    """Recompute all indicators and upsert them into the indicator table."""
    warehouse = _open_warehouse(arguments)
    if arguments.input:
        bars_df = read_input(warehouse.spark, arguments.input, "bar_history")
    else:
        bars_df = warehouse.fact_prices.read()
    upsert_indicators(warehouse, bars_df)


def run_stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job on a trigger interval, or until all available input is processed."""
    warehouse = _open_warehouse(arguments)
    trigger_interval = arguments.every

    def read_stream(table: str) -> DataFrame:
        return read_input_stream(
            warehouse.spark, arguments.input, table, arguments.max_files
        )

    root = warehouse.root
    load_symbol_map = partial(_read_symbol_map, arguments)
    jobs = {
        "landing": lambda: start_landing_stream(
            Landing(*map(read_stream, LANDING_TABLES)),
            load_symbol_map,
            warehouse,
            trigger_interval,
        ),
        "candle_revisions": lambda: start_candle_revisions_stream(
            read_stream("raw_ohlcv"), warehouse, trigger_interval
        ),
        "volume_alerts": lambda: start_volume_alerts_stream(
            read_stream("raw_ohlcv"), warehouse, trigger_interval
        ),
        "named_quotes": lambda: start_quote_enrichment_stream(
            read_stream("spot_payloads"),
            read_stream("metadata_payloads"),
            root,
            trigger_interval,
        ),
        "quote_board": lambda: start_latest_quotes_stream(
            read_stream("raw_prices"), root, trigger_interval
        ),
        "price_panes": lambda: start_price_panes_stream(
            read_stream("raw_prices"), root, trigger_interval
        ),
        "uptime": lambda: start_uptime_stream(
            read_stream("run_log"), root, trigger_interval
        ),
    }
    jobs[arguments.job]().awaitTermination()


def run_panel(arguments: argparse.Namespace) -> None:
    """Read one dashboard panel from the warehouse."""
    dashboard = Dashboard(
        _open_existing_warehouse(arguments),
        arguments.as_of,
        arguments.coins,
        arguments.days,
    )
    _output_result(getattr(dashboard, arguments.name)(), arguments)


def run_sql(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables and streaming output tables."""
    warehouse = _open_existing_warehouse(arguments)
    spark, root = warehouse.spark, warehouse.root
    warehouse.create_views()
    for layout in (VOLUME_ALERTS, NAMED_QUOTES, QUOTE_BOARD):
        Table(spark, root, layout).read().createOrReplaceTempView(layout.name)
    price_ranges(spark, root).createOrReplaceTempView("price_ranges")
    uptime_sessions(spark, root).createOrReplaceTempView("uptime_sessions")
    _output_result(spark.sql(arguments.statement), arguments)


def run_query(arguments: argparse.Namespace) -> None:
    """Run a predefined query against a directory of input tables."""
    query = all_queries()[arguments.name]
    options = {
        name: getattr(arguments, name)
        for name in QUERY_OPTIONS
        if getattr(arguments, name)
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{arguments.name} does not take {', '.join(sorted(unsupported_options))}"
        )
    _output_result(query(build_session(), arguments.input, **options), arguments)


def run_list(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _open_existing_warehouse(arguments: argparse.Namespace) -> Warehouse:
    warehouse = _open_warehouse(arguments)
    if not HadoopDirectory(warehouse.spark, warehouse.root).names():
        raise SystemExit(f"there is no warehouse at {warehouse.root}")
    return warehouse


def _read_bar_history(arguments: argparse.Namespace) -> DataFrame | None:
    return (
        read_input(build_session(), arguments.history, "bar_history")
        if arguments.history
        else None
    )


def _read_symbol_map(arguments: argparse.Namespace) -> DataFrame | None:
    if arguments.default_pairs:
        return default_symbol_map(build_session())
    return (
        read_input(build_session(), arguments.input, "symbol_map")
        if arguments.input
        else None
    )


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.show, truncate=False)


def _output_results(
    results: Mapping[str, DataFrame], arguments: argparse.Namespace
) -> None:
    for name, df in results.items():
        print(name)
        _output_result(
            df,
            argparse.Namespace(
                save=arguments.save and f"{arguments.save}/{name}", show=arguments.show
            ),
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    input_args, warehouse_args, as_of_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_args.add_argument("--input", required=True, help="the folder of input tables")
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    as_of_args.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the report time (default: now)",
    )
    output_args.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--show", type=int, default=20, help="otherwise, how many rows to print"
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_default_pairs_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--default-pairs",
            action="store_true",
            help="use the built-in lookup of five pairs",
        )

    def add_symbol_map_options(
        subparser: argparse.ArgumentParser, required: bool
    ) -> None:
        group = subparser.add_mutually_exclusive_group(required=required)
        group.add_argument("--input", help="use the symbol_map of this folder")
        add_default_pairs_option(group)

    refresh_parser = add_command(
        "refresh", run_refresh, input_args, warehouse_args, as_of_args
    )
    add_default_pairs_option(refresh_parser)
    refresh_parser.add_argument(
        "--run-id", help="name the run, or resume the one of this name"
    )
    refresh_parser.add_argument(
        "--stop-after", choices=STAGES, help="stop, as a failed run, after this stage"
    )
    refresh_parser.add_argument(
        "--history",
        help="start a new warehouse from the raw logs and bars in this folder",
    )

    verify_parser = add_command("verify", run_verify, warehouse_args, output_args)
    verify_parser.add_argument(
        "--findings", required=True, help="the folder for the table of findings"
    )
    for command_parser in (
        add_command("rebuild", run_rebuild, warehouse_args, as_of_args),
        verify_parser,
    ):
        command_parser.add_argument(
            "--history",
            help="keep the bar_history of this folder where the candle log has no bars",
        )
        add_symbol_map_options(command_parser, required=False)
    add_symbol_map_options(
        add_command("onboard", run_onboard, warehouse_args, as_of_args, output_args),
        required=True,
    )
    add_command("compact", run_compact, warehouse_args)
    split_parser = add_command("split-buckets", run_split, warehouse_args)
    split_parser.add_argument(
        "--bucket-bytes",
        type=int,
        default=BUCKET_BYTES,
        help="the greatest mean size of a bucket",
    )
    add_command("reports", run_reports, warehouse_args, as_of_args, output_args)
    repair_parser = add_command(
        "repair-clocks", run_repair, warehouse_args, as_of_args, output_args
    )
    repair_parser.add_argument(
        "--offset-minutes",
        type=int,
        required=True,
        help="how far that local time is ahead of UTC",
    )
    for dump_parser in (
        add_command("import", run_import, warehouse_args, output_args),
        add_command("export", run_export, warehouse_args),
    ):
        dump_parser.add_argument(
            "--dump",
            required=True,
            help="the folder with a file or folder for each table",
        )

    lookup_parser = add_command("lookup", run_lookup, warehouse_args, output_args)
    lookup_parser.add_argument("coin", help="the coin id")
    lookup_parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="the first time to include",
    )
    lookup_parser.add_argument(
        "--end",
        type=datetime.fromisoformat,
        required=True,
        help="the first time to leave out",
    )

    indicators_parser = add_command("indicators", run_indicators, warehouse_args)
    indicators_parser.add_argument(
        "--input", help="read the bar_history of this folder instead of the stored bars"
    )

    stream_parser = add_command("stream", run_stream, input_args, warehouse_args)
    stream_parser.add_argument("job", choices=STREAM_NAMES)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch at this interval, such as '1 hour'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files of a table to take in one batch"
    )
    add_default_pairs_option(stream_parser)

    panel_parser = add_command(
        "panel", run_panel, warehouse_args, as_of_args, output_args
    )
    panel_parser.add_argument("name", choices=PANELS)
    panel_parser.add_argument(
        "--coins",
        type=parse_coin_list,
        default=(),
        help="show only these coin ids, separated by commas",
    )
    panel_parser.add_argument(
        "--days",
        type=int,
        help="the span of the charts (default: 7 for candles, 30 for indicators)",
    )

    publish_parser = add_command(
        "publish", run_publish, warehouse_args, as_of_args, output_args
    )
    publish_parser.add_argument(
        "--to", required=True, help="the folder of the publication"
    )
    publish_parser.add_argument(
        "--coins",
        type=parse_coin_list,
        required=True,
        help="the coin ids, separated by commas",
    )
    publish_parser.add_argument(
        "--days", type=int, default=CHART_DAYS, help="the days of candles (default: 7)"
    )

    add_command("sql", run_sql, warehouse_args, output_args).add_argument("statement")

    query_parser = add_command("query", run_query, input_args, output_args)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    for name, (arg_type, help_text) in QUERY_OPTIONS.items():
        query_parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )

    add_command("list", run_list)
    return parser
