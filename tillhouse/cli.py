"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillhouse import queries
from tillhouse.jobs import full_refresh, intake
from tillhouse.jobs.append import append_to_mart
from tillhouse.jobs.cycle import run_cycle
from tillhouse.jobs.dashboard import refresh_dashboard
from tillhouse.jobs.load import TooManyDeletions, load
from tillhouse.jobs.profile import run_profiles
from tillhouse.jobs.quality import quality_report
from tillhouse.plans.dashboard import Filters
from tillhouse.plans.reconciliation import UnresolvedReferences
from tillhouse.plans.requests import DEFAULT_RECENT_ORDERS, get_recent_orders
from tillhouse.session import build_session
from tillhouse.sources.csv_files import MalformedSnapshot
from tillhouse.sources.delivery import CURRENT, REQUEST_SCHEMA, read_delivery
from tillhouse.sources.landing_folder import watch_folder
from tillhouse.sources.order_files import watch_order_files
from tillhouse.streaming.order_files import check_order_files, land_order_files
from tillhouse.streaming.requests import sync_orders
from tillhouse.warehouse.catalog import register_views
from tillhouse.warehouse.store import (
    ConcurrentPublication,
    ConstraintViolation,
    Warehouse,
)
from tillhouse.warehouse.tables import LAYERS, PROFILES, WEB_ORDERS

Arguments = argparse.Namespace
MAX_DISPLAY_ROWS = 200
MAX_DISPLAY_FAILURES = 5
HANDLED_ERRORS = (
    ConcurrentPublication,
    ConstraintViolation,
    FileNotFoundError,
    MalformedSnapshot,
    TooManyDeletions,
    UnresolvedReferences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillhouse").setLevel(
        logging.INFO if arguments.verbose else logging.WARNING
    )
    try:
        arguments.run(build_session(), arguments)
    except HANDLED_ERRORS as exc:
        raise SystemExit(f"Refused: {exc}") from exc


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Bring all tables up to date with a source folder."""
    report = load(
        read_delivery(spark, arguments.sources, arguments.snapshot),
        Warehouse(spark, arguments.warehouse),
        strict=arguments.strict,
        open_intake=arguments.open_intake,
        max_deleted_share=arguments.max_deleted_share,
    )
    print(report)


def _full_refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the raw snapshots and the mart, with new keys and lighter cleaning."""
    delivery = read_delivery(spark, arguments.sources, arguments.snapshot)
    refresh_args = (Warehouse(spark, arguments.warehouse), arguments.strict)
    print(
        "customers:",
        full_refresh.refresh_customers(delivery.customers, *refresh_args).counts,
    )
    print(
        "products:",
        full_refresh.refresh_products(delivery.products, *refresh_args).counts,
    )
    print("orders:", full_refresh.refresh_orders(delivery.orders, *refresh_args).counts)


def _append(spark: SparkSession, arguments: Arguments) -> None:
    """Append rows from a source folder to the mart, rejecting those that violate a constraint."""
    delivery = read_delivery(spark, arguments.sources, arguments.snapshot)
    outcomes_df = append_to_mart(
        delivery, _open_existing_warehouse(spark, arguments), arguments.strict
    )
    _show(
        outcomes_df.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def _cycle(spark: SparkSession, arguments: Arguments) -> None:
    """Load, validate and profile the tables, then refresh the dashboard."""
    delivery = read_delivery(spark, arguments.sources, arguments.snapshot)
    run_date = arguments.run_date
    summary = run_cycle(
        run_date.isoformat(), delivery, Warehouse(spark, arguments.warehouse), run_date
    )
    print("\n".join(f"{metric}: {value}" for metric, value in summary.items()))


def _quality(spark: SparkSession, arguments: Arguments) -> None:
    """Check the stored tables against the quality rules."""
    warehouse = _open_existing_warehouse(spark, arguments)
    report = quality_report(warehouse.state(), arguments.layers, arguments.run_date)
    results_df = (
        report.publish(warehouse)
        .filter("NOT advisory")
        .selectExpr(
            "table_name",
            "rule",
            "if(success, 'pass', 'FAIL') AS result",
            "unexpected_count",
            "round(unexpected_percent, 2) AS percent",
            f"slice(failing_values.value, 1, {MAX_DISPLAY_FAILURES}) AS first_failures",
        )
    )
    _show(results_df.orderBy("table_name", "rule"))


def _profile(spark: SparkSession, arguments: Arguments) -> None:
    """Profile the stored tables."""
    warehouse = _open_existing_warehouse(spark, arguments)
    overview_df = run_profiles(warehouse, arguments.layers, detailed=arguments.detailed)
    _show(overview_df.orderBy("table_name"))
    profiles_df = warehouse.read(PROFILES).join(overview_df, "table_name", "left_semi")
    column_stats_df = profiles_df.selectExpr(
        "table_name", "inline(columns)"
    ).selectExpr(
        *(
            "table_name",
            "column_name",
            "data_type",
            "missing_count",
            "min_value",
            "max_value",
        ),
        "round(mean, 2) AS mean",
        "top_values.value AS top_values",
        "alerts.alert AS alerts",
    )
    _show(column_stats_df.orderBy("table_name", "column_name"))


def _dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the dashboard tiles."""
    dimension_filters = (arguments.channels, arguments.categories, arguments.countries)
    filters = Filters(arguments.first_day, arguments.last_day, *dimension_filters)
    _show(
        refresh_dashboard(_open_existing_warehouse(spark, arguments), filters).orderBy(
            "tile", "label"
        )
    )


def _register(spark: SparkSession, arguments: Arguments) -> None:
    """Register the order requests in a file or folder."""
    warehouse = _open_existing_warehouse(spark, arguments)
    source = (arguments.requests, arguments.format)
    if arguments.watch:
        sync_orders(
            watch_folder(spark, *source, REQUEST_SCHEMA), warehouse
        ).awaitTermination()
    else:
        print(
            intake.register_orders(spark.read.load(*source, REQUEST_SCHEMA), warehouse)
        )


def _recent(spark: SparkSession, arguments: Arguments) -> None:
    """Show the most recently stored web orders."""
    _show(
        get_recent_orders(
            _open_existing_warehouse(spark, arguments).read(WEB_ORDERS), arguments.limit
        )
    )


def _watch_files(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest and validate order CSV files as they arrive in a landing folder."""
    for job in (land_order_files, check_order_files):
        job(
            watch_order_files(spark, arguments.landing),
            Warehouse(spark, arguments.warehouse),
        )
    spark.streams.awaitAnyTermination()


def _tables(spark: SparkSession, arguments: Arguments) -> None:
    """List the published tables."""
    state = _open_existing_warehouse(spark, arguments).state()
    print("\n".join(f"{name}: {state.row_count(name)} rows" for name in state.tables))


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Register the published tables as views in the catalog and run a SQL statement."""
    register_views(_open_existing_warehouse(spark, arguments).state())
    _show(spark.sql(arguments.statement))


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined query against a source folder."""
    query = queries.catalogue()[arguments.name]
    run_date = arguments.run_date
    time_params = {"run_date": run_date, "run_time": datetime.combine(run_date, time())}
    accepted_params = time_params.keys() & inspect.signature(query).parameters.keys()
    result_df = query(
        spark,
        arguments.sources,
        **{name: time_params[name] for name in accepted_params},
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        _show(result_df)


def _open_existing_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, arguments.warehouse)
    if not warehouse.state().number:
        raise SystemExit(
            f"Nothing is published at {arguments.warehouse}; load it first."
        )
    return warehouse


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="A retail order warehouse on Spark."
    )
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log the steps of a job"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    load_parser = add_command("load", _load, "sources", "warehouse")
    load_parser.add_argument(
        "--open-intake", action="store_true", help="take over the web order store"
    )
    load_parser.add_argument(
        "--max-deleted-share",
        type=float,
        default=1.0,
        help="refuse to delete more of a table",
    )
    refresh_parser = add_command("full-refresh", _full_refresh, "sources", "warehouse")
    append_parser = add_command("append", _append, "sources", "warehouse")
    cycle_parser = add_command("cycle", _cycle, "sources", "warehouse")
    quality_parser = add_command("quality", _quality, "warehouse")
    profile_parser = add_command("profile", _profile, "warehouse")
    profile_parser.add_argument(
        "--detailed", action="store_true", help="add quantiles and histograms"
    )
    for job_parser in (load_parser, refresh_parser, append_parser, cycle_parser):
        job_parser.add_argument(
            "--snapshot", default=CURRENT, help="the suffix of the snapshot files"
        )
    for job_parser in (load_parser, refresh_parser, append_parser):
        job_parser.add_argument(
            "--strict", action="store_true", help="fail on rows that cannot be loaded"
        )
    for job_parser in (cycle_parser, quality_parser):
        job_parser.add_argument(
            "--run-date", type=date.fromisoformat, default=date.today()
        )
    for job_parser in (quality_parser, profile_parser):
        job_parser.add_argument("--layers", nargs="+", choices=LAYERS, default=())

    dashboard_parser = add_command("dashboard", _dashboard, "warehouse")
    for date_option in ("--first-day", "--last-day"):
        dashboard_parser.add_argument(date_option, type=date.fromisoformat)
    for dimension_option in ("--channels", "--categories", "--countries"):
        dashboard_parser.add_argument(dimension_option, nargs="+")

    register_parser = add_command("register", _register, "requests", "warehouse")
    register_parser.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )
    register_parser.add_argument(
        "--watch", action="store_true", help="keep taking in new files"
    )
    recent_parser = add_command("recent", _recent, "warehouse")
    recent_parser.add_argument("--limit", type=int, default=DEFAULT_RECENT_ORDERS)
    add_command("watch-files", _watch_files, "landing", "warehouse")
    add_command("tables", _tables, "warehouse")
    add_command("sql", _sql, "warehouse", "statement")

    query_parser = add_command("query", _query, "sources")
    query_parser.add_argument(
        "name", choices=queries.catalogue(), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser
