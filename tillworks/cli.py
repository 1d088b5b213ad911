"""Run the warehouse jobs, for a scheduler or by hand.

The exit status is 0 for success, 1 if the job failed or found failures, 2 for wrong arguments, and 3
if there is no demand history to forecast from, which trying again won't change.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.forecasting.design import MODES, ForecastSettings
from tillworks.functions.times import utc_now
from tillworks.models.demand import MIN_SALES_DAYS
from tillworks.models.registry import LAYERS, MODELS
from tillworks.plans import (
    build,
    forecast,
    nightly,
    order_batches,
    order_files,
    poll,
    schedule,
    sync,
    upkeep,
)
from tillworks.quality.suite import SUITE
from tillworks.reports import monitoring
from tillworks.reports.dashboards import REPORTS
from tillworks.schemas import FEED_PAGES, TableSpec
from tillworks.session import session_builder
from tillworks.sources.csv_files import read_csv_files
from tillworks.sources.feeds import FEEDS
from tillworks.streaming import feeds, orders
from tillworks.streaming.runner import Pace
from tillworks.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

SUCCEEDED, FAILED, NO_HISTORY = 0, 1, 3
MAX_DISPLAY_ROWS = 100
LAGGING_FEEDS = TableSpec("lagging_feeds")

STREAMS = {
    "order-sync": feeds.start_order_sync,
    "stock-levels": feeds.start_stock_levels,
    "sync-monitor": feeds.start_sync_monitor,
    "order-upsert": orders.start_order_upsert,
    "sales-daily": orders.start_sales_daily,
    "live-sales": orders.start_live_sales,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = spark or session_builder(f"tillworks {args.command}").getOrCreate()
    warehouse = Warehouse(
        spark, args.source, args.warehouse, min_sales_days=args.min_sales_days
    )
    try:
        return args.run(warehouse, args) or SUCCEEDED
    except (
        forecast.NoDemandHistory,
        forecast.TooFewForecasts,
        sync.SyncFailed,
    ) as error:
        log.error("%s: %s", type(error).__name__, error)
        return NO_HISTORY if isinstance(error, forecast.NoDemandHistory) else FAILED


def _nightly(warehouse: Warehouse, args: Namespace) -> int:
    """Load the order workbooks, rebuild all models and run the data checks."""
    run = nightly.run_nightly(
        warehouse, args.as_of, _files(warehouse, args), args.stop_at_failed_checks
    )
    return FAILED if args.stop_at_failed_checks and not run.checks.passed else SUCCEEDED


def _poll(warehouse: Warehouse, args: Namespace) -> None:
    """Sync the feeds, and rebuild the marts if anything changed."""
    poll.run_poll(warehouse, args.started_at, args.entities, args.branches)


def _schedule(warehouse: Warehouse, args: Namespace) -> int:
    """Run the poll, the nightly job and the weekly forecast in turn."""
    run = schedule.run_schedule(warehouse, args.started_at)
    _show("Jobs", run.outcomes)
    return FAILED if run.failed else SUCCEEDED


def _sync(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the landed feed records into the stored tables."""
    run = sync.sync_entities(
        warehouse, args.started_at, args.entities, args.branches, args.full_refresh
    )
    run.raise_if_any_failed()


def _load_files(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the order workbooks into the order table."""
    order_files.load_order_files(warehouse, _files(warehouse, args), reload=args.reload)


def _load_batches(warehouse: Warehouse, _: Namespace) -> None:
    """Merge the flat order batches into the order table."""
    order_batches.load_order_batches(warehouse)


def _first_load(warehouse: Warehouse, _: Namespace) -> None:
    """Fill a new warehouse's order table from all landed invoices and order slips."""
    sync.load_all_documents(warehouse)
    upkeep.run_maintenance(warehouse, all_days=True)


def _build(warehouse: Warehouse, args: Namespace) -> int:
    """Rebuild and publish models."""
    built = build.build_models(
        warehouse, args.as_of, args.select, args.exclude, args.stop_at_failed_checks
    )
    if built.published:
        _show("Control totals", built.control_totals())
    return FAILED if built.skipped else SUCCEEDED


def _check(warehouse: Warehouse, args: Namespace) -> int:
    """Run the data checks and publish their results."""
    return (
        SUCCEEDED
        if build.check_warehouse(warehouse, args.as_of, args.models).passed
        else FAILED
    )


def _forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Forecast every product's demand, store the run and rebuild the forecast mart."""
    forecast.run_weekly_forecast(warehouse, args.as_of, _settings(args), args.run_id)


def _advise(warehouse: Warehouse, args: Namespace) -> None:
    """Publish purchase advice from a fresh forecast."""
    forecast.publish_reorder_advice(warehouse, args.as_of, _settings(args))


def _holdout(warehouse: Warehouse, args: Namespace) -> None:
    """Test the demand model on the most recent days, which it isn't shown."""
    _show(
        "Holdout accuracy",
        forecast.publish_holdout(warehouse, args.as_of, _settings(args))[1],
    )


def _retire_runs(warehouse: Warehouse, args: Namespace) -> None:
    """Drop old forecast runs and their results."""
    _show("Forecast runs", forecast.retire_runs(warehouse, args.before))


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a stream, until it has caught up or for ever."""
    STREAMS[args.name](
        warehouse, Pace(args.every, args.files_per_batch)
    ).awaitTermination()


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Publish and show dashboard reports."""
    for name, rows in build.publish_reports(warehouse, args.as_of, args.only).items():
        _show(name, rows)


def _monitor(warehouse: Warehouse, args: Namespace) -> None:
    """Show how the feed syncs are doing, and publish the whole list of those that lag."""
    history = warehouse.stored("sync_history")
    _show("Last attempts", monitoring.last_syncs(history))
    _show("Upserted in the last hour", monitoring.upserted_last_hour(history, args.now))
    lagging = monitoring.lagging_feeds(
        history, warehouse.stored(FEED_PAGES.name), args.now
    )
    listed = Table(warehouse, LAGGING_FEEDS).replace(lagging, now=str(args.now))
    worst_first = listed.orderBy("last_synced_at", "source_system", "entity_name")
    _show(
        f"Lagging feeds, the worst first; all {listed.count()} are in the table {LAGGING_FEEDS.name}",
        worst_first,
    )
    _show(
        "Unreadable pages",
        sync.quarantined_pages(warehouse).groupBy("entity_name").count(),
    )


def _table(warehouse: Warehouse, args: Namespace) -> None:
    """Show the first rows of a stored or published table."""
    _show(args.name, warehouse.stored(args.name).filter(args.where))


def _upkeep(warehouse: Warehouse, args: Namespace) -> None:
    """Compact what the loads have changed, and list the superseded copies of earlier runs."""
    print(*upkeep.run_maintenance(warehouse, args.all_days).left, sep="\n")


def _files(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    return read_csv_files(warehouse.spark, args.files) if args.files else None


def _settings(args: Namespace) -> ForecastSettings:
    days = (args.horizon, args.train_window, args.min_history)
    return ForecastSettings(*days, args.interval_width, args.mode, tuple(args.products))


def _show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    common, dated, files, gated, syncing, fitting = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )

    def command(
        run: Callable, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=[common, *groups], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    some = {"nargs": "+", "default": ()}
    common.add_argument(
        "--source", required=True, help="folder with the landed input; it is only read"
    )
    common.add_argument(
        "--warehouse", required=True, help="folder that the jobs publish to"
    )
    common.add_argument(
        "--min-sales-days",
        type=int,
        default=MIN_SALES_DAYS,
        help="selling days to get a history",
    )
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="the day taken as today",
    )
    files.add_argument(
        "--files", help="folder of CSV files to load instead of the landed workbooks"
    )
    gated.add_argument(
        "--stop-at-failed-checks",
        action="store_true",
        help="skip the models behind a failed check",
    )
    syncing.add_argument("--entities", choices=FEEDS, **some)
    syncing.add_argument(
        "--branches",
        type=int,
        **some,
        help="take documents and stock of these branches only",
    )
    syncing.add_argument(
        "--started-at",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="the next mark",
    )
    usual = ForecastSettings()
    fitting.add_argument(
        "--horizon", type=int, default=usual.horizon_days, help="days to forecast"
    )
    fitting.add_argument(
        "--train-window",
        type=int,
        default=usual.train_window_days,
        help="days to learn from",
    )
    fitting.add_argument(
        "--min-history",
        type=int,
        default=usual.min_history_days,
        help="days that a product needs",
    )
    fitting.add_argument("--interval-width", type=float, default=usual.interval_width)
    fitting.add_argument("--mode", choices=MODES, default=usual.mode)
    fitting.add_argument("--products", **some, help="forecast these product codes only")

    command(_nightly, dated, files, gated)
    command(_poll, syncing)
    command(_forecast, dated, fitting).add_argument("--run-id")
    command(_schedule).add_argument(
        "--started-at", type=datetime.fromisoformat, default=utc_now()
    )
    command(_sync, syncing).add_argument(
        "--full-refresh", action="store_true", help="set the marks back a year"
    )
    command(_load_files, files).add_argument(
        "--reload", action="store_true", help="also take files loaded before"
    )
    command(_load_batches)
    command(_first_load)
    building = command(_build, dated, gated)
    for option in ("--select", "--exclude"):
        building.add_argument(
            option, choices=[*LAYERS, *MODELS], metavar="MODEL_OR_LAYER", **some
        )
    command(_check, dated).add_argument(
        "--models", choices=sorted({it.model for it in SUITE}), metavar="MODEL", **some
    )
    command(_advise, dated, fitting)
    command(_holdout, dated, fitting)
    command(_retire_runs).add_argument(
        "--before", type=datetime.fromisoformat, required=True
    )
    streaming = command(_stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every", help='keep running at this interval, such as "15 minutes"'
    )
    streaming.add_argument("--files-per-batch", type=int)
    command(_report, dated).add_argument(
        "--only", choices=REPORTS, metavar="REPORT", **some
    )
    command(_monitor).add_argument(
        "--now", type=datetime.fromisoformat, default=utc_now()
    )
    showing = command(_table)
    showing.add_argument("name")
    showing.add_argument("--where", default="true", help="a SQL condition on the rows")
    command(_upkeep).add_argument(
        "--all-days",
        action="store_true",
        help="also partition the source's tables by day",
    )
    return parser
