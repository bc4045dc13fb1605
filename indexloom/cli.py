"""Turn daily market bars into indicators, a warehouse and reports."""

import argparse
import datetime as dt
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from indexloom.operators.warehouse_audits import audit_stored_indicators
from indexloom.plans import loading, maintenance, publishing, stages
from indexloom.plans.chain import STAGES, Chain
from indexloom.plans.workspace import Workspace
from indexloom.runtime import build_session
from indexloom.sources.database import Database
from indexloom.sources.inputs import Inputs
from indexloom.sources.outputs import FORMAT_OPTIONS, OutputFolder
from indexloom.sources.partitioning import GRAIN_DAYS
from indexloom.sources.warehouse import Warehouse
from indexloom.streaming import feed, landing, monitors

# Each streaming job, with the static input tables that it needs.
STREAMS = {
    "bar-upserts": (feed.BarUpserts, []),
    "monthly-bars": (feed.MonthlyBars, ["universe"]),
    "feed-activity": (feed.FeedActivity, ["universe"]),
    "landed-lines": (landing.LandedLines, []),
    "indicators": (monitors.Indicators, []),
    "rsi-alerts": (monitors.RsiAlerts, ["index_dim"]),
    "drawdown-monitor": (monitors.DrawdownMonitor, []),
}

Options = argparse.Namespace


def chain(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Run the unfinished stages from vendor deliveries to the report, or one stage."""
    run = Chain(inputs, at, options.start, options.end, options.label)
    if options.stage:
        run.run_stage(options.stage)
    else:
        run.run()


def adopt(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Start the warehouse from existing tables, with the state and summary that batches keep up."""
    stored = inputs.indicators if options.stored_indicators else None
    loading.adopt(at.warehouse, inputs.index_dim, inputs.prices, stored, stored is None)
    maintenance.save_indicator_state(at.warehouse)
    maintenance.save_summary(at.warehouse)


def repair(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Write a price fact without its copies and orphans to the folder 'repaired'."""
    repaired = Warehouse(
        at.spark, f"{at.root}/repaired", options.grain, options.buckets
    ).prices
    maintenance.repair_prices(inputs.daily_ohlcv, inputs.index_dim, repaired, at.audit)


def register(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Give every series that has metadata an index in the warehouse."""
    loading.register_series(at.warehouse, inputs.series_metadata)


def append(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Add the newly landed days to the warehouse."""
    maintenance.append_new_days(at.warehouse, inputs.raw_bars, at.audit)


def merge(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Merge a landed batch into the warehouse, restating stored days and their indicators."""
    maintenance.merge_batch(at.warehouse, inputs.raw_bars, at.audit)


def readjust(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Rescale the stored histories whose ticker has had an adjustment since they were loaded."""
    maintenance.readjust_history(at.warehouse, inputs.vendor_bars, inputs.universe)


def audit(options: Options, inputs: Inputs, at: Workspace) -> None:
    """List the warehouse's stale, missing and orphaned indicator rows in the audit folder."""
    star = publishing.Star.stored(at.warehouse)
    findings = audit_stored_indicators(
        star.prices, star.indicators, at.warehouse.warm_up.read()
    )
    at.audit.write("stored_indicators", findings)


def analyses(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Publish all standing analyses, or the named ones."""
    names = options.only or tuple(publishing.ANALYSES)
    publishing.publish_analyses(
        publishing.Star.stored(at.warehouse), at.analyses, names
    )


def dashboard(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Refresh the datasets behind the dashboard."""
    star = publishing.Star.stored(at.warehouse)
    publishing.refresh_dashboard(
        star.indexes, star.prices, inputs.dashboard_views, at.dashboard
    )


def grids(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Publish every saved view's closes, correlations and monthly returns as wide Parquet grids."""
    star = publishing.Star.stored(at.warehouse)
    output = OutputFolder(at.spark, f"{at.root}/grids")
    publishing.publish_view_grids(
        star.indexes, star.prices, inputs.dashboard_views, output
    )


def export(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Add the warehouse's rows that a relational database lacks, over JDBC."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    publishing.export_warehouse(
        at.warehouse, Database(at.spark, options.url, properties)
    )


def sql(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Show the result of Spark SQL over indexes, daily_ohlcv and technical_indicators."""
    at.warehouse.create_views()
    at.spark.sql(options.statement).show(options.rows, truncate=False)


def query(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Store the result of a ready-made query over the input tables in the folder 'results'."""
    results = OutputFolder(at.spark, f"{at.root}/results", options.format)
    results.write(options.query.__name__, options.query(at.spark, inputs.folder))


def stream(options: Options, inputs: Inputs, at: Workspace) -> None:
    """Run a streaming job on the Parquet files that land in an inbox."""
    kind, static_tables = STREAMS[options.job]
    static = [getattr(inputs, table) for table in static_tables]
    accepted = inspect.signature(kind).parameters
    given = {
        name: value
        for name in ("grain", "buckets")
        if (value := getattr(options, name))
    }
    layout = {name: value for name, value in given.items() if name in accepted}
    job = kind(at.spark, f"{at.root}/streams/{options.job}", *static, **layout)
    if options.every:
        job.start(
            job.read_inbox(options.inbox), processingTime=options.every
        ).awaitTermination()
    else:
        job.catch_up(options.inbox)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("indexloom").setLevel(logging.INFO)
    spark = build_session()
    workspace = Workspace(
        spark, options.root, options.grain, options.buckets, options.format
    )
    options.command(
        options, Inputs(spark, options.inputs or f"{options.root}/inputs"), workspace
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="indexloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Options, Inputs, Workspace], None]) -> Callable:
        sub = commands.add_parser(command.__name__, help=command.__doc__)
        sub.set_defaults(command=command)
        sub.add_argument(
            "--root", required=True, help="the folder that everything is written to"
        )
        sub.add_argument(
            "--inputs", help="the folder of input tables; by default ROOT/inputs"
        )
        sub.add_argument(
            "--format", choices=FORMAT_OPTIONS, default="parquet", help="of results"
        )
        sub.add_argument(
            "--grain", choices=GRAIN_DAYS, help="of the partitions of a new table"
        )
        sub.add_argument("--buckets", type=int, help="in each period of a new table")
        return sub.add_argument

    option = add(chain)
    option("--stage", choices=STAGES, help="run only this stage")
    option("--start", type=dt.date.fromisoformat, default=stages.DEFAULT_START)
    option(
        "--end",
        type=dt.date.fromisoformat,
        default=stages.DEFAULT_END,
        help="not included",
    )
    option("--label", default="initial", help="names the run; a new label starts over")
    add(adopt)(
        "--stored-indicators", action="store_true", help="instead of deriving them"
    )
    for command in (repair, register, append, merge, readjust, audit, dashboard, grids):
        add(command)
    option = add(export)
    option("url")
    option(
        "--properties",
        type=Path,
        help="a JSON file with the login and other JDBC options",
    )
    add(analyses)("--only", action="append", choices=publishing.ANALYSES)
    option = add(sql)
    option("statement")
    option("--rows", type=int, default=20, help="how many rows to show")
    add(query)(
        "query", type=_find_query, help="MODULE.NAME, such as audits.stale_price_runs"
    )
    option = add(stream)
    option("job", choices=STREAMS)
    option("--inbox", required=True)
    option("--every", help="keep running at this interval, such as '1 minute'")
    return parser


def _find_query(name: str) -> Callable:
    try:
        return pkgutil.resolve_name("indexloom.queries.{}:{}".format(*name.split(".")))
    except (ImportError, AttributeError, IndexError) as error:
        raise argparse.ArgumentTypeError(
            f"no query {name!r} in indexloom.queries"
        ) from error
