"""The command line. All arguments are checked before Spark starts or anything is written."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillworks.model import TABLES, Shop
from tillworks.operators.periods import (
    ReportRequest,
    date_range_report,
    periodic_report,
)
from tillworks.operators.profiling import profile_export
from tillworks.plans.analyses import (
    sort_for_display,
    read_result,
    run_analyses,
    standard_analyses,
)
from tillworks.plans.audit import audit_edge_cases
from tillworks.plans.changes import compare_export, publish_with_restatement
from tillworks.plans.load import quarantine_summary
from tillworks.plans.mart import publish_order_line_mart
from tillworks.plans.merges import LiveOrders, LiveShop, OrderStatusHistory
from tillworks.plans.refresh import Workspace, full_refresh
from tillworks.plans.running_revenue import RunningRevenue
from tillworks.queries.catalog import QUERIES
from tillworks.runtime import scratch_scope
from tillworks.session import build_session
from tillworks.sources.csv_files import write_csv_export
from tillworks.sources.csv_reader import BrokenExport, read_csv_export
from tillworks.sources.parquet import read_shop, overwrite_table
from tillworks.sources.store import Store
from tillworks.streaming.feeds import FeedJob
from tillworks.streaming.orders import CustomerRisk, OrderState
from tillworks.streaming.quality import FeedQuality, OrphanItems
from tillworks.streaming.raw_orders import CleanOrders
from tillworks.streaming.revenue import CategoryRevenue, RegionRevenue, TopProducts

PREVIEW_ROWS = 20

Command = Callable[[SparkSession, argparse.Namespace], int]

_STORE_HELP = "a loaded store, or a folder with the four shop_*.parquet tables"
_SELF_CONTAINED_STREAMS = {
    "clean_orders": CleanOrders,
    "order_state": OrderState,
    "status_history": OrderStatusHistory,
    "feed_quality": FeedQuality,
    "region_revenue": RegionRevenue,
}
# The streams that start from the store or consult it, each with the part that it needs.
_STORE_STREAMS = {
    "live_orders": (LiveOrders, attrgetter("orders")),
    "live_shop": (LiveShop, lambda shop: shop),
    "running_revenue": (RunningRevenue, lambda shop: shop),
    "category_revenue": (CategoryRevenue, attrgetter("products")),
    "top_products": (TopProducts, attrgetter("products")),
    "orphan_items": (OrphanItems, attrgetter("orders")),
    "customer_risk": (CustomerRisk, attrgetter("orders")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if an analysis failed or an export was refused, else 0."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if (
        arguments.run is _stream
        and arguments.job in _STORE_STREAMS
        and not arguments.store
    ):
        parser.error(f"the stream {arguments.job} needs --store")
    spark = build_session()
    with scratch_scope(spark):
        try:
            return arguments.run(spark, arguments)
        except BrokenExport as refusal:
            print(refusal, file=sys.stderr)
            return 1


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Clean and load four raw CSV inputs, then store the analyses and an optional report."""
    workspace = Workspace(spark, arguments.output)
    done = full_refresh(
        workspace, arguments.input, arguments.as_of, arguments.report, arguments.resume
    )
    _show("Data quality", done.quality.counts)
    _show("Load", done.load)
    _show("Edge cases", done.audit)
    if done.report is not None:
        _show("Report", done.report)
    return _show_analyses(done.analyses, workspace.analyses_dir, arguments.preview)


def _clean(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Write the cleaned CSV files and the quality report."""
    report = Workspace(spark, arguments.output).clean(arguments.input)
    _show("Data quality", report.counts)
    return 0


def _load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load the files that `clean` wrote into the store."""
    workspace = Workspace(spark, arguments.output)
    if not arguments.all_or_nothing:
        _show("Load", workspace.load())
        _show(
            "Rejected rows",
            quarantine_summary(workspace.store.current()).orderBy("rank"),
        )
        return 0
    summary = workspace.load_all_or_nothing()
    _show("Load", summary)
    return 0 if summary.first().replaced else 1


def _profile(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Show the gaps, distinct values and most frequent value of each column of a raw export."""
    profile = profile_export(read_csv_export(spark, arguments.input))
    columns = sum(len(table.columns) for table in TABLES)
    _show("Profile", profile.orderBy("table_name", "column_name"), rows=columns)
    return 0


def _compare(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Store the rows that a raw export would add, change and drop, without loading it."""
    raw = read_csv_export(spark, arguments.input)
    shop = _open_shop(spark, arguments.store)
    changes = overwrite_table(
        compare_export(raw, shop), arguments.output, "row_changes"
    )
    _show(
        "Changes", changes.groupBy("table_name", "change").count().orderBy("table_name")
    )
    return 0


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load a raw export if it has no error, and store how it restates each month's revenue."""
    raw = read_csv_export(spark, arguments.input)
    workspace = Workspace(spark, arguments.output)
    months = publish_with_restatement(raw, workspace.store, workspace.quality_dir)
    months = overwrite_table(months, arguments.output, "restatement")
    _show("Restatement", months.orderBy(desc("order_month")))
    return (
        0 if spark.read.parquet(f"{workspace.quality_dir}/load_errors").isEmpty() else 1
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Answer an SQL query on the tables customers, products, orders and order_items of a store."""
    answer = Store(spark, arguments.store).sql(arguments.text)
    _show(
        "Answer",
        (
            overwrite_table(answer, arguments.output, "answer")
            if arguments.output
            else answer
        ),
    )
    return 0


def _analyses(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Store the sixteen standard analyses."""
    shop = _open_shop(spark, arguments.store)
    manifest = run_analyses(shop, arguments.output, standard_analyses(arguments.as_of))
    return _show_analyses(manifest, arguments.output, arguments.preview)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Show the report on a date range."""
    shop = _open_shop(spark, arguments.store)
    request = arguments.report
    _show("Report", date_range_report(shop, request))
    if arguments.by_period:
        periods = periodic_report(shop, request.period, (request.report_type,))
        _show("By period", periods.orderBy("period_start"), rows=request.period.days)
    return 0


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Store the ids of orphan lines, excessive discounts, zero quantities and future orders."""
    shop = _open_shop(spark, arguments.store)
    _show("Edge cases", audit_edge_cases(shop, arguments.output, arguments.as_of))
    return 0


def _export(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Write the four tables as CSV files."""
    write_csv_export(_open_shop(spark, arguments.store), arguments.output)
    return 0


def _mart(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Publish the wide table of order lines."""
    publish_order_line_mart(_open_shop(spark, arguments.store), arguments.output)
    return 0


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Keep a table up to date from arriving files."""
    job: FeedJob | CleanOrders
    if arguments.job in _STORE_STREAMS:
        job_type, needed_part = _STORE_STREAMS[arguments.job]
        job = job_type(
            spark, arguments.output, needed_part(_open_shop(spark, arguments.store))
        )
    else:
        job = _SELF_CONTAINED_STREAMS[arguments.job](spark, arguments.output)
    job.start(arguments.input, arguments.every).awaitTermination()
    _show(arguments.job, job.read())
    return 0


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a ready-made query on a folder of Parquet tables."""
    result = QUERIES[arguments.name](spark, arguments.input)
    if arguments.output:
        result = overwrite_table(result, arguments.output, arguments.name)
    _show(arguments.name, sort_for_display(arguments.name, result))
    return 0


def _open_shop(spark: SparkSession, folder: str) -> Shop:
    store = Store(spark, folder)
    return store.read() if store.is_loaded() else read_shop(spark, folder)


def _show(title: str, result: DataFrame, rows: int = PREVIEW_ROWS) -> None:
    print(title)
    result.show(rows, truncate=60)


def _show_analyses(manifest: DataFrame, folder: str, preview: bool) -> int:
    succeeded = col("error").isNull()
    if preview:
        for outcome in manifest.filter(succeeded).collect():
            _show(
                outcome.analysis,
                read_result(manifest.sparkSession, folder, outcome.analysis),
            )
    _show("Analyses", manifest)
    return 0 if manifest.filter(~succeeded).isEmpty() else 1


class _ReadReportRequest(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            setattr(namespace, self.dest, ReportRequest.parse(*values))
        except ValueError as problem:
            raise argparse.ArgumentError(self, str(problem)) from None


def _time_without_zone(text: str) -> datetime:
    try:
        time = datetime.fromisoformat(text)
    except ValueError as problem:
        raise argparse.ArgumentTypeError(str(problem)) from None
    if time.tzinfo is not None:
        raise argparse.ArgumentTypeError("the shop's times have no zone")
    return time


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Order analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    options = {
        "--input": {
            "required": True,
            "metavar": "FOLDER",
            "help": "where the input files are",
        },
        "--store": {"required": True, "metavar": "FOLDER", "help": _STORE_HELP},
        "--output": {
            "required": True,
            "metavar": "FOLDER",
            "help": "where the job writes",
        },
        "--as-of": {
            "type": _time_without_zone,
            "default": datetime.now(),
            "metavar": "TIME",
            "help": "what counts as now, like '2025-06-15 00:00:00'; by default the clock",
        },
        "--report": {
            "nargs": 3,
            "action": _ReadReportRequest,
            "metavar": ("TYPE", "START", "END"),
            "help": "daily, weekly or monthly, and the first and last day, like 2024-03-05",
        },
        "--preview": {
            "action": "store_true",
            "help": "show the first rows of each analysis",
        },
        "--resume": {
            "action": "store_true",
            "help": "reuse what a stopped run had cleaned",
        },
        "--by-period": {
            "action": "store_true",
            "help": "also show each day, week or month",
        },
        "--all-or-nothing": {
            "action": "store_true",
            "help": "refuse the load on any error",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "like '1 minute'; by default catch up and stop",
        },
    }

    def add(run: Command, *names: str, **required: bool) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option in names:
            argument = command.add_argument(option, **options[option])
            argument.required = required.get(argument.dest, argument.required)
        return command

    add(_refresh, "--input", "--output", "--as-of", "--report", "--preview", "--resume")
    add(_clean, "--input", "--output")
    add(_load, "--output", "--all-or-nothing")
    add(_profile, "--input")
    add(_compare, "--input", "--store", "--output")
    add(_publish, "--input", "--output")
    sql = add(_sql, "--output", output=False)
    sql.add_argument("--store", required=True, metavar="FOLDER", help="a loaded store")
    sql.add_argument("text", metavar="QUERY", help="a query in Spark's SQL")
    add(_analyses, "--store", "--output", "--as-of", "--preview")
    add(_report, "--store", "--report", "--by-period", report=True)
    add(_audit, "--store", "--output", "--as-of")
    add(_export, "--store", "--output")
    add(_mart, "--store", "--output")
    stream = add(_stream, "--input", "--output", "--store", "--every", store=False)
    stream.add_argument(
        "job", choices=sorted([*_SELF_CONTAINED_STREAMS, *_STORE_STREAMS])
    )
    query = add(_query, "--input", "--output", output=False)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    return parser
