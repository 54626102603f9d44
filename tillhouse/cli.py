"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import LoadRefusedError, TillhouseError
from tillhouse.feeds.rules import ReadingRules
from tillhouse.feeds.screening import screen
from tillhouse.functions.text import NULL_MARKERS
from tillhouse.operators.constraints import constraint_report
from tillhouse.plans import load, refresh
from tillhouse.plans.consolidate import consolidate as consolidate_sources
from tillhouse.plans.history import (
    CUSTOMER_HISTORY,
    VERSIONED_SALES,
    write_customer_history,
)
from tillhouse.plans.release import release_quarantine
from tillhouse.plans.report_run import write_listings, write_reports
from tillhouse.plans.restate import apply_late_lines
from tillhouse.reports.catalog import DEFAULT_PRODUCT, LISTINGS, business_reports
from tillhouse.reports.sales import WarehouseSales
from tillhouse.session import build_session
from tillhouse.sources.csv_export import check_files, read_feeds
from tillhouse.sources.csv_folder import read_csv_chunks
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.store import Store
from tillhouse.streaming.batches import StreamOptions
from tillhouse.streaming.landing import JOBS, start_table_stream

_OPTIONS = {
    "store": {"required": True, "help": "location of the store"},
    "export": {"required": True, "help": "folder of the CSV export"},
    "output": {"required": True, "help": "location for what is written"},
    "quarantine": {
        "action": "store_true",
        "help": "set bad rows aside instead of failing",
    },
    "free_form_dates": {
        "action": "store_true",
        "help": "also read dates like '5 January 2026'",
    },
    "missing_words": {
        "nargs": "*",
        "default": NULL_MARKERS,
        "help": "the words for no value",
    },
    "delivery": {"required": True, "help": "data folder with the landed feed_ tables"},
    "database": {"required": True, "help": "data folder with the db_ tables"},
    "listing": {"required": True, "choices": list(LISTINGS)},
    "only": {"nargs": "+", "choices": list(LISTINGS), "default": list(LISTINGS)},
    "run_id": {
        "help": "name of the run, so that a retry does not repeat finished work"
    },
    "reinvoice": {"action": "store_true", "help": "derive the invoices anew as well"},
    "name": {
        "required": True,
        "choices": sorted(business_reports()),
        "metavar": "REPORT",
    },
    "product": {"default": DEFAULT_PRODUCT, "help": "the product of product_demand"},
    "table": {"required": True, "choices": sorted(JOBS)},
    "landing": {
        "required": True,
        "help": "folder in which files land, one subfolder per input",
    },
    "interval": {
        "help": "time between batches, such as '5 minutes'; without it, catch up and end"
    },
    "query": {"required": True, "help": "Spark SQL over the tables of the store"},
}


def create(spark: SparkSession, store: str) -> dict:
    """Create any tables missing from the store."""
    return {"created": refresh.create_tables(Store(spark, store))}


def check_export(spark: SparkSession, export: str) -> DataFrame:
    """Show the header and shape of each file in a CSV export, listing unloadable files first."""
    return check_files(read_csv_chunks(spark, export)).orderBy("loadable", "file_path")


def reload(
    spark: SparkSession,
    export: str,
    store: str,
    quarantine: bool,
    missing_words: Sequence[str],
    free_form_dates: bool,
    run_id: str | None,
) -> dict:
    """Overwrite all tables with the contents of a CSV export."""
    options = {
        "quarantine": quarantine,
        "rules": ReadingRules(missing_words, free_form_dates),
    }
    result = load.reload_from_csv(export, Store(spark, store), run_id=run_id, **options)
    return {"rows": result.row_counts, "rejected": result.rejected}


def append(
    spark: SparkSession,
    export: str,
    store: str,
    missing_words: Sequence[str],
    free_form_dates: bool,
    run_id: str | None,
) -> dict:
    """Append a CSV export to the existing tables."""
    rules = ReadingRules(missing_words, free_form_dates)
    feeds = read_feeds(read_csv_chunks(spark, export), missing_words)
    result = load.append_delivery(
        feeds, Store(spark, store), rules=rules, run_id=run_id
    )
    return {"rows": result.row_counts, "rejected": result.rejected}


def consolidate(
    spark: SparkSession, export: str, delivery: str, database: str, store: str
) -> dict:
    """Overwrite all tables from the CSV, API and SQL sources, recording each sale's source."""
    return consolidate_sources(
        Store(spark, store),
        csv=read_feeds(read_csv_chunks(spark, export)),
        api=DataFolder(spark, delivery).feeds(),
        sql=DataFolder(spark, database).tables(),
    ).row_counts


def release(spark: SparkSession, export: str, store: str) -> dict:
    """Release quarantined rows whose missing customers and products are in a CSV export."""
    feeds = read_feeds(read_csv_chunks(spark, export))
    parent_names = ("customers", "products")
    screening = screen({name: feeds[name] for name in parent_names})
    return release_quarantine(
        Store(spark, store), *map(screening.accepted, parent_names)
    )


def customer_history(spark: SparkSession, delivery: str, store: str) -> dict:
    """Write the customer version history and link each sale to the version in effect at the time."""
    raw_customers_df = DataFolder(spark, delivery).feed("customers")
    snapshot = write_customer_history(raw_customers_df, Store(spark, store))
    return snapshot.row_counts([CUSTOMER_HISTORY, VERSIONED_SALES])


def late_lines(
    spark: SparkSession, export: str, store: str, run_id: str | None
) -> DataFrame:
    """Apply late-arriving order lines from a CSV export to stored orders, invoices and sales."""
    lines_df = read_feeds(read_csv_chunks(spark, export))["order_details"]
    return apply_late_lines(lines_df, Store(spark, store), run_id=run_id)


def refresh_warehouse(spark: SparkSession, store: str, reinvoice: bool) -> dict:
    """Merge the dimensions and rebuild the sales fact table."""
    return {
        "fact_sales": refresh.refresh_warehouse(
            Store(spark, store), reinvoice=reinvoice
        )
    }


def stream(
    spark: SparkSession, table: str, landing: str, store: str, interval: str | None
) -> dict:
    """Update a table by streaming files from a landing zone."""
    target = Store(spark, store)
    start_table_stream(
        table, landing, target, StreamOptions(interval)
    ).awaitTermination()
    return target.snapshot().row_counts([table])


def verify(spark: SparkSession, store: str) -> dict:
    """Check all table constraints and fail if any is violated."""
    checks = constraint_report(Store(spark, store).snapshot()).collect()
    if failures := [" ".join(map(str, check)) for check in checks if check.violations]:
        raise TillhouseError(f"broken constraints: {'; '.join(failures)}")
    return {"constraints_checked": len(checks)}


def report(spark: SparkSession, store: str, name: str, product: str) -> DataFrame:
    """Show one business report."""
    return business_reports(product)[name](
        WarehouseSales(Store(spark, store).snapshot())
    )


def reports(spark: SparkSession, store: str, output: str, product: str) -> dict:
    """Write all business reports."""
    return write_reports(Store(spark, store), output, product)


def listing(spark: SparkSession, store: str, listing: str) -> DataFrame:
    """Show one load verification listing."""
    return LISTINGS[listing](Store(spark, store).snapshot())


def listings(spark: SparkSession, store: str, output: str, only: Sequence[str]) -> dict:
    """Write all or selected load verification listings."""
    return write_listings(Store(spark, store), output, only)


def sql(spark: SparkSession, store: str, query: str) -> DataFrame:
    """Run a SQL query against the store's tables and show the result."""
    Store(spark, store).snapshot().create_views()
    return spark.sql(query)


_COMMANDS: tuple[Callable, ...] = (
    create,
    check_export,
    reload,
    append,
    consolidate,
    release,
    customer_history,
    late_lines,
    refresh_warehouse,
    stream,
    verify,
    report,
    reports,
    listing,
    listings,
    sql,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and print its result. Return exit status 1 on a ``TillhouseError``."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    max_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result = command(spark or build_session(), **options)
    except TillhouseError as error:
        print(error, file=sys.stderr)
        if isinstance(error, LoadRefusedError):
            error.violations.show(max_rows)
        return 1
    if isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
    else:
        print(json.dumps(result, indent=2))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser, exposing each command's parameters after ``spark`` as CLI options."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A sales warehouse on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a table to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    return parser
