"""Run the price index jobs. Arguments can be kept in a file, one per line, and given as @FILE."""

from __future__ import annotations

import csv
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import warehouse_compaction, warehouse_import, warehouse_serving
from pricetide.plans.backfill import backfill
from pricetide.plans.cpi_index import run_cpi_index
from pricetide.plans.cpi_store import CpiStore
from pricetide.plans.datasets import build_publishable_datasets
from pricetide.plans.feeds import run_dashboard
from pricetide.plans.late_quotes import catch_up
from pricetide.plans.quality_gate import run_quality_gate
from pricetide.plans.redeliveries import restate_days
from pricetide.plans.sales_index import run_sales_index
from pricetide.plans.store import PriceStore
from pricetide.queries.catalogue import discover_queries
from pricetide.runtime.session import build_session
from pricetide.settings import BASE_DATE, BASKET_RULES, INDEX_PERIOD, Period, parse_day
from pricetide.sources.quotes import read_quotes
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.indices import StreamingSalesIndex
from pricetide.streaming.ingest import QuoteIngest
from pricetide.streaming.listings import LatestPrices, PriceJumpAlerts
from pricetide.streaming.monitoring import CrawlSessions, HourlyFeedHealth

Command = Callable[[SparkSession, Namespace], int | None]

MAX_PRINTED_ROWS = 10_000

_STREAMING_JOBS = {
    "ingest": QuoteIngest,
    "latest-prices": LatestPrices,
    "price-jumps": PriceJumpAlerts,
    "feed-health": HourlyFeedHealth,
    "crawl-sessions": CrawlSessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricetide").setLevel(logging.INFO)
    return args.command(SparkSession.getActiveSession() or build_session(), args) or 0


def _run_sales_index(spark: SparkSession, args: Namespace) -> None:
    """Publish raw and clean quotes, daily summaries, indices, movers and the daily report."""
    run_sales_index(
        _quotes_from_args(spark, args),
        args.output,
        _period_from_args(args),
        args.base_date,
    )


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's four JSON feeds."""
    run_dashboard(
        _quotes_from_args(spark, args),
        args.output,
        _period_from_args(args),
        args.base_date,
    )


def _run_quality_checks(spark: SparkSession, args: Namespace) -> int:
    """Run the data quality checks. The exit status is 1 if the load must not be published."""
    quotes = _quotes_from_args(spark, args)
    known_domains = spark.read.parquet(args.known_domains)
    result = run_quality_gate(
        quotes, known_domains, args.output, _period_from_args(args), args.base_date
    )
    return 0 if result.publishable else 1


def _run_cpi(spark: SparkSession, args: Namespace) -> None:
    """Publish the fixed-weight index from a folder of master data and price files."""
    run_cpi_index(
        spark, args.input, args.output, replace(BASKET_RULES, base_date=args.base_date)
    )


def _run_cpi_import(spark: SparkSession, args: Namespace) -> None:
    """Import master data and price files into typed tables, and publish all stored days."""
    rules = replace(BASKET_RULES, base_date=args.base_date)
    CpiStore(spark, args.store, rules).import_delivery(args.input)


def _run_update_days(spark: SparkSession, args: Namespace) -> None:
    """Replace one day, or a range of days, in a store."""
    _store_from_args(spark, args).process(
        _quotes_from_args(spark, args), args.first_day, args.last_day
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a store's entire period, resuming where an earlier attempt stopped."""
    backfill(_store_from_args(spark, args), _quotes_from_args(spark, args))


def _run_incremental_load(spark: SparkSession, args: Namespace) -> None:
    """Add the quotes that arrived since the last run to a store."""
    catch_up(
        _store_from_args(spark, args), _quotes_from_args(spark, args), args.through
    )


def _run_restatement(spark: SparkSession, args: Namespace) -> None:
    """Replace days of a store with redelivered quotes."""
    _print_result(
        restate_days(
            _store_from_args(spark, args), _quotes_from_args(spark, args)
        ).filter("restated")
    )


def _run_import(spark: SparkSession, args: Namespace) -> None:
    """Import a folder of quote CSV files into the warehouse."""
    if args.new_files_only:
        warehouse_import.import_new_files(_warehouse_from_args(spark, args), args.input)
    else:
        warehouse_import.import_folder(
            _warehouse_from_args(spark, args), args.input, args.replace_months
        )


def _run_serving_load(spark: SparkSession, args: Namespace) -> None:
    """Fill the warehouse's category, overall and index tables."""
    datasets = build_publishable_datasets(
        _quotes_from_args(spark, args), _period_from_args(args), args.base_date
    )
    warehouse_serving.load_serving_tables(
        _warehouse_from_args(spark, args), datasets, _period_from_args(args)
    )


def _run_compaction(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the warehouse's raw and clean tables."""
    warehouse_compaction.compact(_warehouse_from_args(spark, args), args.file_mb << 20)


def _run_warehouse_query(spark: SparkSession, args: Namespace) -> None:
    """Answer a canned query or a SQL query from the warehouse."""
    warehouse = _warehouse_from_args(spark, args)
    result = warehouse_serving.ask(
        warehouse, args.question, day=args.date, category=args.category
    )
    if args.output:
        warehouse_serving.export(result, args.output)
    else:
        _print_result(result)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a folder of incoming Parquet quote files."""
    if args.job == "index":
        job = StreamingSalesIndex(_store_from_args(spark, args))
    else:
        job = _STREAMING_JOBS[args.job](
            spark, f"{args.store}/{args.job}", _period_from_args(args)
        )
    job.start(args.input, args.interval).awaitTermination()


def _run_named_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of raw tables."""
    result = discover_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        _print_result(result)


def _print_result(df: DataFrame) -> None:
    """Print all rows as TSV, or exit with an error if there are more than ``MAX_PRINTED_ROWS``."""
    rows = df.take(MAX_PRINTED_ROWS + 1)
    if len(rows) > MAX_PRINTED_ROWS:
        raise SystemExit(
            f"the answer has over {MAX_PRINTED_ROWS} rows; write it out with --output"
        )
    csv.writer(sys.stdout, delimiter="\t", lineterminator="\n").writerows(
        [df.columns, *rows]
    )


def _period_from_args(args: Namespace) -> Period:
    single_day = getattr(args, "date", None)
    return (
        Period.of(single_day) if single_day else Period(args.start_date, args.end_date)
    )


def _quotes_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_quotes(spark, args.quotes, args.format)


def _store_from_args(spark: SparkSession, args: Namespace) -> PriceStore:
    return PriceStore(spark, args.store, _period_from_args(args), args.base_date)


def _warehouse_from_args(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.create(spark, args.database, args.location)


def _build_parser() -> ArgumentParser:
    source, output, index, quotes, store, warehouse = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("--input", required=True, help="folder to read")
    output.add_argument("--output", required=True, help="folder to publish under")
    for options in (index, store):
        options.add_argument("--start-date", type=parse_day, default=INDEX_PERIOD.start)
        options.add_argument("--end-date", type=parse_day, default=INDEX_PERIOD.end)
        options.add_argument("--base-date", type=parse_day, default=BASE_DATE)
    quotes.add_argument("--quotes", required=True, help="file or folder of raw quotes")
    quotes.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    store.add_argument(
        "--store", required=True, help="root folder of the stored history"
    )
    warehouse.add_argument("--database", required=True)
    warehouse.add_argument(
        "--location", help="folder of the database, if not the catalog's own"
    )

    parser = ArgumentParser(
        prog="pricetide", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = command.__doc__
        options = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        options.set_defaults(command=command)
        return options

    options = add_command("sales-index", _run_sales_index, quotes, output, index)
    options.add_argument(
        "--date", type=parse_day, help="run this day instead of the range"
    )
    add_command("dashboard", _run_dashboard, quotes, output, index)
    options = add_command("quality", _run_quality_checks, quotes, output, index)
    options.add_argument(
        "--known-domains", required=True, help="Parquet table of listed values"
    )
    options = add_command("cpi", _run_cpi, source, output)
    options.add_argument("--base-date", type=parse_day, default=BASKET_RULES.base_date)
    options = add_command("cpi-import", _run_cpi_import, source)
    options.add_argument(
        "--store", required=True, help="root folder of the stored tables"
    )
    options.add_argument("--base-date", type=parse_day, default=BASKET_RULES.base_date)

    options = add_command("update-days", _run_update_days, quotes, store)
    options.add_argument("first_day", type=parse_day)
    options.add_argument("last_day", type=parse_day, nargs="?")
    add_command("backfill", _run_backfill, quotes, store)
    options = add_command("catch-up", _run_incremental_load, quotes, store)
    options.add_argument(
        "--through", type=parse_day, help="last load date that is complete"
    )
    add_command("restate", _run_restatement, quotes, store)

    import_mode = add_command(
        "import", _run_import, source, warehouse
    ).add_mutually_exclusive_group()
    import_mode.add_argument(
        "--replace-months", action="store_true", help="replace instead of append"
    )
    import_mode.add_argument(
        "--new-files-only", action="store_true", help="load each file exactly once"
    )
    add_command("fill-serving", _run_serving_load, quotes, warehouse, index)
    options = add_command("compact", _run_compaction, warehouse)
    options.add_argument(
        "--file-mb", type=int, default=warehouse_compaction.TARGET_FILE_BYTES >> 20
    )
    options = add_command("ask", _run_warehouse_query, warehouse)
    canned = ", ".join(
        [*warehouse_serving.CANNED_QUERIES, "briefing", "tables", "inventory"]
    )
    options.add_argument(
        "question", nargs="?", default="overview", help=f"SQL, or one of {canned}"
    )
    options.add_argument("--date", type=parse_day, help="only this day; :date in SQL")
    options.add_argument("--category", help="only this category; :category in SQL")
    options.add_argument("--output", help="export here instead of printing")

    options = add_command("stream", _run_stream, source, store)
    options.add_argument("job", choices=["index", *_STREAMING_JOBS])
    options.add_argument(
        "--interval", help="keep running, with a batch every '5 minutes' or so"
    )

    options = add_command("query", _run_named_query, source)
    options.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    options.add_argument("--output", help="write Parquet here instead of printing")
    return parser
