"""Publishing and maintenance jobs, each run against an empty output root in scratch space."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricetide.operators.relational import union_all
from pricetide.plans import backfill, late_quotes, redeliveries
from pricetide.plans.cpi_index import run_cpi_index
from pricetide.plans.feeds import publish_dashboard_feeds
from pricetide.plans.product_master import ProductMaster
from pricetide.plans.sales_index import run_sales_index
from pricetide.plans.store import PriceStore
from pricetide.queries import inputs
from pricetide.runtime.scratch import new_scratch_path
from pricetide.schemas import QUOTE_KEY
from pricetide.settings import INDEX_PERIOD, Period
from pricetide.sources import cpi_files
from pricetide.sources.tables import read_table


def sales_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten datasets of the sales-weighted index, and return the daily report."""
    return run_sales_index(
        inputs.quotes(spark, data_dir), new_scratch_path(spark, "index")
    ).daily_report


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten datasets of the sales-weighted index, and return their row counts."""
    run = run_sales_index(
        inputs.quotes(spark, data_dir), new_scratch_path(spark, "index")
    )
    counts = {**run.row_counts, "removed by cleaning": run.removed_by_cleaning}
    columns = {"dataset": list(counts), "row_count": list(counts.values())}
    return spark.createDataFrame(pa.table(columns))


def cpi_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CPI tables as GBK files, run the job on them, and return the published series."""
    folder = new_scratch_path(spark, "cpi-input")
    cpi_files.write_input_folder(*inputs.cpi_tables(spark, data_dir), folder)
    return run_cpi_index(spark, folder, new_scratch_path(spark, "cpi")).series


def dashboard_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four dashboard feeds, and return the union of their records."""
    datasets = inputs.index_datasets(spark, data_dir)
    feeds = publish_dashboard_feeds(datasets, new_scratch_path(spark, "feeds"))
    all_records = union_all(
        records.withColumn("feed", lit(name)) for name, records in feeds.items()
    )
    return all_records.select(
        "feed", "date", "category", "skuId", "productName", "index", "changePct"
    )


def incremental_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all days but one, then the skipped day twice, and return the category index."""
    store = _new_store(spark)
    quotes = inputs.quotes(spark, data_dir)
    store.process(quotes, INDEX_PERIOD.start, "2023-07-31")
    store.process(quotes, "2023-08-02", INDEX_PERIOD.end)
    store.process(quotes, "2023-08-01")
    store.process(quotes, "2023-08-01")
    return store.category_index()


def late_quote_catchup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quotes in three runs by arrival date, and return each day's summary and run count."""
    store = _new_store(spark)
    quotes = inputs.quotes(spark, data_dir)
    for cutoff_date in (date(2023, 8, 31), date(2023, 9, 1), None):
        late_quotes.catch_up(store, quotes, cutoff_date)
    summary = store.overall_days.read().drop("min_price", "max_price")
    return summary.join(late_quotes.runs_touching(store), "date")


def restate_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate redelivered days in a fully loaded store, and return the index before and after."""
    store = _new_store(spark)
    store.process(inputs.quotes(spark, data_dir), INDEX_PERIOD.start, INDEX_PERIOD.end)
    return redeliveries.restate_days(
        store, read_table(spark, data_dir, "quote_redeliveries")
    )


def backfill_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill, interrupt it after mid-July, resume it, and return the ledger."""
    store = _new_store(spark)
    quotes = inputs.quotes(spark, data_dir)
    first_batch = Period.of(INDEX_PERIOD.start, "2023-07-15")
    backfill.backfill(
        store, quotes, first_batch.day_count, lambda days: days[0] not in first_batch
    )
    backfill.backfill(store, quotes)
    return backfill.completed_days_ledger(store).read()


def quote_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the redelivered quotes into the clean quotes table, and return the merged table."""
    quotes = inputs.quotes(spark, data_dir)
    table = redeliveries.store_clean_quotes(quotes, new_scratch_path(spark, "clean"))
    redeliveries.upsert_quotes(table, read_table(spark, data_dir, "quote_redeliveries"))
    return table.read().select(
        *QUOTE_KEY, "product_name", "price", "sales", "load_date", "outcome"
    )


def basket_master_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product master, apply the revision feed, and return the updated master."""
    master = ProductMaster(spark, new_scratch_path(spark, "master"))
    master.load(inputs.products(spark, data_dir))
    master.revise(read_table(spark, data_dir, "basket_revisions"))
    return master.read()


def _new_store(spark: SparkSession) -> PriceStore:
    return PriceStore(spark, new_scratch_path(spark, "store"))
