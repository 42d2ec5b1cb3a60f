"""Tests that jobs avoid unnecessary shuffles, sorts and storage on large inputs."""

import gzip
import math
import re
import statistics

import pytest
from pyspark.sql.functions import count, expr, lit, regexp_extract

from pricetide.models import uncertainty
from pricetide.operators import cleaning, synthetic
from pricetide.operators.skew import HOT_GROUP_ROWS, TASK_ROWS
from pricetide.plans import backfill, late_quotes, redeliveries, sales_index
from pricetide.plans.cpi_store import CpiStore
from pricetide.plans.datasets import IndexDatasets
from pricetide.plans.store import PriceStore
from pricetide.queries import index_methods, jobs
from pricetide.runtime.scratch import materialize
from pricetide.runtime.session import small_splits
from pricetide.settings import INDEX_PERIOD
from pricetide.sources.day_table import MIN_FILE_ROWS_CONF, DatePartitionedTable
from pricetide.sources.formats import MAX_UNCOMPRESSED_ROWS_CONF
from pricetide.streaming.ingest import QuoteIngest
from tests.support import (
    assert_same_rows,
    day,
    get_physical_plan,
    make_quotes_df,
    rows,
    session_settings,
)

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def quotes(spark):
    """Yield 20 quotes per day for three days, with thresholds lowered to treat them as large."""
    overrides = [{"date": day(1 + n // 20), "sku_id": f"K{n % 5}"} for n in range(60)]
    with session_settings(
        spark, {MIN_FILE_ROWS_CONF: 1, MAX_UNCOMPRESSED_ROWS_CONF: 10, TASK_ROWS: 20}
    ):
        yield materialize(make_quotes_df(spark, overrides).coalesce(1))


@pytest.fixture
def write_plans(monkeypatch, tmp_path):
    """Capture each date-partitioned table's last write plan, keyed by path under ``tmp_path``."""
    plans = {}
    original_writer = DatePartitionedTable._writer

    def capture_plan(table, df):
        plans[table.path.removeprefix(f"{tmp_path}/")] = get_physical_plan(df)
        return original_writer(table, df)

    monkeypatch.setattr(DatePartitionedTable, "_writer", capture_plan)
    return plans


def test_large_run_writes_gzipped_layers_without_rebalance(
    quotes, write_plans, tmp_path
):
    run = sales_index.run_sales_index(quotes, str(tmp_path))
    assert {path.suffix for path in tmp_path.glob("**/part-*")} == {".gz"}
    assert rows(run.daily_report, "totalSkus", "totalSales") == [(5, 100)] * 3
    for layer in (sales_index.RAW, sales_index.CLEAN):
        table = sales_index.published_quotes_table(
            quotes.sparkSession, f"{tmp_path}/{layer}"
        )
        assert_same_rows(table.read(), quotes.drop("load_date"))
        assert run.row_counts[layer] == 60 and "REBALANCE" not in write_plans[layer]


@pytest.mark.parametrize("hot_rows", [6, 1000])
def test_cleaning_by_day_matches_default_cleaning(spark, hot_rows):
    hot_quotes = [
        {"shop_id": f"S{n % 7}", "price": 10.0 + 500 * (n == 0)} for n in range(12)
    ]
    quotes = make_quotes_df(spark, hot_quotes + [{"date": day(2), "shop_id": None}] * 2)
    expected = cleaning.clean_quotes(quotes).toArrow()
    with session_settings(spark, {HOT_GROUP_ROWS: hot_rows, TASK_ROWS: 5}):
        assert_same_rows(cleaning.clean_quotes(quotes, by_day=True), expected)


@pytest.mark.parametrize(("own", "used"), [("1g", 32 << 20), ("64KB", 64 << 10)])
def test_small_splits_restores_config_when_outermost_context_exits(spark, own, used):
    with session_settings(spark, {MAX_PARTITION_BYTES_CONF: own}):
        with small_splits(spark):
            with small_splits(spark):
                pass
            assert spark.conf.get(MAX_PARTITION_BYTES_CONF) == str(used)
        assert spark.conf.get(MAX_PARTITION_BYTES_CONF) == own


def test_clean_quotes_are_unpersisted_before_raw_layer_is_written(
    quotes, tmp_path, monkeypatch
):
    persisted_dfs, on_disk = [], []

    def spy_computed_once(clean_df, computed_once=sales_index.computed_once):
        persisted_dfs.append(clean_df)
        return computed_once(clean_df)

    def spy_publish_quotes(*args, publish=sales_index.publish_quotes, **kwargs):
        on_disk.append(persisted_dfs[0].storageLevel.useDisk)
        return publish(*args, **kwargs)

    monkeypatch.setattr(sales_index, "computed_once", spy_computed_once)
    monkeypatch.setattr(sales_index, "publish_quotes", spy_publish_quotes)
    assert sales_index.run_sales_index(quotes, str(tmp_path)).removed_by_cleaning == 0
    assert on_disk == [False]


def assert_no_rebalance(write_plans):
    for layer in ("ods/quotes", "dwd/quotes", "dws/sku_days"):
        assert "REBALANCE" not in write_plans[layer]


def test_incremental_load_avoids_join_and_rebalance(quotes, write_plans, tmp_path):
    store = PriceStore(quotes.sparkSession, str(tmp_path))
    store.raw.append(quotes.filter("ingest_seq <= 30 AND ingest_seq != 7"))
    store.add_arrivals(quotes.filter("ingest_seq BETWEEN 31 AND 59"))
    assert "Join" not in write_plans["ods/quotes"]
    assert_no_rebalance(write_plans)
    assert rows(store.not_yet_stored(quotes, store.raw.days()), "ingest_seq") == [
        (7,),
        (60,),
    ]


def test_fault_injection_selects_lowest_hashes_without_ranking_entire_days(spark):
    quotes = materialize(make_quotes_df(spark, [{}] * 1000))
    faulty_df = synthetic.inject_faults(quotes, rate=0.1)
    expected = quotes.orderBy(expr("xxhash64('lot', 0L, ingest_seq)")).limit(100)
    assert re.search(r"Union \(\d+\)\s+:- Project", get_physical_plan(faulty_df))
    assert rows(faulty_df.filter("fault IS NOT NULL"), "ingest_seq") == rows(
        expected, "ingest_seq"
    )


def test_fault_rate_is_exact_for_duplicate_sequence_numbers_and_null_dates(spark):
    quotes = make_quotes_df(spark, [{"ingest_seq": 1}] * 30 + [{"date": None}] * 20)
    by_date = synthetic.inject_faults(quotes, rate=0.1).groupBy("date")
    assert rows(by_date.agg(count("*"), count("fault"))) == [
        (None, 20, 2),
        (day(1), 30, 3),
    ]


def test_catch_up_adds_each_quote_once_without_rebalance(quotes, write_plans, tmp_path):
    store = PriceStore(quotes.sparkSession, str(tmp_path))
    store.raw.append(quotes.filter("ingest_seq <= 30"))
    assert late_quotes.catch_up(store, quotes) == [day(2), day(3)]
    assert_no_rebalance(write_plans)
    assert_same_rows(store.raw.read(), quotes)


def test_batch_is_ingested_with_one_shuffle(quotes, write_plans, tmp_path):
    job = QuoteIngest(quotes.sparkSession, str(tmp_path))
    duplicates = quotes.withColumn("ingest_seq", expr("ingest_seq + 100"))
    job.store_batch(quotes.filter("ingest_seq <= 30"), 0)
    job.store_batch(duplicates.union(quotes.filter("ingest_seq > 30")), 1)
    assert len(re.findall(r"\(\d+\) \w*Exchange", write_plans["quotes"])) == 1
    assert_same_rows(job.result(), quotes)


def test_ingest_deduplicates_hot_key_quotes(spark, tmp_path):
    job = QuoteIngest(spark, str(tmp_path))
    with session_settings(spark, {HOT_GROUP_ROWS: 4}):
        for batch_id in range(2):
            job.store_batch(
                make_quotes_df(spark, [{"shop_id": None}] * 9 + [{}]), batch_id
            )
    assert rows(job.result(), "ingest_seq") == [(1,), (10,)]


def test_backfill_shuffles_raw_quotes_only_to_avoid_small_files(
    quotes, write_plans, tmp_path
):
    store = PriceStore(quotes.sparkSession, str(tmp_path))
    with session_settings(store.spark, {MIN_FILE_ROWS_CONF: 10}):
        for source, expect_shuffle in (
            (quotes, False),
            (materialize(quotes.repartition(6)), True),
        ):
            with session_settings(store.spark, {MAX_PARTITION_BYTES_CONF: "1m"}):
                backfill.backfill(store, source, should_stop=lambda days: True)
            assert ("Exchange" in write_plans["ods/quotes"]) == expect_shuffle
            assert len(store.raw.read().inputFiles()) == 3
            assert_same_rows(store.raw.read(), quotes)


def test_bootstrap_does_not_explode_sku_days_by_resample(spark):
    skus = [{"sku_id": f"K{n}", "sales": 1 + n % 7} for n in range(60)]
    day2_skus = [
        sku | {"date": day(2), "price": 10.0 + n % 9} for n, sku in enumerate(skus[:55])
    ]
    bands = uncertainty.confidence_bands(
        make_quotes_df(spark, skus + day2_skus), seed=3
    )
    assert "Generate" not in get_physical_plan(bands)

    hashes = expr("transform(sequence(1, 200), n -> xxhash64(xxhash64(3L, sku_id), n))")
    sku_rows = (
        make_quotes_df(spark, day2_skus).select("sales", "price", hashes).collect()
    )
    poisson_cdf = [
        sum(math.exp(-1) / math.factorial(k) for k in range(n + 1)) for n in range(12)
    ]
    indices = []
    for resample in range(200):
        uniforms = [
            sku_hashes[resample] % 2**64 / 2**64 for _, _, sku_hashes in sku_rows
        ]
        weights = [
            sku.sales * sum(u > p for p in poisson_cdf)
            for sku, u in zip(sku_rows, uniforms)
        ]
        indices.append(
            sum(10 * sku.price * w for sku, w in zip(sku_rows, weights)) / sum(weights)
        )
    expected = [(55, pytest.approx(statistics.stdev(indices))), (60, 0.0)]
    assert rows(bands, "sku_count", "std_error") == expected


def test_redelivered_days_are_overwritten_without_rebalance(
    quotes, write_plans, tmp_path
):
    store = PriceStore(quotes.sparkSession, str(tmp_path))
    store.raw.append(quotes.withColumn("price", lit(1.0)))
    assert rows(redeliveries.restate_days(store, quotes), "new_index") == [(100.0,)] * 3
    assert_no_rebalance(write_plans)
    assert_same_rows(store.clean.read(), quotes)


def test_date_range_write_limits_file_count_without_rebalance(
    quotes, write_plans, tmp_path
):
    store = PriceStore(quotes.sparkSession, str(tmp_path))
    store.process(quotes, day(1), day(3))
    assert_no_rebalance(write_plans)
    num_days, num_task_boundaries = 3, 2
    for layer in (store.clean, store.sku_days):
        assert len(layer.read().inputFiles()) <= num_days + num_task_boundaries
    assert rows(store.sku_days.read(), "record_count") == [(4,)] * 15


@pytest.fixture
def with_best_seller(quotes):
    """Yield ``quotes`` plus 12 rows that make one SKU a hot key on day 2."""
    spark = quotes.sparkSession
    hot_quotes = [
        {"ingest_seq": 100 + n, "date": day(2), "sku_id": "HOT"} for n in range(12)
    ]
    with session_settings(spark, {HOT_GROUP_ROWS: 10}):
        yield materialize(quotes.union(make_quotes_df(spark, hot_quotes)))


def test_hot_sku_does_not_repartition_other_sku_summaries(with_best_seller, tmp_path):
    store = PriceStore(with_best_seller.sparkSession, str(tmp_path))
    with session_settings(store.spark, {COALESCE_PARTITIONS_CONF: "false"}):
        store.process(with_best_seller, day(1), day(3))

    def get_write_tasks(layer):
        task_id = regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
        return set(
            rows(
                layer.read().filter("sku_id != 'HOT'").select("date", "sku_id", task_id)
            )
        )

    assert get_write_tasks(store.sku_days) == get_write_tasks(store.clean)
    assert rows(store.sku_days.read(), "shop_count", "record_count") == [
        (4, 4)
    ] * 15 + [(12, 12)]
    assert_same_rows(store.clean.read(), with_best_seller)


@pytest.mark.parametrize("job", [jobs.sales_index_job, jobs.dashboard_feeds_job])
def test_hot_and_other_skus_are_unioned_after_aggregation(
    with_best_seller, job, tmp_path, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("pricetide.plans.datasets.materialize", capture_plan)
    with_best_seller.write.parquet(f"{tmp_path}/shop_quotes.parquet")
    job(with_best_seller.sparkSession, str(tmp_path))
    assert plans[0].index("Union") < plans[0].index("Aggregate")


def test_large_export_is_gzipped_csv_with_header(quotes, tmp_path):
    df = quotes.drop("load_date").withColumn("product_name", lit(' 耳机, "新"\n款 '))
    assert sales_index.publish_quotes(df, str(tmp_path), INDEX_PERIOD) == 60
    (part_file,) = tmp_path.glob(f"dt={day(1)}/*.csv.gz")
    assert gzip.decompress(part_file.read_bytes()).decode().splitlines()[0] == ",".join(
        df.columns
    )
    assert_same_rows(
        sales_index.published_quotes_table(quotes.sparkSession, str(tmp_path)).read(),
        df,
    )


@pytest.mark.parametrize(("hot_rows", "early_cuts"), [(1000, 0), (10, 1)])
def test_large_input_deduplication_sorts_only_hot_keys_before_shuffle(
    quotes, hot_rows, early_cuts
):
    spark = quotes.sparkSession
    duplicates = make_quotes_df(
        spark, [{"ingest_seq": 99, "sku_id": "K0", "shop_id": "S1"}] * 30
    )
    with session_settings(spark, {HOT_GROUP_ROWS: hot_rows}):
        deduplicated_df = cleaning.deduplicate_quotes(duplicates.union(quotes))
    assert (
        get_physical_plan(deduplicated_df).count("row_number(), 1, Partial")
        == early_cuts
    )
    assert_same_rows(deduplicated_df, quotes)


def test_daily_price_files_are_stored_without_shuffle(spark, write_plans, tmp_path):
    files = {
        "categories.csv": "category_id,hierarchy,weight\n10,3,1\n",
        "products.csv": "product_id,category_id,weight\n1,10,1\n",
        "daily_price/daily_prices_20250517.csv": "product_id,price\n1,5\n",
        "daily_price/daily_prices_20250518.csv": "price,product_id\n6,1\n",
    }
    (tmp_path / "delivery/daily_price").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "delivery" / name).write_text(text)
    store = CpiStore(spark, str(tmp_path))
    store.import_delivery(f"{tmp_path}/delivery")
    assert "Exchange" not in write_plans["prices"]
    assert rows(store.control_totals(), "price_total", "base_total") == [
        (5.0, 5.0),
        (6.0, 5.0),
    ]


def test_drilldown_partition_count_scales_with_input_size(quotes, tmp_path):
    for num_partitions in (3, 6):
        quotes.write.parquet(f"{tmp_path}/shop_quotes.parquet", mode="append")
        index = index_methods.drilldown_price_index(quotes.sparkSession, str(tmp_path))
        assert re.search(
            rf"rangepartitioning\(date.*, {num_partitions}\)", get_physical_plan(index)
        )
    assert rows(index, "matched_skus", "index") == [(5, 100.0)] * 9


def test_long_format_index_table_reads_directly_from_sku_summary(quotes):
    datasets = IndexDatasets(quotes)
    assert set(datasets.sku_daily_summary.inputFiles()) <= set(
        datasets.all_indices.inputFiles()
    )
    assert (
        rows(datasets.all_indices.filter("index_type = 'sku'"), "index_value")
        == [(100.0,)] * 15
    )
