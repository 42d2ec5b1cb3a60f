"""Tests for failure recovery and out-of-order data in streaming jobs."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pricetide.plans.store import PriceStore
from pricetide.queries import inputs
from pricetide.streaming.indices import StreamingCpi, StreamingSalesIndex
from pricetide.streaming.ingest import QuoteIngest
from pricetide.streaming.listings import LatestPrices, PriceJumpAlerts
from pricetide.streaming.monitoring import CrawlSessions, HourlyFeedHealth
from tests.support import assert_same_rows, day, run_reference_sql, make_quotes_df, rows


def run_with_failure_before_commit(job, input_df, order_col, monkeypatch):
    """Stream two micro-batches, fail the second between its writes and its commit, then restart."""
    input_dir = f"{job.root}/inbox"
    (median,) = input_df.approxQuantile(order_col, [0.5], 0)
    input_df.filter(f"{order_col} <= {median}").write.parquet(input_dir, mode="append")
    job.start(input_dir).awaitTermination()
    input_df.filter(f"{order_col} > {median}").write.parquet(input_dir, mode="append")

    def store_then_fail(batch_df, batch_id, store_batch=job.store_batch):
        store_batch(batch_df, batch_id)
        raise RuntimeError("lost before the commit")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(job, "store_batch", store_then_fail)
        job.start(input_dir).awaitTermination()
    job.start(input_dir).awaitTermination()
    return job.result()


@pytest.mark.parametrize(
    ("name", "make_job"),
    [
        ("stream_quote_ingest", QuoteIngest),
        ("stream_latest_prices", LatestPrices),
        ("stream_price_jump_alerts", PriceJumpAlerts),
        ("stream_hourly_feed_health", HourlyFeedHealth),
        ("stream_crawl_sessions", CrawlSessions),
        (
            "stream_price_index",
            lambda spark, root: StreamingSalesIndex(PriceStore(spark, root)),
        ),
    ],
)
def test_quote_batch_replay_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name, make_job
):
    job = make_job(spark, str(tmp_path))
    quotes_df = inputs.quotes(spark, awkward_dir)
    result_df = run_with_failure_before_commit(
        job, quotes_df, "ingest_seq", monkeypatch
    )
    expected = run_reference_sql(name, awkward_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_price_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    prices_df, basket = inputs.prices_and_basket(spark, awkward_dir)
    job = StreamingCpi(spark, str(tmp_path))
    with pytest.raises(ValueError, match="basket"):
        job.start(str(tmp_path))
    job.store_basket(basket)
    result_df = run_with_failure_before_commit(job, prices_df, "row_seq", monkeypatch)
    assert_same_rows(result_df, run_reference_sql("stream_cpi_index", awkward_dir))


@pytest.mark.parametrize(
    ("name", "job_class"),
    [("stream_crawl_sessions", CrawlSessions), ("stream_latest_prices", LatestPrices)],
)
def test_out_of_order_batches_match_reference_result(
    spark, awkward_dir, tmp_path, name, job_class
):
    inputs.quotes(spark, awkward_dir).repartition(12).write.parquet(f"{tmp_path}/inbox")
    job = job_class(spark, str(tmp_path))
    job.start(f"{tmp_path}/inbox", files_per_batch=1).awaitTermination()
    partition_dirs = {Path(file).parent for file in job.result().inputFiles()}
    assert max(Counter(path.name for path in partition_dirs).values()) <= 10
    assert_same_rows(job.result(), run_reference_sql(name, awkward_dir))


def test_invalid_quote_is_quarantined_without_blocking_later_valid_quote(
    spark, tmp_path
):
    quotes_df = make_quotes_df(
        spark, [{"shop_id": None, "price": price} for price in (-1.0, 2.0, 3.0)]
    )
    job = QuoteIngest(spark, str(tmp_path))
    assert rows(job.replay(quotes_df, "ingest_seq"), "price") == [(2.0,)]
    assert rows(job.quarantine.read(), "price", "reason") == [(-1.0, "price")]


def test_late_quote_for_earlier_date_does_not_overwrite_latest_price(spark, tmp_path):
    quotes_df = make_quotes_df(
        spark, [{"shop_id": "S", "date": day(n), "price": float(n)} for n in (2, 3, 1)]
    )
    latest_df = LatestPrices(spark, str(tmp_path)).replay(quotes_df, "ingest_seq")
    assert rows(latest_df, "price", "quote_count") == [(3.0, 3)]


@pytest.mark.parametrize(
    "start", [datetime(2023, 6, 1, 12), datetime(2023, 6, 1, 23, 15)]
)
def test_late_quote_merges_sessions_when_gap_is_exactly_thirty_minutes(
    spark, tmp_path, start
):
    event_times = [
        start + timedelta(minutes=minutes) for minutes in (0, 60, 90.001, 30)
    ]
    quotes_df = make_quotes_df(
        spark, [{"shop_id": "S", "collect_time": ts} for ts in event_times]
    )
    sessions_df = CrawlSessions(spark, str(tmp_path)).replay(quotes_df, "ingest_seq")
    assert rows(sessions_df, "session_start", "session_end", "quote_count") == [
        (event_times[0], event_times[1], 3),
        (event_times[2], event_times[2], 1),
    ]


@pytest.mark.parametrize("job_class", [CrawlSessions, LatestPrices, PriceJumpAlerts])
def test_small_batch_reads_and_writes_only_one_partition(spark, tmp_path, job_class):
    job = job_class(spark, str(tmp_path))
    quote_overrides = [{"date": day(n)} for n in range(1, 7)]
    job.store_batch(make_quotes_df(spark, quote_overrides[:1]), 0)
    (target_partition,) = tmp_path.glob("*/0000000000/part=*")
    job.store_batch(make_quotes_df(spark, quote_overrides), 1)
    other_files = [
        file
        for file in tmp_path.glob("*/*/part=*/part-*")
        if file.parent.name != target_partition.name
    ]
    for file in other_files:
        file.write_text("made-up damage, which fails any read")

    job.store_batch(make_quotes_df(spark, quote_overrides[:1]), 2)
    assert other_files and [
        path.name for path in tmp_path.glob("*/0000000002/part=*")
    ] == [target_partition.name]
