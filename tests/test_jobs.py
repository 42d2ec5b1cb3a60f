"""Tests for batch job outputs, idempotency and failure recovery."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from pricetide import schemas
from pricetide.operators import sales_index
from pricetide.plans import backfill, late_quotes, redeliveries
from pricetide.plans.datasets import IndexDatasets, category_levels_from_quotes
from pricetide.plans.feeds import publish_dashboard_feeds, run_dashboard
from pricetide.plans.product_master import ProductMaster
from pricetide.plans.quality_gate import VERDICT_FILE, run_quality_gate
from pricetide.plans.sales_index import RAW, run_sales_index
from pricetide.plans.store import PriceStore
from pricetide.settings import Period
from pricetide.sources.quotes import read_quotes
from tests.support import assert_same_rows, day, make_df, make_quotes_df, rows

THREE_DAYS = [
    {"date": day(1)},
    {"date": day(2), "price": 11.0},
    {"date": day(2), "price": -1.0},
    {"date": day(3), "price": 22.0},
]


@pytest.fixture
def quotes(spark):
    return make_quotes_df(spark, THREE_DAYS)


@pytest.fixture
def store(spark, tmp_path):
    return PriceStore(spark, str(tmp_path))


def get_partition_file_mtimes(root, quote_date):
    return {
        path: path.stat().st_mtime_ns
        for path in root.glob(f"**/dt={quote_date}/part-*")
    }


def indices(store):
    return [index for _, index in rows(store.overall_index(), "date", "index")]


def test_sales_index_job_publishes_ten_datasets_and_overwrites_on_rerun(
    quotes, tmp_path
):
    first_run = run_sales_index(quotes, str(tmp_path))
    second_run = run_sales_index(quotes, str(tmp_path))

    assert (
        len(second_run.row_counts) == 10
        and second_run.row_counts == first_run.row_counts
    )
    assert second_run.removed_by_cleaning == 1
    assert len(list(tmp_path.glob(f"{RAW}/dt=*/*.csv"))) == 3
    assert json.loads((tmp_path / "ads/overall_index.json").read_text()) == [
        {"date": "2023-06-01", "index": 100.0, "change_pct": 0.0},
        {"date": "2023-06-02", "index": 110.0, "change_pct": 10.0},
        {"date": "2023-06-03", "index": 220.0, "change_pct": 100.0},
    ]


def test_single_day_run_is_indexed_against_base_date(quotes, tmp_path):
    run = run_sales_index(quotes, str(tmp_path), Period.of(day(3)))
    assert rows(run.daily_report) == [("2023-06-03", 220.0, 0.0, 1, 5, 22.0)]
    assert [path.name for path in tmp_path.glob(f"{RAW}/dt=*")] == ["dt=2023-06-03"]


def test_write_error_fails_the_job(quotes, tmp_path):
    (tmp_path / "ads").write_text("a file where the feeds' folder belongs")
    with pytest.raises(Py4JJavaError):
        run_sales_index(quotes, str(tmp_path))


def test_dashboard_feeds_contain_only_expected_fields_with_explicit_nulls(
    spark, tmp_path
):
    clean_df = make_quotes_df(spark, [{"date": day(2), "product_name": "耳机"}])
    publish_dashboard_feeds(IndexDatasets(clean_df), str(tmp_path))
    sku = {"date": "2023-06-02", "skuId": "A", "productName": "耳机", "category": "c1"}
    (part_file,) = tmp_path.glob("ads/sku_index/part-*")
    assert json.loads(part_file.read_bytes()) == sku | {"index": None}
    movers = json.loads((tmp_path / "ads/top_movers.json").read_bytes())
    assert movers == [sku | {"changePct": 0.0}] * 2


def test_dashboard_for_later_period_uses_history_and_requires_base_date(
    quotes, tmp_path
):
    feeds = run_dashboard(quotes, str(tmp_path), Period.of(day(3)))
    assert rows(feeds["overall_index"]) == [("2023-06-03", 220.0, 100.0)]
    with pytest.raises(ValueError, match="base date"):
        run_dashboard(
            quotes.filter(f"date > '{day(1)}'"), str(tmp_path), Period.of(day(3))
        )


def test_quality_gate_runs_all_checks_and_writes_verdict(spark, quotes, tmp_path):
    domains_df = make_df(
        spark, [("c1", "category_l1"), ("web", "platform")], schemas.KNOWN_DOMAINS
    )
    assert run_quality_gate(quotes, domains_df, str(tmp_path)).publishable

    invalid_df = make_quotes_df(
        spark, [{"date": None}, {"date": day(2), "platform": "Web"}]
    )
    verdict = run_quality_gate(invalid_df, domains_df, str(tmp_path))
    assert verdict.report.count() == 11
    assert json.loads((tmp_path / VERDICT_FILE).read_text()) == [
        {
            "publishable": False,
            "failed_checks": ["base_index", "null_date", "unknown_platform"],
        }
    ]


def test_out_of_order_processing_leaves_other_partitions_unchanged(
    store, quotes, tmp_path
):
    store.process(quotes, day(3))
    mtimes_before = get_partition_file_mtimes(tmp_path, day(3))
    assert indices(store) == [0.0]
    store.process(quotes, day(1))
    store.process(quotes, day(2))

    assert (
        len(mtimes_before) == 5
        and get_partition_file_mtimes(tmp_path, day(3)) == mtimes_before
    )
    levels_df = category_levels_from_quotes(quotes)
    assert_same_rows(store.category_index(), sales_index.category_index(levels_df))
    assert_same_rows(store.overall_index(), sales_index.overall_index(levels_df))

    rebased_store = PriceStore(store.spark, store.root, base_date=day(2))
    rebased_store.rebuild_indices()
    assert indices(rebased_store) == [90.91, 100.0, 200.0]


def test_invalid_and_empty_date_ranges_write_nothing(store, quotes, tmp_path):
    with pytest.raises(ValueError):
        store.process(quotes, "2023-06-31")
    with pytest.raises(ValueError, match="only holds"):
        store.process(quotes, day(1), "2026-06-15")
    store.process(quotes, day(3), day(1))
    store.process(quotes, day(10), day(20))
    assert list(tmp_path.iterdir()) == []


def test_late_arriving_quote_reclassifies_earlier_quote_as_spike(spark, store):
    quotes_df = make_quotes_df(spark, [{}, {"price": 500.0}, {"load_date": day(5)}])
    assert late_quotes.catch_up(store, quotes_df, through=day(4)) == [day(1)]
    assert rows(store.clean.read(), "ingest_seq") == [(1,), (2,)]
    assert late_quotes.catch_up(store, quotes_df) == [day(1)]
    assert late_quotes.catch_up(store, quotes_df) == []

    assert store.raw.read().count() == 3
    assert rows(store.clean.read(), "ingest_seq") == [(1,), (3,)]
    assert rows(late_quotes.runs_touching(store)) == [(day(1), 2)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_batches_without_ingest_seq_or_load_date_are_ingested_once(
    spark, store, tmp_path, file_format
):
    first_batch = [{"shop_id": "A"}, {"shop_id": "B"}, {"shop_id": "A", "date": day(2)}]
    late_batch = [{"shop_id": "A", "price": 12.0}, {"shop_id": "C"}, {"shop_id": "D"}]
    affected_dates = []
    for batch_id, batch in enumerate(
        [first_batch, late_batch, late_batch + first_batch]
    ):
        batch_df = (
            make_quotes_df(spark, batch).drop("ingest_seq", "load_date").coalesce(1)
        )
        batch_df.write.save(f"{tmp_path}/delivery{batch_id}", file_format, header=True)
        affected_dates.append(
            late_quotes.catch_up(
                store, read_quotes(spark, f"{tmp_path}/delivery{batch_id}", file_format)
            )
        )

    assert affected_dates == [[day(1), day(2)], [day(1)], []]
    assert store.raw.read().count() == 6
    assert rows(store.clean.read([day(1)]), "shop_id", "price") == [
        (shop, 10.0) for shop in "ABCD"
    ]


def test_second_batch_with_same_load_date_is_ingested_on_retry(
    spark, store, monkeypatch
):
    late_quotes.catch_up(store, make_quotes_df(spark, [{"date": day(2)}]))
    late_df = make_quotes_df(
        spark, [{"date": day(2)}, {"date": day(1), "load_date": day(2)}]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "rebuild_days", lambda days: 1 / 0)
        late_quotes.catch_up(store, late_df)

    assert late_quotes.catch_up(store, late_df) == [day(1)]
    assert (
        rows(store.raw.read(), "ingest_seq")
        == rows(store.clean.read(), "ingest_seq")
        == [(1,), (2,)]
    )
    assert rows(late_quotes.runs_touching(store)) == [(day(1), 1), (day(2), 1)]


def test_resumed_backfill_skips_completed_days_and_replaces_partial_output(
    store, quotes, tmp_path
):
    assert not backfill.backfill(
        store, quotes, 1, should_stop=lambda days: day(2) in days
    )
    assert store.raw.days() == {day(1), day(2)} and store.clean.days() == {day(1)}
    mtimes_before = get_partition_file_mtimes(tmp_path, day(1))

    assert backfill.backfill(PriceStore(store.spark, store.root), quotes)
    assert backfill.backfill(store, quotes)
    assert get_partition_file_mtimes(tmp_path, day(1)) == mtimes_before
    assert indices(store) == [100.0, 110.0, 220.0]
    assert rows(backfill.completed_days_ledger(store).read()) == [
        (day(1), 1, 1, 0, 1, 1),
        (day(2), 2, 1, 1, 1, 2),
        (day(3), 1, 1, 0, 1, 2),
    ]


def test_restatement_uses_latest_delivery_and_removes_stale_rows(spark, store, quotes):
    store.process(quotes, day(1), day(3))
    redelivered_df = make_quotes_df(
        spark,
        [
            {"date": day(1), "price": 1.0, "load_date": day(8)},
            {"date": day(1), "price": 20.0, "load_date": day(9)},
            {"date": day(2), "price": None, "load_date": day(8)},
        ],
    )
    assert rows(redeliveries.restate_days(store, redelivered_df)) == [
        (day(1), True, 100.0, 100.0, 0.0, 0.0),
        (day(2), True, 110.0, None, 10.0, None),
        (day(3), False, 220.0, 110.0, 100.0, 10.0),
    ]
    for layer in (store.clean, store.sku_days, store.category_days, store.overall_days):
        assert layer.read([day(2)]).count() == 0


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, quotes, tmp_path
):
    table = redeliveries.store_clean_quotes(quotes, str(tmp_path))
    mtimes_before = get_partition_file_mtimes(tmp_path, day(3))
    updates_df = make_quotes_df(
        spark, [{"price": 7.0}, {"price": 8.0, "shop_id": None}]
    )
    expected = [(7.0, "updated"), (8.0, "inserted"), (11.0, "kept"), (22.0, "kept")]
    for _ in range(2):
        redeliveries.upsert_quotes(table, updates_df)
        assert rows(table.read(), "price", "outcome") == expected
    assert get_partition_file_mtimes(tmp_path, day(3)) == mtimes_before


def test_product_master_ignores_stale_revisions(spark, tmp_path):
    master = ProductMaster(spark, str(tmp_path))
    master.load(
        make_df(
            spark, [(1, 1, "", 10, 0.5), (2, 2, "", 10, 0.5)], schemas.BASKET_PRODUCTS
        )
    )
    newer = [
        (5, 1, "delete", None, None),
        (6, 3, "upsert", 20, None),
        (7, 2, "DELETE", None, None),
    ]
    older = [(1, 1, "upsert", 30, 0.1), (2, 3, "upsert", 30, 0.1)]
    for revisions in (newer, older + newer):
        master.revise(make_df(spark, revisions, schemas.BASKET_REVISIONS))
    master.revise(make_df(spark, older, schemas.BASKET_REVISIONS))

    assert rows(master.read()) == [
        (2, 10, 0.5, None, "kept"),
        (3, 20, None, 6, "inserted"),
    ]
    assert rows(master.unusable_revisions()) == [newer[2]]
