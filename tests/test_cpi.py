"""Tests for the fixed-weight index against hand-computed results, using table and file inputs."""

import json

import pytest

from pricetide import schemas
from pricetide.operators import basket, cpi
from pricetide.operators.skew import BROADCAST_ROWS
from pricetide.plans.cpi_index import SERIES_FILE, MissingBaseDateError, run_cpi_index
from pricetide.plans.cpi_store import CpiStore
from pricetide.sources.cpi_files import read_master
from tests.support import cpi_day, make_df, make_prices_df, rows, session_settings

# Categories as (id, level, weight), products as (id, category, weight), prices by day and product.
CATEGORIES = [(10, 3, 0.6), (20, 3, 0.4), (30, 3, None), (1, 1, 1.0)]
PRODUCTS = [
    (1, 10, 0.75),
    (2, 10, 0.25),
    (3, 20, None),
    (4, 1, 1.0),
    (5, 20, 1.0),
    (6, 30, 1.0),
]
PRICES = {
    1: {1: 10.0, 2: 20.0, 3: 50.0, 4: 5.0, 6: 10.0},
    2: {1: 11.0, 2: 18.0, 3: 60.0, 4: 50.0, 5: 7.0},
    3: {1: 12.0, 6: 20.0},
    4: {1: None, 2: 20.0},
}


def build_prices_and_basket(spark, prices, products=PRODUCTS):
    category_rows = [
        (n, c, "", level, None, w) for n, (c, level, w) in enumerate(CATEGORIES)
    ]
    product_rows = [
        (n, product, "", c, w) for n, (product, c, w) in enumerate(products)
    ]
    daily_prices = make_prices_df(spark, prices)
    return daily_prices, basket.build_basket(
        make_df(spark, category_rows, schemas.BASKET_CATEGORIES),
        make_df(spark, product_rows, schemas.BASKET_PRODUCTS),
        daily_prices,
    )


def write_gbk(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode("gbk"))
    return str(directory)


def test_missing_products_are_excluded_but_null_prices_keep_their_weight(spark):
    prices = [
        (n, *item) for n, day_prices in PRICES.items() for item in day_prices.items()
    ]
    series = cpi.rounded_index_series(*build_prices_and_basket(spark, prices))
    assert [index for _, index in rows(series)] == [100.0, 111.0, 120.13, 25.0]


def test_basket_uses_last_leaf_row_and_last_base_price_even_if_null(spark):
    products = [(1, 10, 0.5), (1, 20, None), (1, 1, 0.9)]
    _, basket_df = build_prices_and_basket(
        spark, [(1, 1, 10.0), (1, 1, None)], products
    )
    assert rows(basket_df) == [(1, 20, None, 0.0001, 0.4)]


def test_price_is_carried_forward_at_most_thirty_days(spark):
    prices = [(1, 1, 10.0), (2, 1, 12.0), (40, 1, 15.0)]
    series = rows(
        cpi.carry_forward_index(
            cpi.join_prices_to_basket(*build_prices_and_basket(spark, prices))
        )
    )
    assert [row[0] for row in series] == [cpi_day(n) for n in (*range(1, 33), 40)]
    assert series[-2:] == [(cpi_day(32), 120.0, 0, 1), (cpi_day(40), 150.0, 1, 0)]


def test_category_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 21)} | {50: 51, 51: 52, 52: 50}
    records = [(node, node, "", 3, parent, 1.0) for node, parent in parents.items()]
    chain = [(node, ancestor) for node in range(1, 21) for ancestor in range(1, node)]
    cycle = [
        (node, other)
        for node in (50, 51, 52)
        for other in (50, 51, 52)
        if node != other
    ]
    ancestors = basket.category_ancestors(
        make_df(spark, records, schemas.BASKET_CATEGORIES)
    )
    assert rows(ancestors) == chain + cycle


# Synthetic master data with edge-case names. In GBK, the second byte of 淺 is a backslash.
MASTER_FILES = {
    "categories.csv": '名称,weight,hierarchy,category_id\n"蛋,\n奶",0.6,3.0,10\n粮,0.4,3,20\n',
    "products.csv": "product_id,名称,category_id,weight\n1,淺,20,1\n2,米,20,1\n1,淺,10,1\n",
}


def test_job_reads_each_file_by_its_header_and_reports_skipped_files(spark, tmp_path):
    files = {
        "daily_price/daily_prices_20250517.csv": "product_id,price\n1,99\n2,20\n1,10\n",
        "daily_price/daily_prices_20250518.csv": "名称,price,product_id\r\n淺,15,1\r\n米,20,2\r\n",
        "daily_price/daily_prices_20250519.csv": "product_id,price\n",
        "daily_price/daily_prices_20250631.csv": "product_id,price\n1,500\n",
        "daily_price/notes.txt": "not prices\n",
    }
    run = run_cpi_index(
        spark, write_gbk(tmp_path / "in", MASTER_FILES | files), f"{tmp_path}/out"
    )

    # Product 1's base price comes from its last base-date row (10), but its row priced at 99
    # still contributes to the index: 0.6 * 545 + 0.4 * 100.
    assert json.loads((tmp_path / "out" / SERIES_FILE).read_text()) == [
        {"date": "2025-05-17", "index": 367.0},
        {"date": "2025-05-18", "index": 130.0},
    ]
    assert (run.day_count, run.lowest, run.highest) == (2, 130.0, 367.0)
    assert run.skipped_files == ["daily_prices_20250631.csv", "notes.txt"]


def test_job_rejects_price_file_with_missing_columns(spark, tmp_path):
    files = MASTER_FILES | {
        "daily_price/daily_prices_20250517.csv": "product_id,cost\n1,10\n"
    }
    with pytest.raises(ValueError, match="daily_prices_20250517.csv"):
        run_cpi_index(spark, write_gbk(tmp_path / "in", files), f"{tmp_path}/out")


ALTERNATE_FORMAT_FILES = {
    "categories.csv": "category_id,hierarchy,weight\n10,3.0,1\n",
    "products.csv": (
        "product_id,category_id,weight\n1.0,10.0,1\n9007199254740993.0,1e1,1\nx7,10,2\n,10,1\n"
    ),
    "daily_price/daily_prices_20250517.csv": "product_id,price\n1,10\n9007199254740993,10\nx7,10\n",
    "daily_price/daily_prices_20250518.csv": (
        "price,product_id\n20,01\n40,9007199254740993\n10,x7\n99,1.5\n"
    ),
}


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_ids_match_as_exact_integers_regardless_of_format(
    spark, tmp_path, broadcast_rows
):
    with session_settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        run = run_cpi_index(
            spark, write_gbk(tmp_path / "in", ALTERNATE_FORMAT_FILES), f"{tmp_path}/out"
        )
    assert rows(run.series) == [(cpi_day(1), 100.0), (cpi_day(2), 200.0)]


def test_delivery_missing_base_date_is_rejected_before_any_write(spark, tmp_path):
    files = {
        name: text
        for name, text in ALTERNATE_FORMAT_FILES.items()
        if "0517" not in name
    }
    input_dir = write_gbk(tmp_path / "in", files)
    with pytest.raises(MissingBaseDateError):
        run_cpi_index(spark, input_dir, f"{tmp_path}/out")
    with pytest.raises(MissingBaseDateError):
        CpiStore(spark, f"{tmp_path}/out").import_delivery(input_dir)
    assert not (tmp_path / "out").exists()


def test_later_delivery_overwrites_master_data_and_only_its_own_dates(spark, tmp_path):
    store = CpiStore(spark, f"{tmp_path}/store")
    store.import_delivery(write_gbk(tmp_path / "first", ALTERNATE_FORMAT_FILES))
    corrected_files = {
        "categories.csv": ALTERNATE_FORMAT_FILES["categories.csv"],
        "products.csv": "product_id,category_id,weight\n1,99,1\n1,10,1\n",
        "daily_price/daily_prices_20250517.csv": "product_id,price\n1,5\n",
    }
    run = store.import_delivery(write_gbk(tmp_path / "second", corrected_files))
    assert rows(run.series) == [(cpi_day(1), 100.0), (cpi_day(2), 400.0)]
    assert rows(store.control_totals()) == [
        (cpi_day(1), 1, 1, 1, 5, 5),
        (cpi_day(2), 4, 1, 1, 20, 5),
    ]


def test_large_master_file_is_split_across_tasks_and_preserves_row_order(
    spark, tmp_path
):
    lines = [f'{n},"淺 ""{n}"", 米",10,1' for n in range(1, 2001)]
    input_dir = write_gbk(
        tmp_path,
        {"products.csv": "\n".join(["product_id,名称,category_id,weight", *lines])},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        master = sorted(read_master(spark, f"{input_dir}/products.csv").collect())
    assert len({row.row_seq.file_block_start for row in master}) > 10
    assert [row[1:3] for row in master] == [
        (str(n), f'淺 "{n}", 米') for n in range(1, 2001)
    ]
