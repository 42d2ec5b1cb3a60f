"""Tests for catalogue queries on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from pricetide.functions.dates import price_file_name
from pricetide.queries.catalogue import discover_queries
from tests.awkward_data import write_tables
from tests.support import cpi_day, day, make_line_records, make_quote_records, rows

CASES = {}


def register_case(name, expected, **tables):
    CASES[name] = tables, expected


def make_quote(day_number, sku, price, sales=5, **overrides):
    return {
        "date": day(day_number),
        "sku_id": sku,
        "price": float(price),
        "sales": sales,
        **overrides,
    }


def quotes(*quote_overrides):
    return {"shop_quotes": make_quote_records(quote_overrides)}


def prices(*records):
    """Build daily_prices rows from (date or day number, product, price) tuples, in input order."""
    file_names = [
        price_file_name(cpi_day(price_day) if isinstance(price_day, int) else price_day)
        for price_day, *_ in records
    ]
    return {
        "daily_prices": [(i, file_names[i], *row[1:]) for i, row in enumerate(records)]
    }


# Leaf categories 10 (weight 3) and 20 (weight 1) belong to groups 2 and 3 of division 1.
MASTER_TABLES = {
    "basket_categories": [
        (1, 1, "", 1, None, 9.0),
        (2, 2, "", 2, 1, 9.0),
        (3, 3, "", 2, 1, 9.0),
        (4, 10, "", 3, 2, 3.0),
        (5, 20, "", 3, 3, 1.0),
    ],
    "basket_products": [(1, 1, "", 10, 3.0), (2, 2, "", 10, 1.0), (3, 3, "", 20, 1.0)],
}
BASE_DAY = [(1, 1, 10.0), (1, 2, 10.0), (1, 3, 10.0)]
# The index is (3 * 120 + 80) / 4 = 110 for leaf category 10, 150 for leaf category 20, and
# (3 * 110 + 150) / 4 = 120 overall.
SECOND_DAY = [(2, 1, 12.0), (2, 2, 8.0), (2, 3, 15.0)]

# A's price doubles and B's is unchanged. A's expenditure share goes from 30/40 to 20/40;
# N has no base price.
register_case(
    "bilateral_indices",
    [
        (day(1), "c1", 2, 100, 100, 100, 100),
        (day(2), "c1", 2, 175, 400 / 3, math.sqrt(175 * 400 / 3), 100 * 2**0.625),
    ],
    **quotes(
        make_quote(1, "A", 10, 3),
        make_quote(1, "B", 10, 1),
        make_quote(2, "A", 20, 1),
        make_quote(2, "B", 10, 2),
        make_quote(2, "N", 5),
    ),
)
register_case(
    "chained_daily_index",
    [
        ("c1", day(1), 0, 1, 100),
        ("c1", day(2), 1, 2, 200),
        ("c1", day(5), 2, 3, 600),
        ("c1", day(6), 0, 1, 600),
    ],
    **quotes(
        make_quote(1, "A", 10),
        make_quote(2, "A", 20),
        make_quote(2, "B", 1),
        make_quote(5, "A", 20),
        make_quote(5, "B", 9),
        make_quote(6, "C", 7),
    ),
)
register_case(
    "drilldown_price_index",
    [
        ("brand", "brand", day(1), 1, 10, 100),
        ("brand", "brand", day(2), 1, 4, 150),
        ("platform", "app", day(1), 1, 5, 100),
        ("platform", "web", day(1), 1, 5, 100),
        ("platform", "web", day(2), 1, 4, 300),
    ],
    **quotes(
        make_quote(1, "A", 10, category_l2=None),
        make_quote(1, "A", 30, category_l2=None, platform="app"),
        make_quote(2, "A", 30, 4),
        make_quote(2, "N", 1),
    ),
)
register_case(
    "rebased_index",
    [
        (*series, day(n), index, 400, index / 4)
        for series in (("category", "c1"), ("overall", "ALL"), ("sku", "A"))
        for n, index in ((1, 100), (31, 300), (61, 500), (62, 800))
    ],
    **quotes(
        make_quote(1, "A", 1),
        make_quote(31, "A", 3),
        make_quote(61, "A", 5),
        make_quote(62, "A", 8),
    ),
)
# Only day 4 has a full centered 7-day window, with a mean of 90. Day 11 is the same weekday.
register_case(
    "weekday_adjusted_index",
    [
        *(("c1", day(n), 100, None, 1, 100) for n in (1, 2, 3)),
        ("c1", day(4), 30, 90, 1 / 3, 90),
        *(("c1", day(n), 100, None, 1, 100) for n in (5, 6, 7)),
        ("c1", day(11), 40, None, 1 / 3, 120),
    ],
    **quotes(
        *(make_quote(n, "A", 10) for n in (1, 2, 3, 5, 6, 7)),
        make_quote(4, "A", 3),
        make_quote(11, "A", 4),
    ),
)
register_case(
    "late_quote_revisions",
    [
        (day(1), 100, 100, 0, 0, 0),
        (day(2), 120, 150, 30, 2, 7),
        (day(3), None, 90, None, 1, 1),
    ],
    **quotes(
        make_quote(1, "A", 10),
        make_quote(2, "A", 12),
        make_quote(2, "A", 18, load_date=day(4)),
        make_quote(2, "A", -1, load_date=day(9)),
        make_quote(3, "A", 9, load_date=day(4)),
    ),
)
# B reuses A's product ID, so it inherits A's base price. N has a different ID and counts as 0.
register_case(
    "relaunch_linked_index",
    [(day(1), 100, None, 0), (day(2), 120, 100, 20), (day(3), 60, 120, -50)],
    **quotes(
        make_quote(1, "A", 10),
        make_quote(2, "B", 12),
        make_quote(3, "B", 12),
        make_quote(3, "N", 12, product_id="Q"),
    ),
)
register_case(
    "category_contributions",
    [
        (day(1), "c1", 100, 0.5, 0),
        (day(1), "c2", 100, 0.5, 0),
        (day(2), "c1", 120, 0.75, 15),
        (day(2), "c2", 60, 0.25, -10),
        (day(3), "c1", 0, None, None),
    ],
    **quotes(
        make_quote(1, "A", 10),
        make_quote(1, "B", 10, category_l1="c2"),
        make_quote(2, "A", 12, 3),
        make_quote(2, "B", 6, 1, category_l1="c2"),
        make_quote(3, "A", 12, 0),
    ),
)
register_case(
    "rolling_price_stats",
    [
        ("A", day(1), 10, 10, 10, 10, 10, 1, None),
        ("A", day(7), 20, 15, 15, 10, 20, 2, None),
        ("A", day(8), 60, 40, 30, 10, 60, 3, 6),
        ("A", day(29), 40, 40, 40, 20, 60, 3, None),
    ],
    **quotes(
        make_quote(1, "A", 5),
        make_quote(1, "A", 15),
        make_quote(7, "A", 20),
        make_quote(8, "A", 60),
        make_quote(29, "A", 40),
    ),
)
register_case(
    "price_dispersion",
    [(day(1), "A", 4, 10, 15, 40, 4, "web", "S2")],
    **quotes(
        *(make_quote(1, "A", price) for price in (40, 10, 20, 10)),
        make_quote(2, "A", 10),
    ),
)
# On day 1, each shop's price is divided by the geometric mean of the other two: 1/8, 4/4 and 16/2.
register_case(
    "shop_price_levels",
    [
        ("web", "x", 2, 50, 0.5),
        ("web", "y", 2, 100 / math.sqrt(2), 0.5),
        ("web", "z", 1, 800, 0),
    ],
    **quotes(
        *(
            make_quote(1, "A", price, shop_id=shop)
            for shop, price in zip("xyz", (1, 4, 16))
        ),
        *(make_quote(2, "A", price, shop_id=shop) for shop, price in zip("xy", (8, 4))),
        make_quote(3, "A", 1, shop_id="z"),
    ),
)
register_case(
    "promotion_effect",
    [("c1", 2, 0.6, 5)],
    **quotes(
        make_quote(1, "A", 10, 1),
        make_quote(2, "A", 9, 6, is_promo=1),
        make_quote(1, "B", 10, 3),
        make_quote(2, "B", 4, 14, is_promo=1),
        make_quote(3, "B", 1, 99, is_promo=None),
        make_quote(1, "C", 50, 50),
    ),
)
register_case(
    "false_discounts",
    [(3, day(31), "A", "web", "x", 10, 10, 2)],
    **quotes(
        make_quote(1, "A", 10, shop_id="x"),
        make_quote(2, "A", 14, shop_id="x"),
        make_quote(31, "A", 10, shop_id="x", is_promo=1),
        make_quote(32, "A", 12, shop_id="x", is_promo=1),
        make_quote(3, "A", 20, shop_id="y", is_promo=1),
    ),
)
register_case(
    "sku_churn",
    [
        ("c1", day(-2), 2, 2, 0, 0, 1),
        ("c1", day(5), 2, 1, 0, 1, 0),
        ("c1", day(12), 1, 0, 1, 2, 1),
    ],
    **quotes(
        make_quote(1, "A", 1),
        make_quote(2, "B", 1),
        make_quote(5, "B", 1),
        make_quote(11, "C", 1),
        make_quote(12, "A", 1),
    ),
)
register_case(
    "sku_label_history",
    [
        ("A", 1, day(1), day(5), "old", "c1", "sub", "brand"),
        ("A", 2, day(5), day(6), "new", "c1", "sub", "brand"),
        ("A", 3, day(6), None, "old", "c1", "sub", "brand"),
    ],
    **quotes(
        *(
            make_quote(n, "A", 1, product_name=name)
            for n, names in {1: "old", 3: "old new", 5: "old new new", 6: "old"}.items()
            for name in names.split()
        )
    ),
)
register_case(
    "approx_heavy_sellers",
    [("c1", "A", 986, 1000), ("c1", "B", 10, 1000)],
    **quotes(
        make_quote(1, "A", 1, 900),
        make_quote(2, "A", 1, 86),
        make_quote(1, "B", 1, 10),
        make_quote(1, "C", 1, 4),
        make_quote(1, "D", 1, 0, category_l1="c2"),
    ),
)
register_case(
    "table_reload_check",
    [("full", 60, 30.5, 300), ("sample", 50, 25.5, 250)],
    **quotes(
        make_quote(1, "invalid", -1), *(make_quote(1, f"K{n}", n) for n in range(1, 61))
    ),
)

register_case(
    "cpi_contributions",
    [
        (cpi_day(1), 10, 100, 0.75, 0),
        (cpi_day(1), 20, 100, 0.25, 0),
        (cpi_day(2), 10, 110, 0.75, 7.5),
        (cpi_day(2), 20, 150, 0.25, 12.5),
    ],
    **MASTER_TABLES,
    **prices(*BASE_DAY, *SECOND_DAY),
)
register_case(
    "cpi_hierarchy_index",
    [
        *((cpi_day(1), *node) for node in ((1, 2, 100), (2, 1, 100), (3, 1, 100))),
        *((cpi_day(2), *node) for node in ((1, 2, 120), (2, 1, 110), (3, 1, 150))),
    ],
    **MASTER_TABLES,
    **prices(*BASE_DAY, *SECOND_DAY),
)
register_case(
    "cpi_monthly_inflation",
    [
        (20, date(2025, 5, 1), 2, 125, None, None),
        (20, date(2025, 6, 1), 1, 250, 200, None),
        (20, date(2026, 5, 1), 1, 500, None, 400),
    ],
    **MASTER_TABLES,
    **prices(
        (1, 3, 10.0),
        (2, 3, 15.0),
        (date(2025, 6, 30), 3, 25.0),
        (date(2026, 5, 1), 3, 50.0),
    ),
)
# Product 9 replaces product 3 on the chain-link date, when the old index is 200, then rises 50%.
register_case(
    "cpi_reweighted_chain",
    [
        (cpi_day(1), "old", 100),
        (date(2026, 1, 1), "old", 200),
        (date(2026, 1, 2), "new", 300),
    ],
    **MASTER_TABLES,
    **prices(
        (1, 3, 10.0),
        (date(2026, 1, 1), 3, 20.0),
        (date(2026, 1, 1), 9, 4.0),
        (date(2026, 1, 2), 3, 99.0),
        (date(2026, 1, 2), 9, 6.0),
    ),
    basket_revisions=[(1, 3, "delete", None, None), (2, 9, "upsert", 20, 1.0)],
)
register_case(
    "cpi_basket_coverage",
    [
        (cpi_day(1), 10, 2, 2, 1),
        (cpi_day(1), 20, 1, 1, 1),
        (cpi_day(2), 10, 2, 1, 0.25),
        (cpi_day(2), 20, 1, 0, 0),
    ],
    **MASTER_TABLES,
    **prices(*BASE_DAY, (2, 1, None), (2, 2, 5.0), (2, 2, 6.0)),
)
register_case(
    "cpi_master_audit",
    [
        ("basket_categories", 1, "missing_weight", 10),
        ("basket_categories", 1, "repeated_id", 10),
        ("basket_categories", 2, "unknown_parent", 10),
        ("basket_products", 2, "no_base_price", 2),
        ("basket_products", 2, "nonpositive_weight", 2),
        ("basket_products", 2, "not_in_leaf", 2),
        ("basket_products", 3, "null_id", None),
    ],
    basket_categories=[(1, 10, "", 3, None, None), (2, 10, "", 3, 77, 1.0)],
    basket_products=[
        (1, 1, "", 10, 1.0),
        (2, 2, "", 77, 0.0),
        (3, None, "", None, None),
    ],
    **prices((1, 1, 5.0), (1, 2, 5.0), (1, 2, 0.0)),
)
register_case(
    "price_spells",
    [
        (1, cpi_day(1), cpi_day(4), 5, 2, None, False),
        (1, cpi_day(5), cpi_day(5), 6, 1, 5, False),
        (1, cpi_day(6), cpi_day(6), 5, 1, 6, True),
    ],
    **prices(
        (1, 1, 5.0), (2, 1, -1.0), (4, 1, 9.0), (4, 1, 5.0), (5, 1, 6.0), (6, 1, 5.0)
    ),
)
register_case(
    "price_change_frequency",
    [
        (20, date(2025, 5, 1), 3, 1, 1, 2 / 3, 2 * math.log(2)),
        (20, date(2025, 6, 1), 1, 0, 0, 0, None),
    ],
    **MASTER_TABLES,
    **prices((1, 3, 8.0), (2, 3, 8.0), (3, 3, 16.0), (9, 3, 2.0), (20, 3, 2.0)),
)
register_case(
    "price_file_inventory",
    [
        ("daily_prices_20250517.csv", cpi_day(1), 4, 2, 1, 2, None),
        ("daily_prices_20250520.csv", cpi_day(4), 1, 1, 0, 0, 2),
        ("latest.csv", None, 1, 1, 0, 0, None),
    ],
    daily_prices=[
        *prices((1, 1, 5.0), (1, 1, 0.0), (1, 2, 5.0), (1, None, None), (4, 1, 5.0))[
            "daily_prices"
        ],
        (9, "latest.csv", 1, 5.0),
    ],
)

FULL_HEADER = (
    "sales,price,platform,brand,category_l2,category_l1,product_name,sku_id,date,extra"
)
register_case(
    "check_file_schemas",
    [
        ("a.csv", "", 0, 0, 0, 0, True),
        (
            "b.csv",
            "date,sku_id,product_name,category_l1,category_l2,brand,platform",
            4,
            1,
            1,
            2,
            False,
        ),
    ],
    quote_csv_lines=make_line_records(
        {
            "a.csv": [FULL_HEADER],
            "b.csv": ["price,sales", "1,", "", "x,y", "1,1.5", "1,2,3"],
            "c.csv.tmp": ["price"],
        }
    ),
)
register_case(
    "normalize_file_dates",
    [
        ("", None, "invalid", 1),
        ("2023-05-31", "2023-05-31", "out_of_range", 1),
        ("2023-06-01", "2023-06-01", "ok", 2),
        ("2023-06-31", None, "invalid", 1),
        ("2023-6-1", "2023-06-01", "rewritten", 1),
    ],
    quote_csv_lines=make_line_records(
        {
            "a.csv": [
                "date,x",
                ",",
                "2023-05-31,",
                "2023-06-01,",
                "2023-06-01,",
                "2023-06-31,",
                "2023-6-1,",
                "short",
            ]
        }
    ),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected case. Cases run concurrently because each uses few cores."""
    queries = discover_queries()
    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), CASES[name][0])
        for name in case_names
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(lambda n: rows(queries[n](spark, input_dirs[n])), name)
            for name in case_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    assert results[name].result() == [pytest.approx(row) for row in CASES[name][1]]
