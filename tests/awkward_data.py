"""Small raw tables of edge cases: nulls, ties, duplicates and malformed text.

All data here, including the corrupt lines and invalid file names, is synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pricetide.functions.dates import price_file_name
from pricetide.sources.tables import RAW_TABLES
from tests.support import Record, make_arrow_table, cpi_day, day, make_line_records

NAN, INF = float("nan"), float("inf")

EDGE_CASE_NAMES = [
    " ",
    " padded ",
    "a,b",
    '12" pan',
    "back\\slash\\",
    "tab\there",
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "#hash",
    "礼盒 🎁",
    "长" * 2000,
]

_HEADER = "date,sku_id,product_name,category_l1,category_l2,brand,platform,price,sales"
_DATE_STRINGS = [
    "2023-6-2",
    "2023-02-30",
    "2023/06/01",
    " 2023-06-01",
    "2023-06-01 10:00:00",
    "",
]
_DATE_STRINGS += [
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "２０２３-06-01",
    "23-06-01",
]
_NUMBER_STRINGS = [
    "",
    "+5",
    "-5",
    "5.",
    ".5",
    "1e3",
    "1E-2",
    "1e999",
    "NaN",
    "Infinity",
    "5d",
]
_NUMBER_STRINGS += [
    "0x10",
    " 5",
    "5 ",
    "٥",
    "1_000",
    ".",
    "-",
    "007",
    '"7"',
    "9223372036854775808",
]

QUOTE_FILES = {
    "plain.csv": [
        _HEADER,
        *(f"{text},A,name,c1,sub,b,web,10,5" for text in _DATE_STRINGS),
        *(f"2023-06-01,A,name,c1,sub,b,web,{text},5" for text in _NUMBER_STRINGS),
        *(f"2023-07-01,B,name,c1,sub,b,web,10,{text}" for text in _NUMBER_STRINGS),
        '2023-06-01,C,"a,b ""c""",c1,"",,web,10,5',
        '2023-06-01,C,"""",c1,sub,b\\,web,10,5',
        '2023-06-01,C,"' + 'x"",' * 3000 + '",c1,sub,b,web,10,5',
        '2023-06-01,C,12" pan,c1,sub,b,web,10,5',
        '2023-06-01,C,"open,c1,sub,b,web,10,5',
        '2023-06-01,C,"closed"early,c1,sub,b,web,10,5',
        "2023-06-01,, ,c1,sub,b,web,10,5",
        "2023-06-01,C,lone\rreturn,c1,sub,b,web,10,5",
        "2023-06-01,C,short",
        "2023-06-01,C,name,c1,sub,b,web,10,5,long",
        "",
        " ",
        _HEADER,
    ],
    "marked.csv": [
        '\ufeff"sales",price,price,date,product_name',
        "3,1.5,x,2023-08-01,name",
    ],
    "no_figures.csv": ["date,sku_id,Price", "2023-09-01,A,4"],
    "no_date.csv": ["sku_id,price", "A,4"],
    "header_only.csv": [_HEADER],
    "blank_header.csv": ["", "2023-06-01", _HEADER],
    "broken_header.csv": ['date,"price', "2023-06-01,4"],
    "_hidden 50%+[1]:报价.csv": ["date,price,product_name", "2023-06-03,4,name"],
    "../outside.csv": ["date,price,product_name", "2023-06-04,4,name"],
    "upper.CSV": [_HEADER, "2023-06-01,A,name,c1,sub,b,web,10,5"],
    "plain.csv.gz": [_HEADER, "2023-06-01,A,name,c1,sub,b,web,10,5"],
}


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every raw table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    quote_dates = [
        day(number) for number in (*range(1, 13), 14, 33, 34, 50, 62, 63, 93, 100)
    ]
    redelivered = _generate_quotes(
        rng, 400, [day(1), day(3), day(13)], first_seq=10_000
    )
    for quote in redelivered:
        quote["load_date"] = rng.choice([day(130), day(131)])
    redelivered[0] |= {"date": day(5), "price": -1.0}
    tables = {
        "shop_quotes": _generate_quotes(rng, 2500, quote_dates, first_seq=-100),
        "quote_redeliveries": redelivered,
        "quote_csv_lines": make_line_records(QUOTE_FILES),
        "known_domains": [
            ("c1", "category_l1"),
            ("c1", "category_l1"),
            ("ALL", "category_l1"),
            ("web", "platform"),
            ("类", "platform"),
        ],
        "basket_categories": _generate_categories(),
        "basket_products": _products(rng),
        "basket_revisions": _generate_revisions(rng),
        "daily_prices": _generate_prices(rng),
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _generate_quotes(
    rng: random.Random, count: int, dates: list[date], first_seq: int
) -> list[Record]:
    sku_categories = {
        "A0": "c1",
        "a0": "c1",
        "A0 ": "ALL",
        "ALL": "ALL",
        "": "",
        "Ａ": "类",
        "🎁": "类",
    }
    # Daylight saving time skips 02:00 to 03:00 on this date in the test session's time zone.
    before_dst = datetime(2024, 3, 10, 1)
    quotes = []
    for i in range(count):
        quote_date = rng.choice(dates)
        sku_id = rng.choice(
            [*sku_categories, "A0", "A0", "A0"] + ["late"] * (quote_date > day(3))
        )
        price = rng.choice([10.01, 10.04, 10.04, 9.995, 20.02, 5.005])
        collect_time = before_dst + timedelta(minutes=10 * rng.randrange(400))
        offset_time = collect_time + timedelta(microseconds=1)
        sales = _maybe_edge_case(rng, rng.randrange(4), None, -1, 900)
        quotes.append(
            {
                "ingest_seq": first_seq + 3 * i,
                "date": _maybe_edge_case(
                    rng, quote_date, None, date(1970, 1, 1), day(0), date(2026, 5, 31)
                ),
                "sku_id": _maybe_edge_case(
                    rng, sku_id, None, f"rare{rng.randrange(40)}"
                ),
                "product_id": _maybe_edge_case(
                    rng, None, "", "A0", *(f"P{n}" for n in range(300))
                ),
                "product_name": _maybe_edge_case(
                    rng, f"name {sku_id}", None, "", "", *EDGE_CASE_NAMES
                ),
                "category_l1": _maybe_edge_case(
                    rng, sku_categories.get(sku_id, "c1"), None, "c1", "web"
                ),
                "category_l2": _maybe_edge_case(rng, "sub", None, ""),
                "brand": _maybe_edge_case(rng, "brand", None, "sub"),
                "platform": _maybe_edge_case(rng, "web", None, "", "WEB"),
                "shop_id": _maybe_edge_case(rng, f"S{rng.randrange(6)}", None, ""),
                "price": _maybe_edge_case(
                    rng, price, None, NAN, INF, 0.0, -3.0, 0.004, 100.4, 150.1234
                ),
                "sales": 0 if quote_date == day(14) else sales,
                "is_promo": _maybe_edge_case(rng, rng.randrange(2), None, 2),
                "collect_time": _maybe_edge_case(rng, collect_time, None, offset_time),
                "load_date": _maybe_edge_case(
                    rng, quote_date, day(0), day(93), day(120)
                ),
            }
        )
    return quotes


def _generate_categories() -> list[tuple]:
    hierarchy = [
        (1, 1, None, 1.0),
        (2, 2, 1, None),
        (3, 2, 4, 0.5),
        (4, 2, 3, NAN),
        (5, None, 2, 0.5),
        (6, 2, 5, 0.5),
        (7, 2, 6, 0.5),
        (10, 3, 1, 0.9),
        (10, 3, 7, 0.25),
        (11, 3, 3, None),
        (12, 3, 99, 0.0),
        (13, 3, 13, INF),
        (14, 3, 1, 0.5),
        (14, 4, 10, 0.125),
        (15, 3, 2, -0.125),
        (None, 3, 1, 0.5),
    ]
    return [
        (row_seq, row[0], '类目,\n"名"', *row[1:])
        for row_seq, row in enumerate(hierarchy)
    ]


def _generate_product_values(rng: random.Random) -> tuple:
    category_id = _maybe_edge_case(rng, rng.randrange(10, 16), None, 2, 99)
    return category_id, rng.choice([0.25, 0.5, 0.5, 1.0, 0.0, -0.25, None, NAN])


def _products(rng: random.Random) -> list[tuple]:
    names = [
        None,
        "",
        "鲜蛋 淺",
        " padded ",
        "a,b",
        '12" pan',
        "back\\slash\\",
        "two\nlines",
    ]
    return [
        (
            seq,
            _maybe_edge_case(rng, rng.randrange(30), None),
            rng.choice(names),
            *_generate_product_values(rng),
        )
        for seq in range(60)
    ]


def _generate_revisions(rng: random.Random) -> list[tuple]:
    operations = ["upsert", "upsert", "upsert", "delete", "DELETE", "upsert ", None]
    revisions = [
        (
            seq,
            _maybe_edge_case(rng, rng.randrange(36), None),
            rng.choice(operations),
            *_generate_product_values(rng),
        )
        for seq in range(40)
    ]
    return revisions + revisions[::3]


def _generate_prices(rng: random.Random) -> list[tuple]:
    day_numbers = (
        -3,
        1,
        1,
        1,
        2,
        3,
        5,
        20,
        33,
        36,
        70,
        229,
        230,
        230,
        230,
        231,
        240,
        366,
        385,
    )
    invalid_file_names = [
        "daily_prices_20250631.csv",
        "daily_prices_20250517.csv.bak",
        "daily_prices_00000101.csv",
        "Daily_Prices_20250518.csv",
        "old/daily_prices_20250519.csv",
        "_notes",
        "",
    ]
    return [
        (
            row_seq,
            _maybe_edge_case(
                rng,
                price_file_name(cpi_day(rng.choice(day_numbers))),
                *invalid_file_names,
            ),
            _maybe_edge_case(
                rng, rng.choice([7, rng.randrange(36), rng.randrange(36)]), None
            ),
            _maybe_edge_case(
                rng,
                rng.choice([10.0, 10.0, 11.3, 8.7]),
                None,
                NAN,
                INF,
                0.0,
                -5.0,
                107.0,
            ),
        )
        for row_seq in range(900)
    ]
