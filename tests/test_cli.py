"""End-to-end tests that run CLI commands in sequence, as a user would."""

import json
from uuid import uuid4

import pytest

from pricetide.cli import MAX_PRINTED_ROWS, main
from pricetide.plans.sales_index import RAW
from pricetide.plans.store import PriceStore
from pricetide.queries import inputs
from pricetide.settings import Period
from tests.support import day, rows

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    return main(command.split())


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("published")
    quotes = inputs.quotes(spark, small_dir).filter(Period(day(1), day(3)).covers())
    quotes.write.parquet(f"{root}/quotes")
    run(f"sales-index --quotes {root}/quotes --output {root}")
    return root


def test_backfill_from_published_csv_reproduces_index(spark, published, tmp_path):
    run(f"backfill --quotes {published}/{RAW} --format csv --store {tmp_path}")
    report = json.loads((published / "ads/daily_report.json").read_text())
    stored_rows = rows(
        PriceStore(spark, str(tmp_path)).overall_index(), "date", "index"
    )
    assert len(report) == 3
    assert [record["overallIndex"] for record in report] == [
        index for _, index in stored_rows
    ]


def test_published_csv_can_be_imported_and_queried(published, tmp_path, capsys):
    args_file = tmp_path / "warehouse.args"
    args_file.write_text(
        f"--database=test_{uuid4().hex}\n--location={tmp_path}/warehouse"
    )
    run(f"import --input {published}/{RAW} @{args_file} --new-files-only")
    main(
        [
            "ask",
            f"@{args_file}",
            "SELECT count(DISTINCT date) AS days FROM dwd_clean_prices",
        ]
    )
    assert capsys.readouterr().out == "days\n3\n"


def test_quality_command_fails_on_invalid_quotes(awkward_dir, tmp_path):
    table_args = f"--quotes {awkward_dir}/shop_quotes.parquet"
    table_args += f" --known-domains {awkward_dir}/known_domains.parquet"
    assert run(f"quality {table_args} --output {tmp_path}") == 1


def test_query_command_runs_builtin_query_by_name(spark, small_dir, tmp_path):
    assert (
        run(f"query warehouse_overview --input {small_dir} --output {tmp_path}/out")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10


def test_invalid_date_is_rejected(tmp_path):
    with pytest.raises(SystemExit):
        run(f"sales-index --quotes unread --output {tmp_path} --date 2023-06-31")


def test_ask_command_prints_all_rows_or_exits_above_row_limit(tmp_path, capsys):
    ask_args = ["ask", f"--database=test_{uuid4().hex}", f"--location={tmp_path}"]
    main([*ask_args, "SELECT id FROM range(500)"])
    assert capsys.readouterr().out.split() == ["id", *map(str, range(500))]
    with pytest.raises(SystemExit, match="--output"):
        main([*ask_args, f"SELECT id FROM range({MAX_PRINTED_ROWS + 1})"])
