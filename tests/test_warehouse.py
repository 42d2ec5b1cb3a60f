"""Loading and querying the warehouse."""

import shutil
from collections import Counter
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from pricetide.plans import warehouse_compaction, warehouse_import, warehouse_serving
from pricetide.plans.datasets import IndexDatasets, build_publishable_datasets
from pricetide.queries.warehouse import warehouse_compaction_job
from pricetide.settings import Period
from pricetide.sources import compaction, formats
from pricetide.sources.warehouse import (
    CLEAN,
    INDICES,
    OVERALL_SUMMARY,
    RAW,
    SKU_SUMMARY,
    TABLES,
    Warehouse,
)
from tests.support import (
    assert_same_rows,
    day,
    run_reference_sql,
    make_lines_df,
    get_physical_plan,
    make_quotes_df,
    rows,
)

# Synthetic input files; june.csv includes a line with an invalid date.
HEADER = "date,sku_id,product_name,price,sales"
FILES = {
    "june.csv": [HEADER, "2023-06-02,B,b,20,1", "2023-06-01,A,a,10,2", "soon,A,a,10,2"],
    "july.csv": [HEADER, "2023-07-01,A,a,11,3"],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, f"test_{uuid4().hex}", f"{tmp_path}/the warehouse")


@pytest.fixture
def imported(spark, warehouse):
    warehouse_import.import_lines(warehouse, make_lines_df(spark, FILES))
    return warehouse


def write_input_files(input_dir, files):
    input_dir.mkdir(parents=True, exist_ok=True)
    for file_name, lines in files.items():
        (input_dir / file_name).write_text("\n".join(lines))
    return str(input_dir)


def test_tables_are_commented_partitioned_by_month_and_sorted(
    spark, imported, tmp_path
):
    assert imported.table_names() == sorted(TABLES)
    assert spark.catalog.getTable(f"{imported.database}.{CLEAN}").description
    (june_file,) = tmp_path.glob(f"the warehouse/{CLEAN}/ym=202306/*/part-*")
    assert pq.read_table(june_file)["date"].to_pylist() == [day(1), day(2)]

    july_df = imported.read(CLEAN, Period.of("2023-07-01", "2023-07-09"))
    assert rows(july_df, "date") == [(date(2023, 7, 1),)]
    assert (
        "202307"
        in get_physical_plan(july_df).partition("PartitionFilters")[2].partition("]")[0]
    )


def test_create_registers_existing_data_in_catalog(spark, imported):
    for database in (imported.database, f"test_{uuid4().hex}"):
        assert (
            Warehouse.create(spark, database, imported.location).read(RAW).count() == 3
        )


def test_reimport_appends_rows_and_updates_summary(spark, imported):
    warehouse_import.import_lines(imported, make_lines_df(spark, FILES))
    assert imported.read(RAW).count() == imported.read(CLEAN).count() == 6
    assert rows(imported.read(SKU_SUMMARY), "record_count") == [(2,)] * 3
    rejected_row = ("june.csv", "date", "soon,A,a,10,2")
    assert (
        rows(warehouse_import.rejected_lines_log(imported).read()) == [rejected_row] * 2
    )


def test_replace_months_clears_partitions_in_tables_with_no_new_rows(spark, imported):
    corrected_df = make_lines_df(spark, {"june.csv": [HEADER, "2023-06-05,A,a,-1,2"]})
    warehouse_import.import_lines(imported, corrected_df, replace_months=True)
    assert rows(imported.read(RAW), "price") == [(-1.0,), (11.0,)]
    assert rows(imported.read(SKU_SUMMARY), "avg_price") == [(11.0,)]


def test_incremental_import_loads_each_file_once_after_interruption(
    warehouse, tmp_path
):
    input_dir = write_input_files(tmp_path / "import", FILES)
    assert not warehouse_import.import_new_files(
        warehouse, input_dir, should_stop=lambda _: True
    )
    assert warehouse.read(RAW).count() == 3

    write_input_files(
        tmp_path / "import", {"a_resent.csv": FILES["july.csv"], "header.csv": [HEADER]}
    )
    assert warehouse_import.import_new_files(warehouse, input_dir, files_per_load=2)
    assert warehouse_import.import_new_files(warehouse, input_dir)
    report_df = warehouse_import.imported_files(warehouse)
    assert rows(report_df, "file_name", "loaded_rows", "rejected_rows") == [
        ("a_resent.csv", 1, 0),
        ("header.csv", 0, 0),
        ("july.csv", 1, 0),
        ("june.csv", 2, 1),
    ]
    assert warehouse.read(CLEAN).count() == 4
    assert warehouse_import.rejected_lines_log(warehouse).read().count() == 1


def test_same_named_files_in_different_subdirectories_are_imported_separately(
    warehouse, tmp_path
):
    for month in ("june", "july"):
        write_input_files(
            tmp_path / "import" / month, {"quotes.csv": FILES[f"{month}.csv"]}
        )
        warehouse_import.import_new_files(warehouse, f"{tmp_path}/import/")
    report_df = warehouse_import.imported_files(warehouse)
    assert rows(report_df, "file_name") == [("july/quotes.csv",), ("june/quotes.csv",)]
    assert warehouse.read(SKU_SUMMARY).count() == 3


def test_retry_populates_derived_tables_after_failed_import(
    warehouse, tmp_path, monkeypatch
):
    def fail(*args):
        raise RuntimeError("lost after recording the files")

    input_dir = write_input_files(tmp_path / "import", FILES)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(warehouse_import, "derive_loads", fail)
        warehouse_import.import_new_files(warehouse, input_dir)
    warehouse_import.import_new_files(warehouse, input_dir)
    assert warehouse.read(RAW).count() == warehouse.read(SKU_SUMMARY).count() == 3


def test_serving_load_is_idempotent_for_canned_queries(spark, imported):
    datasets = IndexDatasets(
        make_quotes_df(spark, [{}, {"date": day(2), "price": 15.0}])
    )
    for _ in range(2):
        warehouse_serving.load_serving_tables(imported, datasets)
    assert imported.read(INDICES).count() == 6

    canned_queries = warehouse_serving.CANNED_QUERIES
    assert {
        name: warehouse_serving.ask(imported, name).count() for name in canned_queries
    } == {
        "overview": 2,
        "category": 2,
        "top_sku": 3,
        "best_sellers": 3,
        "trend": 2,
        "category_ranking": 2,
        "series": 3,
    }
    ranking_df = warehouse_serving.run_canned_query(
        imported, "category_ranking", Period.of(day(2))
    )
    assert rows(ranking_df) == [(day(2), 1, "c1", 150.0, 50.0)]


def test_tsv_and_json_exports_match_ordered_query_result(spark, imported, tmp_path):
    query = (
        f"SELECT sku_id, price FROM {CLEAN} WHERE price > :least ORDER BY price DESC;"
    )
    result_df = warehouse_serving.ask(imported, query, {"least": 10})
    json_df = warehouse_serving.export(result_df, f"{tmp_path}/export")
    (tsv_file,) = tmp_path.glob("export/tsv/part-*")
    assert tsv_file.read_text() == "sku_id\tprice\nB\t20.0\nA\t11.0\n"
    assert_same_rows(json_df, formats.read_tsv(spark, str(tsv_file), result_df.schema))
    assert spark.catalog.currentDatabase() == "default"


def test_ad_hoc_query_cannot_modify_table(imported):
    with pytest.raises(ParseException):
        warehouse_serving.ask(imported, f"TRUNCATE TABLE {RAW}")
    assert imported.read(RAW).count() == 3


def test_create_rejects_invalid_database_name(spark):
    with pytest.raises(ValueError):
        Warehouse.create(spark, "two words")


def test_import_does_not_publish_uncommitted_files_from_killed_job(
    spark, imported, tmp_path
):
    table_dir = tmp_path / "the warehouse" / RAW
    (committed_file,) = table_dir.glob("ym=202307/*/part-*")
    for task_dir in (
        "_temporary/0/task_1",
        ".spark-staging-killed/_temporary/0/task_1",
    ):
        (table_dir / task_dir / "ym=202307/load_id=-1").mkdir(parents=True)
        shutil.copy(committed_file, table_dir / task_dir / "ym=202307/load_id=-1")
    warehouse_import.import_lines(
        imported, make_lines_df(spark, {"more.csv": FILES["july.csv"]})
    )
    assert imported.read(RAW).count() == imported.read(CLEAN).count() == 4


def test_replace_months_replaces_rejected_lines_of_reimported_files(spark, imported):
    other_lines_df = make_lines_df(spark, {"other.csv": [HEADER, "never,A,a,1,1"]})
    for lines_df in (other_lines_df, make_lines_df(spark, FILES)):
        warehouse_import.import_lines(imported, lines_df, replace_months=True)
    assert rows(warehouse_import.rejected_lines_log(imported).read(), "file_name") == [
        ("june.csv",),
        ("other.csv",),
    ]
    assert imported.read(RAW).count() == imported.read(CLEAN).count() == 3


def test_daily_load_does_not_rewrite_existing_clean_files(spark, imported, tmp_path):
    existing_files = set(tmp_path.glob(f"the warehouse/{CLEAN}/*/*/part-*"))
    warehouse_import.import_lines(
        imported, make_lines_df(spark, {"a.csv": [HEADER, "2023-06-02,B,b,40,1"]})
    )
    assert existing_files < set(tmp_path.glob(f"the warehouse/{CLEAN}/*/*/part-*"))
    assert rows(imported.read(SKU_SUMMARY), "avg_price") == [(10.0,), (11.0,), (30.0,)]


def test_incremental_serving_loads_match_full_load(spark, warehouse):
    prices_by_day = {1: 10.0, 2: 20.0, 3: 30.0, 4: 15.0, 70: 45.0}
    quote_overrides = [
        {"date": day(n), "product_name": name, "price": price * factor}
        for n, price in prices_by_day.items()
        for name, factor in (("large", 2), ("small", 1))
    ]
    quote_overrides += [
        {"sku_id": "B", "date": day(n), "price": float(n)} for n in (1, 3, 70)
    ]
    quotes_df = make_quotes_df(spark, quote_overrides)
    for period in (Period(day(4), day(99)), Period(day(1), day(2)), Period.of(day(3))):
        warehouse_serving.load_serving_tables(
            warehouse, build_publishable_datasets(quotes_df, period, day(1)), period
        )
    assert rows(warehouse.read(INDICES).drop("ym")) == rows(
        IndexDatasets(quotes_df).all_indices
    )
    assert warehouse.read(OVERALL_SUMMARY).count() == len(prices_by_day)


def test_query_by_date_and_category_prunes_other_month_partitions(
    spark, warehouse, tmp_path
):
    lines = ["date,sku_id,product_name,category_l1,price,sales"]
    lines += [f"{day(n)},{sku},x,{sku},1,{n}" for n in (2, 40) for sku in ("c1", "c2")]
    warehouse_import.import_lines(warehouse, make_lines_df(spark, {"a.csv": lines}))
    quote_overrides = [
        {"date": day(n), "sku_id": sku, "category_l1": sku, "price": growth_factor**n}
        for n in (1, 2, 40)
        for sku, growth_factor in (("c1", 1.1), ("c2", 1.2), ("c3", 1.0))
    ]
    warehouse_serving.load_serving_tables(
        warehouse, IndexDatasets(make_quotes_df(spark, quote_overrides))
    )
    for file in tmp_path.glob("the warehouse/*/ym=202307/**/part-*"):
        file.write_text("made-up damage, which fails any read")

    def run_query(query, category, *columns):
        return rows(
            warehouse_serving.ask(warehouse, query, day=day(2), category=category),
            *columns,
        )

    assert run_query("category_ranking", "c1", "dimension_value", "place") == [
        ("c1", 2)
    ]
    assert run_query("best_sellers", "c1", "sku_id", "total_sales") == [("c1", 2)]
    assert run_query("briefing", None, "category_place", "sku_place", "sku_id") == [
        (1, 1, "c2"),
        (2, 1, "c1"),
        (3, 0, None),
    ]
    assert run_query("tables", None, "table_name") == [
        (table,) for table in sorted(TABLES)
    ]
    assert run_query("SELECT :date AS day, :category AS category", "c1") == [
        (day(2), "c1")
    ]
    with pytest.raises(ValueError, match="no category"):
        run_query("trend", "c1")


def test_compaction_recovers_from_failure_and_is_idempotent(
    spark, imported, tmp_path, monkeypatch
):
    warehouse_import.import_lines(
        imported, make_lines_df(spark, {"more.csv": FILES["june.csv"]})
    )
    rows_before = {
        table: rows(imported.read(table).drop("load_id")) for table in (RAW, CLEAN)
    }
    july_files = set(tmp_path.glob("*/*/ym=202307/*/part-*"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differ"):
        patch.setattr(compaction, "control_totals", lambda df: object())
        warehouse_compaction.compact(imported)
    assert warehouse_compaction.file_counts(imported, RAW) == {202306: 2, 202307: 1}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(imported, "adopt", lambda *args: 1 / 0)
        warehouse_compaction.compact(imported)

    warehouse_compaction.compact(imported)
    compacted_files = set(tmp_path.glob("*/*/ym=*/*/part-*"))
    warehouse_compaction.compact(imported)
    warehouse_import.derive_loads(imported)
    assert (
        set(tmp_path.glob("*/*/ym=*/*/part-*")) == compacted_files > july_files
        and len(compacted_files) == 4
    )
    assert {
        table: rows(imported.read(table).drop("load_id")) for table in rows_before
    } == rows_before


def test_compacted_partitions_match_single_load_row_counts(spark, awkward_dir):
    compaction_report = warehouse_compaction_job(spark, awkward_dir).toArrow()
    expected_counts = Counter(
        (table, 100 * quote_date.year + quote_date.month)
        for table, query_name in ((RAW, "load_raw_table"), (CLEAN, "clean_quotes_sql"))
        for quote_date in run_reference_sql(query_name, awkward_dir)["date"].to_pylist()
    )
    actual = rows(
        compaction_report, "table_name", "year_month", "row_count", "files_after"
    )
    assert actual == sorted(
        (*table_month, count, 1) for table_month, count in expected_counts.items()
    )
    assert max(compaction_report["files_before"].to_pylist()) > 1
