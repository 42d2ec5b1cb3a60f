"""Tests for file format interoperability and table storage guarantees."""

import csv
import json

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from pricetide import schemas
from pricetide.operators.quote_lines import parse_lines
from pricetide.queries import inputs
from pricetide.runtime import filesystem
from pricetide.runtime.scratch import materialize
from pricetide.sources import formats, quote_files
from pricetide.sources.day_table import DatePartitionedTable
from pricetide.sources.ledger import ProgressLog
from pricetide.sources.quotes import read_quotes
from pricetide.sources.versioned_table import PartitionedTable, VersionedTable
from tests.awkward_data import EDGE_CASE_NAMES
from tests.support import (
    make_arrow_table,
    day,
    make_df,
    make_lines_df,
    rows,
    session_settings,
)

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.TEXT, value=schemas.LONG)
DATE_KEY_SCHEMA = schemas.build_schema(date=schemas.DATE, key=schemas.TEXT)


@pytest.mark.parametrize("separator", [",", "\t"])
def test_write_csv_round_trips_through_standard_reader(spark, tmp_path, separator):
    records = [(name, i) for i, name in enumerate(EDGE_CASE_NAMES)]
    formats.write_csv(
        make_df(spark, records, KEY_VALUE_SCHEMA), f"{tmp_path}/out", separator
    )
    actual_keys = []
    for part_file in tmp_path.glob("out/part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            actual_keys += [
                row["key"] for row in csv.DictReader(file, delimiter=separator)
            ]
    assert sorted(actual_keys) == sorted(EDGE_CASE_NAMES)


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        formats.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_write_json_array_preserves_order_and_unicode_and_nulls_non_finite_values(
    spark, tmp_path
):
    values = [1.5, None, float("nan"), float("inf")] * 3
    df = make_df(spark, zip(EDGE_CASE_NAMES, values), "name string, index double")
    path = tmp_path / "feed.json"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formats.write_json_array(df.orderBy("name"), str(path))
    text = path.read_text(encoding="utf-8")
    assert "礼盒 🎁" in text
    assert json.loads(text) == [
        {"name": name, "index": value if value == 1.5 else None}
        for name, value in sorted(zip(EDGE_CASE_NAMES, values))
    ]

    formats.write_json_array(df.filter("false"), str(path))
    assert json.loads(path.read_text()) == []


def test_file_split_across_tasks_preserves_header_and_line_order(spark, tmp_path):
    lines = ["sales,date", *(f"{i},2023-06-01" for i in range(3000))]
    (tmp_path / "a b+[c].csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig", newline=""
    )
    # Simulate a corrupt gzip file.
    (tmp_path / "not gzip.csv.gz").write_text("would fail if it were opened")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        files = quote_files.find_quote_files(spark, str(tmp_path))
        lines_df = materialize(quote_files.read_lines(files))
        scanned_df = quote_files.scan_files(files)
    assert lines_df.select("line_seq.file_block_start").distinct().count() > 10
    assert [row.line_text for row in lines_df.orderBy("line_seq").collect()] == lines
    loaded_rows = rows(scanned_df, "file_name", "sales")
    assert loaded_rows == [("a b+[c].csv", i) for i in range(3000)]


def test_large_file_is_restored_as_part_files_and_read_as_one(spark, tmp_path):
    files = {"large.csv": [f"line {i}" for i in range(2000)], "a.csv": ["only line"]}
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        quote_files.restore_files(make_lines_df(spark, files), str(tmp_path))
    assert (tmp_path / "a.csv").read_text() == "only line\n"
    assert len(list(tmp_path.glob("file_name=large.csv/part-*"))) > 1

    large_file = quote_files.find_quote_files(spark, str(tmp_path)).named(["large.csv"])
    lines_df = quote_files.read_lines(large_file).orderBy("line_seq")
    assert [row.line_text for row in lines_df.collect()] == files["large.csv"]


def test_read_csv_quotes_assigns_ingest_seq_in_file_and_row_order(spark, tmp_path):
    header = ",".join(reversed(schemas.REQUIRED_QUOTE_COLUMNS))
    for file_name, prices in {"a.csv": ["3"], "b.csv": ["2", "", "1"]}.items():
        records = [f"1,{price},web,b,sub,c1,name,A,2023-06-01" for price in prices]
        (tmp_path / file_name).write_text("\n".join([header, *records]))
    quotes_df = read_quotes(spark, str(tmp_path), "csv")
    assert rows(quotes_df, "ingest_seq", "price") == [
        (1, 3.0),
        (2, 2.0),
        (3, None),
        (4, 1.0),
    ]


@pytest.mark.parametrize(
    ("name", "is_split"), [('a "b", c', True), ("two\nlines", False)]
)
def test_large_quote_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, name, is_split
):
    (tmp_path / "june").mkdir()
    with open(
        tmp_path / "june" / "a.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        records = [
            [i, 1, "web", "b", "sub", "c1", name, "A", "2023-06-01"]
            for i in range(1, 501)
        ]
        csv.writer(file).writerows([reversed(schemas.REQUIRED_QUOTE_COLUMNS), *records])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        raw_df = formats.read_csv_as_strings(spark, f"{tmp_path}/june")
        assert (raw_df.select(spark_partition_id()).distinct().count() > 1) == is_split
        quotes_df = read_quotes(spark, str(tmp_path), "csv")
    expected = [(i, i, name) for i in range(1, 501)]
    assert sorted(rows(quotes_df, "ingest_seq", "sales", "product_name")) == expected


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_clears_target_partitions_without_rows_and_preserves_others(
    spark, tmp_path, file_format
):
    table = DatePartitionedTable(spark, str(tmp_path), DATE_KEY_SCHEMA, file_format)
    table.append(make_df(spark, [(day(n), "old") for n in (1, 2, 3)], DATE_KEY_SCHEMA))
    table.replace(
        make_df(spark, [(day(1), "new")], DATE_KEY_SCHEMA), [day(1), day(2), day(9)]
    )
    assert rows(table.read()) == [(day(1), "new"), (day(3), "old")]
    assert rows(table.read([day(3), day(9)])) == [(day(3), "old")]


def test_append_new_is_idempotent(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), DATE_KEY_SCHEMA)
    for keys in ([None], [None, "a"], [None, "a"]):
        batch_df = make_df(spark, [(day(1), key) for key in keys], DATE_KEY_SCHEMA)
        table.append_new(batch_df, [day(1)], DATE_KEY_SCHEMA.names)
    assert rows(table.read(), "key") == [(None,), ("a",)]


def test_append_does_not_publish_uncommitted_files_from_killed_job(spark, tmp_path):
    for task_dir in (
        "days/_temporary/0/task_1/dt=2023-06-01",
        "ledger/_temporary/0/task_1",
    ):
        (tmp_path / task_dir).mkdir(parents=True)
        pq.write_table(
            make_arrow_table([(day(1), "a")], DATE_KEY_SCHEMA),
            tmp_path / task_dir / "part-0.parquet",
        )
    table = DatePartitionedTable(spark, f"{tmp_path}/days", DATE_KEY_SCHEMA)
    progress_log = ProgressLog(spark, f"{tmp_path}/ledger", DATE_KEY_SCHEMA)

    retry_df = make_df(spark, [(day(1), "a")], DATE_KEY_SCHEMA)
    table.append_new(retry_df, [day(1)], DATE_KEY_SCHEMA.names)
    progress_log.record(retry_df)
    assert rows(table.read()) == rows(progress_log.read()) == [(day(1), "a")]


def test_versioned_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=2
    )
    changesets = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["a", "b"]),
        ({None: 3}, []),
        ({"b": 4}, ["a"]),
    ]
    expected_states = [{}]
    for upserts, deletes in changesets:
        deletes_df = make_df(spark, [(key, 0) for key in deletes], KEY_VALUE_SCHEMA)
        table.merge(make_df(spark, upserts.items(), KEY_VALUE_SCHEMA), deletes_df)
        expected_states.append(
            {k: v for k, v in expected_states[-1].items() if k not in deletes} | upserts
        )
    assert [
        dict(rows(table.read(before=version))) for version in range(5)
    ] == expected_states
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_failed_or_replayed_merge_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    failing_df = spark.range(1).select(
        lit("a").alias("key"), raise_error("lost").alias("value")
    )
    with pytest.raises(PySparkException):
        table.merge(failing_df)
    table.merge(make_df(spark, [("a", 9)], KEY_VALUE_SCHEMA), version=0)
    assert rows(table.read()) == [("a", 1)]

    table.merge(make_df(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [("a", 2)]
    with pytest.raises(ValueError, match="past step 0"):
        table.merge(make_df(spark, [("a", 9)], KEY_VALUE_SCHEMA), version=0)


def test_scan_files_returns_same_records_and_rejects_as_parse_lines(
    spark, awkward_dir, tmp_path
):
    lines_df = inputs.lines(spark, awkward_dir)
    quote_files.restore_files(lines_df, str(tmp_path))
    scanned_df = quote_files.scan_files(
        quote_files.find_quote_files(spark, str(tmp_path))
    )
    assert rows(scanned_df.drop("line_seq")) == rows(
        parse_lines(lines_df).drop("line_seq")
    )


@pytest.mark.parametrize(
    ("numbers", "refused"), [("5,abc", "price"), ("ten,5", "sales"), ("1.5,5", "sales")]
)
def test_read_csv_quotes_rejects_invalid_numeric_values(
    spark, tmp_path, numbers, refused
):
    header = ",".join(reversed(schemas.REQUIRED_QUOTE_COLUMNS))
    records = [
        f"{sales_and_price},web,b,sub,c1,name,A,2023-06-01"
        for sales_and_price in ("10.0,1e2", ",", numbers)
    ]
    (tmp_path / "a.csv").write_text("\n".join([header, *records]))
    with pytest.raises(ValueError, match=f"{refused} must be numeric, but 1 values"):
        read_quotes(spark, str(tmp_path), "csv")


def test_failed_concatenate_preserves_existing_output(spark, tmp_path):
    (tmp_path / "feed.json").write_text("[1]")
    (tmp_path / "part").write_text(",2")
    with pytest.raises(Py4JJavaError):
        part_paths = [f"{tmp_path}/part", f"{tmp_path}/lost part"]
        filesystem.concatenate(spark, part_paths, f"{tmp_path}/feed.json", b"[", b"]")
    assert (tmp_path / "feed.json").read_text() == "[1]"
    assert sorted(path.name for path in tmp_path.iterdir()) == ["feed.json", "part"]


def test_partitioned_table_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], 2, partition="length(key)"
    )
    table.merge(
        make_df(spark, [("a", 0), ("b", 0), ("cc", 0), ("ddd", 0)], KEY_VALUE_SCHEMA)
    )
    table.merge(
        make_df(spark, [("a", 1), ("cc", 1)], KEY_VALUE_SCHEMA),
        make_df(spark, [("ddd", 0)], KEY_VALUE_SCHEMA),
    )
    table.merge(make_df(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    table.merge(make_df(spark, [("a", 9)], KEY_VALUE_SCHEMA), version=2)

    assert rows(table.read()) == [("a", 2), ("b", 0), ("cc", 1)]
    assert rows(table.read(before=1)) == [("a", 0), ("b", 0), ("cc", 0), ("ddd", 0)]
    assert [path.name for path in tmp_path.glob("*2/part=*")] == ["part=1"]
    matched_df = table.read(touched_by=make_df(spark, [("b",)], "key string"))
    assert rows(matched_df) == [("b", 0)]
    assert [file.split("/")[-3:-1] for file in matched_df.inputFiles()] == [
        ["0000000002", "part=1"]
    ]
