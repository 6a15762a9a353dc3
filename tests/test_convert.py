"""Tests for bulk file conversion. All input files, including corrupt ones, are synthetic."""

from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratemart.session import session_settings
from ratemart.sources.convert import convert_files
from ratemart.sources.formats import FORMATS, as_text
from ratemart.sources.inspection import csv_fields
from ratemart.sources.manifest import list_files
from ratemart.sources.staging import TASK_BYTES_SETTING
from tests.export_builders import BUILDERS, csv_bytes, decode, drop
from tests.helpers import assert_same_rows, to_tuples

HEADER = [" 中心", "n", "note"]
ROWS = [["B", 2, 'two\nlines, "quoted"'], ["A", 1, None], ["A", 1, None]]


@pytest.mark.parametrize(("source", "target"), list(permutations(FORMATS, 2)))
def test_folder_conversion_is_idempotent(spark, tmp_path, source, target):
    files = {
        f"a.v2.{source}": BUILDERS[source](HEADER, *ROWS),
        f"header only.{source}": BUILDERS[source](HEADER),
        f"done.{source}": b"",
        f"done.{target}": b"somebody else's",
        f"broken.{source}": b"\xff\xfe",
        f"below/c.{source}": BUILDERS[source](HEADER),
    }
    report_df = convert_files(spark, drop(tmp_path, files), source, target)
    assert_same_rows(
        report_df.drop("file_path", "reason", "source_encoding"),
        [
            (f"a.v2.{target}", "converted", 3, 3, 7),
            (f"header only.{target}", "converted", 0, 3, 0),
            (f"done.{target}", "exists", None, None, None),
            (f"broken.{target}", "unreadable", None, None, None),
        ],
    )
    decoded = decode((tmp_path / f"a.v2.{target}").read_bytes(), target)
    assert decoded.header == HEADER
    assert [[as_text(cell) or None for cell in row] for row in decoded.rows] == [
        list(map(as_text, r)) for r in ROWS
    ]
    assert (tmp_path / f"done.{target}").read_bytes() == b"somebody else's"

    assert (
        convert_files(spark, str(tmp_path), source, target)
        .filter("status = 'converted'")
        .isEmpty()
    )
    actual_paths = {
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert actual_paths == {*files, f"a.v2.{target}", f"header only.{target}"}


def test_converts_single_csv_file_with_inferred_schema(spark, tmp_path):
    content = csv_bytes(
        ["code", "n", "flag", "text"],
        ["007", "1", "true", "NULL"],
        ["+8", "", "N/A", "x"],
    )
    drop(tmp_path, {"a.csv": content, "other.csv": content})
    assert to_tuples(
        convert_files(spark, str(tmp_path / "a.csv"), "csv").select("target_path")
    ) == [("a.parquet",)]
    table = pq.read_table(tmp_path / "a.parquet")
    assert list(map(str, table.schema.types)) == ["int64", "double", "bool", "string"]
    assert to_tuples(table) == [(7, 1.0, True, None), (8, None, None, "x")]
    assert not (tmp_path / "other.parquet").exists()


def test_mixed_type_columns_convert_to_parquet_without_data_loss(spark, tmp_path):
    header = ["same", "same", "", "empty"]
    content = BUILDERS["xlsx"](
        header, [1, 2**53 + 1, True, None], [2.5, 0.5, "2024/3/1", None]
    )
    convert_files(spark, drop(tmp_path, {"a.xlsx": content}))
    decoded = decode((tmp_path / "a.parquet").read_bytes(), "parquet")
    assert decoded.header == header
    assert decoded.rows == [
        [1.0, "9007199254740993", "True", None],
        [2.5, "0.5", "2024/3/1", None],
    ]


@pytest.mark.parametrize("source", ["csv", "xlsx"])
def test_schema_inference_detects_new_types_and_columns_in_last_row(
    spark, tmp_path, source
):
    content = BUILDERS[source](["n", "code"], *[[1, 7]] * 5_000, [2.5, "x", True])
    convert_files(spark, drop(tmp_path, {f"a.{source}": content}), source)
    decoded = decode((tmp_path / "a.parquet").read_bytes(), "parquet")
    assert (decoded.header, decoded.rows) == (
        ["n", "code", ""],
        [*[[1.0, "7", None]] * 5_000, [2.5, "x", True]],
    )


def test_csv_to_xlsx_writes_numeric_cells_only_when_lossless(spark, tmp_path):
    fields = ["12", "-0.25", "007", "1.50", "9007199254740993", "NULL"]
    convert_files(
        spark,
        drop(tmp_path, {"a.csv": csv_bytes(list("abcdef"), fields)}),
        "csv",
        "xlsx",
    )
    assert decode((tmp_path / "a.xlsx").read_bytes(), "xlsx").rows == [
        [12, -0.25, *fields[2:]]
    ]


def test_unreadable_value_does_not_fail_other_files(spark, tmp_path):
    columns = {
        "far": pa.array([2**62], pa.timestamp("us")),
        "keyed by date": pa.array([[(0, "a")]], pa.map_(pa.date32(), pa.string())),
        "plain": pa.array([1]),
    }
    for name, column in columns.items():
        pq.write_table(pa.table({"c": column}), tmp_path / f"{name}.parquet")
    report_df = convert_files(spark, str(tmp_path), "parquet", "xlsx").orderBy(
        "file_path"
    )
    assert [row.status for row in report_df.collect()] == [
        "unreadable",
        "unreadable",
        "converted",
    ]


def test_headerless_sheet_keeps_first_row_as_data(spark, tmp_path):
    report_df = convert_files(
        spark, drop(tmp_path, {"a.xlsx": BUILDERS["xlsx"]([], [1, 2])}), "xlsx", "csv"
    )
    assert to_tuples(report_df.select("row_count", "column_count", "filled_cells")) == [
        (1, 2, 2)
    ]


def test_splits_output_across_workbooks_at_sheet_row_limit(spark, tmp_path):
    files = {
        "a.csv": b"h\n" + b"1\n" * 1_048_575 + b"y\nz\n",
        "a-2.xlsx": b"somebody else's",
    }
    report_df = convert_files(spark, drop(tmp_path, files), "csv", "xlsx")
    assert to_tuples(report_df.select("status", "row_count", "filled_cells")) == [
        ("converted", 1_048_577, 1_048_577)
    ]
    (overflow_path,) = tmp_path.glob("a~*-0002.xlsx")
    assert decode(overflow_path.read_bytes(), "xlsx")[:2] == (["h"], [["y"], ["z"]])
    assert {path.name for path in tmp_path.iterdir()} == {
        *files,
        "a.xlsx",
        overflow_path.name,
    }
    assert (tmp_path / "a-2.xlsx").read_bytes() == files["a-2.xlsx"]


def test_preserves_row_order_when_file_is_split_across_tasks(spark, tmp_path):
    rows = [
        [i * 7919 % 30_011, i * 1e9 + 0.5, i % 3 == 0, f'"{i}",\r\n']
        for i in range(30_000)
    ]
    content = csv_bytes(["n", "x", "flag", "note"], *rows, line_end="\r\n")
    with session_settings(
        spark,
        {TASK_BYTES_SETTING: "50000", "spark.sql.files.maxPartitionBytes": "50000"},
    ):
        convert_files(spark, drop(tmp_path, {"a.csv": content}), "csv", "parquet")
        table = pq.read_table(tmp_path / "a.parquet")
        assert list(map(list, to_tuples(table))) == rows
        pq.write_table(table, tmp_path / "b.parquet", row_group_size=1000)
        convert_files(spark, str(tmp_path), "parquet", "csv")
    assert (tmp_path / "b.csv").read_bytes() == content


def test_gb18030_round_trip(spark, tmp_path):
    text = ' 中心,备注\r\n007,"😀\r\n,"\r\nshort\r\n"",NaN,stray\r\n'.replace('""', "")
    files = {
        "a.csv": text.encode("utf-8-sig"),
        "b.csv": text.encode("gb18030"),
        "c.csv": b"\xff",
    }
    input_dir = drop(
        tmp_path / "in", files | {"d.xlsx": BUILDERS["xlsx"](["中心"], ["😀"])}
    )
    output_dir = tmp_path / "out"
    options = {
        "target_folder": str(output_dir),
        "source_encodings": ["utf-8", "gb18030"],
        "target_encoding": "gb18030",
    }
    report_df = convert_files(spark, input_dir, "csv", "csv", **options).select(
        "file_path", "source_encoding"
    )
    assert_same_rows(
        report_df, [("a.csv", "utf-8"), ("b.csv", "gb18030"), ("c.csv", None)]
    )
    assert [path.read_bytes() for path in output_dir.iterdir()] == [
        text.encode("gb18030")
    ] * 2

    convert_files(spark, input_dir, "xlsx", "csv", **options)
    fields_df = csv_fields(list_files(spark, str(output_dir)), ["gb18030"]).filter(
        "file_path = 'd.csv' OR row_no = 2"
    )
    assert_same_rows(
        fields_df.drop("file_path"),
        [(0, 1, "中心"), (1, 1, "😀"), (2, 1, "short"), (2, 1, "short")],
    )


def test_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="json"):
        convert_files(spark, str(tmp_path), "csv", "json")
