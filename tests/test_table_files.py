"""Tests for reading and writing tables as CSV, Parquet and Excel files."""

from datetime import UTC, date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratemart.sources.tables import scan_csv, scan_parquet, write_csv
from ratemart.sources.workbooks import scan_xlsx, write_xlsx
from tests.export_builders import csv_bytes, decode, drop, xlsx_bytes
from tests.helpers import assert_same_rows, create_dataframe, to_tuples


def read_workbooks(folder):
    return [decode(path.read_bytes(), "xlsx") for path in sorted(folder.iterdir())]


def test_empty_csv_has_header_in_requested_encoding(spark, tmp_path):
    write_csv(
        create_dataframe(spark, [], "`日期` string, n int"),
        str(tmp_path / "out"),
        encoding="GB18030",
    )
    assert [path.read_text("gb18030") for path in (tmp_path / "out").glob("*.csv")] == [
        "日期,n\n"
    ]


def test_csv_round_trips_in_gb18030(spark, tmp_path):
    df = create_dataframe(spark, [(" 上海😀,\n", 1)], "`中心` string, n int")
    write_csv(df, str(tmp_path / "out"), encoding="GB18030")
    assert_same_rows(
        scan_csv(spark, str(tmp_path / "out"), encoding="GB18030").select("中心", "n"),
        df,
    )


def test_exports_reject_non_empty_output_directory(spark, tmp_path):
    folder = drop(tmp_path, {"keep.txt": b"mine"})
    for write in (write_csv, write_xlsx):
        with pytest.raises(Exception, match="already exists|not empty"):
            write(spark.range(1), folder)
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_scan_csv_rejects_header_schema_mismatch(spark, tmp_path):
    folder = drop(tmp_path, {"a.csv": csv_bytes(["b", "a"], [" x", 1])})
    assert to_tuples(scan_csv(spark, folder)) == [(" x", 1)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, folder, "a string, b string").collect()


def test_scan_parquet_reads_pandas_nanosecond_timestamps_and_uint64(spark, tmp_path):
    columns = {
        "wall_clock": pa.array([1_709_251_200_000_001_999], pa.timestamp("ns")),
        "instant": pa.array([-1], pa.timestamp("ns", "UTC")),
        "unsigned": pa.array([2**64 - 1], pa.uint64()),
    }
    pq.write_table(pa.table(columns), tmp_path / "a.parquet")
    assert to_tuples(scan_parquet(spark, str(tmp_path))) == [
        (
            datetime(2024, 3, 1, microsecond=1),
            datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
            2**64 - 1,
        )
    ]


def test_scan_parquet_reads_times_and_durations_in_all_units(spark, tmp_path):
    time_types = [pa.time32("s"), pa.time32("ms"), pa.time64("us"), pa.time64("ns")]
    duration_types = [pa.duration(unit) for unit in ("s", "ms", "us", "ns")]
    columns = [pa.array([time(23, 2, 3), None], dtype) for dtype in time_types]
    columns += [pa.array([timedelta(-1, 5), None], dtype) for dtype in duration_types]
    pq.write_table(pa.table(columns, list("abcdefgh")), tmp_path / "a.parquet")
    assert to_tuples(scan_parquet(spark, str(tmp_path))) == [
        ("23:02:03",) * 4 + (timedelta(-1, 5),) * 4,
        (None,) * 8,
    ]


@pytest.mark.parametrize("row_count", [0, 5_000, 5_001])
def test_write_xlsx_preserves_header_and_all_rows(spark, tmp_path, row_count):
    assert to_tuples(
        write_xlsx(spark.range(row_count), str(tmp_path)).select("row_count")
    ) == [(row_count,)]
    (sheet,) = read_workbooks(tmp_path)
    assert (sheet.header, sheet.rows) == (["id"], [[i] for i in range(row_count)])


def test_write_xlsx_splits_workbooks_by_group_and_row_limit(spark, tmp_path):
    small_groups = [
        (label, 1, date(2024, 2, 29))
        for label in (None, "a/b", "a.b", "A/B", "..", "省" * 300)
    ]
    full_sheet_rows = [("full", i, None) for i in range(10)]
    duplicate_rows = [("copies", 1, None)] * 25
    oversized_group = [("rows", i, None) for i in range(95)]
    rows = small_groups + full_sheet_rows + duplicate_rows + oversized_group
    schema = "province string, n int, d date"
    write_xlsx(
        create_dataframe(spark, rows, schema),
        str(tmp_path),
        split_by="province",
        sheet_rows=11,
    )

    sheets = read_workbooks(tmp_path)
    assert all(
        len({row[0] for row in sheet.rows}) == 1 and len(sheet.rows) <= 10
        for sheet in sheets
    )
    assert sum(sheet.rows[0][0] == "full" for sheet in sheets) == 1
    assert_same_rows([row for sheet in sheets for row in sheet.rows], rows)
    assert_same_rows(scan_xlsx(spark, str(tmp_path), schema), rows)


def test_failed_export_leaves_no_files_and_can_be_retried(spark, tmp_path):
    df = spark.range(20).selectExpr(
        "id AS province", "if(id = 9, DATE '+99999-01-01', DATE '2024-03-01') AS d"
    )
    with pytest.raises(Exception, match="out of range"):
        write_xlsx(df, str(tmp_path), split_by="province")
    assert not list(tmp_path.iterdir())
    write_xlsx(df.drop("d"), str(tmp_path), split_by="province")
    assert len(read_workbooks(tmp_path)) == 20


def test_scan_xlsx_raises_on_missing_column_or_corrupt_file(spark, tmp_path):
    drop(
        tmp_path,
        {
            "a.xlsx": xlsx_bytes(["x.1", "y"], [1, True]),
            "b.xlsx": xlsx_bytes(["y", "x.1"], ["b", None]),
        },
    )
    assert_same_rows(scan_xlsx(spark, str(tmp_path)), [("1", "True"), (None, "b")])
    drop(tmp_path, {"c.xlsx": xlsx_bytes(["x.1"], [1])})
    assert to_tuples(scan_xlsx(spark, str(tmp_path / "c.xlsx"), "`x.1` int")) == [(1,)]
    with pytest.raises(Exception, match="c.xlsx: missing column 'y'"):
        scan_xlsx(spark, str(tmp_path)).collect()
    drop(tmp_path, {"c.xlsx": b"made-up junk"})
    with pytest.raises(Exception, match="c.xlsx: not valid xlsx"):
        scan_xlsx(spark, str(tmp_path)).collect()


def test_write_csv_limits_records_per_file(spark, tmp_path):
    write_csv(spark.range(450_000, numPartitions=1), str(tmp_path / "out"))
    files = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "out").glob("*.csv"))
    ]
    assert [(lines[0], len(lines) - 1) for lines in files] == [
        ("id", 200_000),
        ("id", 200_000),
        ("id", 50_000),
    ]
    assert [int(line) for lines in files for line in lines[1:]] == list(range(450_000))
