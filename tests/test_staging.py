"""Tests that splitting files across tasks preserves their rows. All inputs, including malformed ones, are synthetic."""

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratemart.feeds import VOLUME
from ratemart.session import session_settings
from ratemart.sources.exports import scan_exports
from ratemart.sources.inspection import infer_csv_types
from ratemart.sources.manifest import list_files, files_from_archive, table_files
from ratemart.sources.staging import TASK_BYTES_SETTING, stage_files
from tests.export_builders import csv_bytes, drop, volume_record, xlsx_bytes
from tests.helpers import assert_same_rows, create_dataframe, to_tuples

RECORDS = [volume_record(center=f'破损 "{i}",\n{i}', unloaded=i) for i in range(60)]


@pytest.fixture(autouse=True)
def tiny_tasks(spark):
    with session_settings(spark, {TASK_BYTES_SETTING: "1000"}):
        yield


def encode_parquet_row_groups(records):
    sink = io.BytesIO()
    pq.write_table(
        pa.table(list(map(list, zip(*records))), VOLUME.headers),
        sink,
        row_group_size=20,
    )
    return sink.getvalue()


def ends_inside_quotes(text):
    return list(csv.reader(io.StringIO(text + "\nend", newline="")))[-1] != ["end"]


def test_csv_splits_on_record_boundaries_regardless_of_quoting(spark, tmp_path):
    rng = random.Random(1)
    alphabets = [
        'a,\n"',
        'ab破,\n\r"',
        "a" * 300 + ',\n"',
        "a\n" * 900 + ',"',
        'a,""""""\n',
        "a,\r",
    ]
    texts = {
        f"{i}.csv": '"h\n"\n' + "".join(rng.choices(alphabet, k=6_000))
        for i, alphabet in enumerate(alphabets)
    }
    texts["one long field.csv"] = (
        'h\n5" pipe\n"' + "line\n" * 700 + '"\n' + "after\n" * 400
    )
    texts = {
        name: text + '"' * ends_inside_quotes(text) for name, text in texts.items()
    }
    contents = {name: text.encode("utf-8-sig") for name, text in texts.items()}
    staged = stage_files(table_files(list_files(spark, drop(tmp_path, contents))))
    assert sum(len(scan.rows.inputFiles()) for scan in staged.scans()) > 3 * len(texts)

    actual = [
        (name, row_no, [cell or "" for cell in cells])
        for name, row_no, cells in to_tuples(staged.cells())
    ]
    expected = {
        name: list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for name, text in texts.items()
    }
    assert_same_rows(
        actual,
        [
            (name, *row)
            for name, records in expected.items()
            for row in enumerate(records[1:], 2)
        ],
    )


def test_large_file_rows_are_read_exactly_once(spark, tmp_path):
    files = {
        "下车.csv": csv_bytes(VOLUME.headers, *RECORDS, line_end="\r\n").rstrip(),
        "下车.parquet": encode_parquet_row_groups(RECORDS),
        "下车.xlsx": xlsx_bytes(VOLUME.headers, *RECORDS),
    }
    df = scan_exports(spark, drop(tmp_path, files), VOLUME)
    assert_same_rows(
        df,
        [
            (name, row_no, *record)
            for name in files
            for row_no, record in enumerate(RECORDS, 2)
        ],
    )

    plan = df.drop("sheet_row")._jdf.queryExecution().executedPlan().toString()
    assert "FileScan csv" in plan and "FileScan parquet [下车票数" in plan
    assert "Arrow" not in plan and "Window" not in plan


def test_csv_types_are_inferred_across_splits(spark, tmp_path):
    content = csv_bytes(["a", "b"], *[["1", "2"]] * 900, ["1.5"])
    listed_files = list_files(spark, drop(tmp_path, {"a.csv": content}))
    archive_df = create_dataframe(
        spark,
        [("a.csv", content)],
        "file_path string, content binary, arrived_at timestamp",
    )
    for files in (listed_files, files_from_archive(archive_df)):
        types_df = infer_csv_types(files).drop("file_path").orderBy("column_no")
        assert to_tuples(types_df) == [(1, "a", "double", 0), (2, "b", "double", 1)]


def test_cells_scan_count_is_independent_of_schema_count(spark, tmp_path, capsys):
    for i in range(20):
        pq.write_table(
            pa.table({f"z{i}": [i, None], "a": ["x", "y"]}), tmp_path / f"{i}.parquet"
        )
    cells_df = stage_files(
        table_files(list_files(spark, drop(tmp_path, {"short.csv": b"z,a\n1\n"})))
    ).cells()
    cells_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    expected = [
        (f"{i}.parquet", *row)
        for i in range(20)
        for row in ((2, [str(i), "x"]), (3, [None, "y"]))
    ]
    assert_same_rows(cells_df, [*expected, ("short.csv", 2, ["1"])])
