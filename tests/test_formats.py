"""Tests for the file codecs, run without Spark. Corrupt input files are synthetic."""

import io
import zipfile
from datetime import date, datetime
from types import SimpleNamespace
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemart.sources import formats, xlsx
from ratemart.sources.formats import RowBlock, TabularData, UnreadableFileError
from ratemart.sources.storage import Folder, StorageError
from tests.export_builders import (
    BUILDERS,
    CHINESE_DATE_STYLE,
    DATE_STYLE,
    TIME_STYLE,
    UNIT_STYLE,
    decode,
    build_workbook,
)

without_deadline = settings(deadline=None, database=None)


def encode_to_bytes(encoder, header, rows, column=tuple):
    sink = io.BytesIO()
    encoder(
        sink,
        TabularData(
            header, [RowBlock(range(len(rows)), list(map(column, zip(*rows))))]
        ),
    )
    return sink.getvalue()


@pytest.mark.parametrize(
    "namespace",
    [
        "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
        "http://purl.oclc.org/ooxml/spreadsheetml/main",
    ],
)
def test_reads_all_xlsx_text_cell_types(namespace):
    shared_strings_xml = "<si><t> a </t></si><si><r><t>破</t></r><r><rPr><b/></rPr><t>损</t></r><rPh><t>po</t></rPh></si>"
    cells_xml = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="inlineStr"><is><r><t>x</t></r><r><t>_x000D_</t></r></is></c>'
        '<c t="str"><f>A1</f><v>calculated</v></c><c t="e"><v>#N/A</v></c>'
    )
    content = build_workbook(
        f"<row>{cells_xml}</row>", shared_strings_xml, namespace=namespace
    )
    assert list(xlsx.read_rows(io.BytesIO(content))) == [
        (1, [" a ", "破损", "x\r", "calculated", "#N/A"])
    ]


@pytest.mark.parametrize(
    ("serial", "style", "date1904", "expected"),
    [
        (45351, DATE_STYLE, False, date(2024, 2, 29)),
        (43889, DATE_STYLE, True, date(2024, 2, 29)),
        (45351, CHINESE_DATE_STYLE, False, date(2024, 2, 29)),
        (45351, TIME_STYLE, False, datetime(2024, 2, 29)),
        (45351.333333333, TIME_STYLE, False, datetime(2024, 2, 29, 8)),
        (45351.999999, TIME_STYLE, False, datetime(2024, 3, 1)),
        (59, DATE_STYLE, False, date(1900, 2, 28)),
        (45351, UNIT_STYLE, False, 45351),
        (10**12, DATE_STYLE, False, 10**12),
    ],
)
def test_date_cells(serial, style, date1904, expected):
    content = build_workbook(
        f'<row><c s="{style}"><v>{serial}</v></c></row>', date1904=date1904
    )
    assert list(xlsx.read_rows(io.BytesIO(content))) == [(1, [expected])]


def test_sparse_sheet_preserves_row_numbers_and_extra_cells():
    rows_xml = (
        '<row r="1"><c r="A1" t="str"><v>a</v></c><c r="B1"><v>2</v></c></row>'
        '<row r="2"><c r="A2" s="1"/><c r="B2" t="inlineStr"><is><t/></is></c></row>'
        '<row r="7"><c r="C7" t="b"><v>0</v></c></row>'
    )
    assert decode(build_workbook(rows_xml), "xlsx") == (
        ["a", "2"],
        [[None, None, False]],
        [7],
    )


def test_csv_dialect():
    content = '\N{BYTE ORDER MARK}"a",b\r\n"x,""y""\r\nz",c:\\\n\n,\r\nshort'.encode()
    decoded = decode(content, "csv")
    assert (decoded.header, decoded.rows) == (
        ["a", "b"],
        [['x,"y"\r\nz', "c:\\"], ["", ""], ["short", None]],
    )


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_empty_and_unrecognized_files_are_unreadable(file_format):
    for content in (b"", "日期,省区".encode("gbk")):
        with pytest.raises(UnreadableFileError):
            decode(content, file_format)


@pytest.mark.parametrize("file_format", ["xlsx", "parquet"])
def test_corrupt_files_raise_only_unreadable_file_error(file_format):
    content = BUILDERS[file_format](["a", "b"], ["x", 1], ["y", 2])
    for offset in range(len(content)):
        with pytest.raises(UnreadableFileError):
            decode(content[:offset], file_format)
        try:
            decode(
                content[:offset]
                + bytes([content[offset] ^ 0x5A])
                + content[offset + 1 :],
                file_format,
            )
        except UnreadableFileError:
            continue


cells = st.one_of(
    st.text(min_size=1),
    st.sampled_from(["_x0041_", "_x005F_x0041_", "_x0041\x01", "=1+1", "a\r\nb"]),
    st.booleans(),
    st.integers(-(10**15) + 1, 10**15 - 1),
    st.floats(-1e14, 1e14),
    st.dates(date(1900, 3, 1)),
    st.datetimes(datetime(1900, 3, 1)).map(
        lambda timestamp: timestamp.replace(microsecond=0)
    ),
)


@without_deadline
@given(st.lists(st.tuples(st.none() | cells, cells).map(list)))
def test_xlsx_round_trip(rows):
    assert decode(encode_to_bytes(formats.encode_xlsx, ["a", " b"], rows), "xlsx")[
        :2
    ] == (["a", " b"], rows)


@without_deadline
@given(st.lists(st.lists(st.text(), min_size=2, max_size=2)))
def test_csv_round_trip(rows):
    assert decode(encode_to_bytes(formats.encode_csv, ["a", ""], rows), "csv")[:2] == (
        ["a", ""],
        rows,
    )


def test_xlsx_writes_unrepresentable_values_as_text():
    header = [str(i) for i in range(800)]
    row = [2**53 + 1, date(1800, 1, 1), float("inf"), b"\x01", [1, None]]
    content = encode_to_bytes(formats.encode_xlsx, header, [row], column=pa.array)
    decoded = decode(content, "xlsx")
    assert (decoded.header, decoded.rows[0][:5]) == (
        header,
        ["9007199254740993", "1800-01-01", "inf", "01", "[1,null]"],
    )
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        declared_parts = {
            part.get("PartName")
            for part in ElementTree.fromstring(archive.read("[Content_Types].xml"))
        }
        assert declared_parts - {None} <= {f"/{name}" for name in archive.namelist()}


def test_xlsx_writes_nan_as_empty_cell():
    assert decode(
        encode_to_bytes(formats.encode_xlsx, ["a", "b"], [[float("nan"), 0]]), "xlsx"
    ).rows == [[None, 0]]


@pytest.mark.parametrize(
    "column",
    [
        pa.array([" a", "", None], pa.large_string()),
        pa.array(["a", None, "a"]).dictionary_encode(),
        pa.array([2**64 - 1, None], pa.uint64()),
        pa.array([1e21, 20_000.0, float("nan"), None]),
        pa.array([True, False, None]),
        pa.array([date(2024, 2, 29), date(987, 1, 2), None]),
        pa.array([datetime(2024, 3, 1), datetime(2024, 3, 1, 8, 0, 10, 500), None]),
        pa.array([[1, None], None]),
        pa.nulls(2),
    ],
    ids=lambda column: str(column.type),
)
def test_column_formatting_matches_scalar_formatting(column):
    assert formats.text_column(column).to_pylist() == list(
        map(formats.as_text, column.to_pylist())
    )


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_decodes_file_too_large_to_buffer(file_format):
    rows = [[str(i)] for i in range(25 * formats.BLOCK_ROWS + 5)]
    assert decode(BUILDERS[file_format](["n"], *rows), file_format) == (
        ["n"],
        rows,
        list(range(2, len(rows) + 2)),
    )


def test_failed_write_leaves_no_partial_file(tmp_path):
    folder = Folder(f"file://{tmp_path}")
    with pytest.raises(ZeroDivisionError), folder.drafts() as staging, folder.create(
        "a.xlsx", staging
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())


def test_concurrently_created_file_is_not_overwritten(tmp_path):
    folder = Folder(f"file://{tmp_path}")
    with folder.drafts() as staging, folder.create("a.csv", staging) as stream:
        stream.write(b"mine")
        (tmp_path / "a.csv").write_bytes(b"theirs")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"theirs"]


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_storage_error_is_not_reported_as_corrupt_file(tmp_path, file_format):
    class FailingReader(pa.BufferReader):
        def readinto(self, buffer):
            raise OSError("made-up outage")

    folder = Folder(f"file://{tmp_path}")
    folder.filesystem = SimpleNamespace(
        open_input_file=lambda _: FailingReader(bytes(2**21))
    )
    with pytest.raises(StorageError, match="made-up outage"):
        formats.decode(folder.open("any"), file_format)
