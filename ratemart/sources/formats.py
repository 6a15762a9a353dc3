"""One file's bytes to columns of cells and back, for checking files and for conversions from and to workbooks.

Files are streamed a block of rows at a time, so a task's memory doesn't depend on their length.
"""

from __future__ import annotations

import codecs
import csv
import io
import json
import math
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, chain, repeat, zip_longest
from typing import BinaryIO, NamedTuple, TextIO
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from ratemart.sources import xlsx

FORMATS = ("csv", "xlsx", "parquet")
BLOCK_ROWS = 2_000
UTF_8 = "utf-8"

_MAX_FIELD_SIZE = 2**31 - 1
# A quoted field: all before its closing quote, that quote if it has one, and any text that wrongly trails it.
_QUOTED_FIELD = re.compile(rb'("(?<![^,\r\n]")[^"]*+(?:""[^"]*+)*+)("?)([^,\r\n]*+)')
# What the parsers raise for damaged bytes. Trouble with the storage reaches them as `StorageFault` instead.
_PARSE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    csv.Error,
    zlib.error,
    zipfile.BadZipFile,
    ElementTree.ParseError,
)

type Cells = pa.Array | Sequence


class UnreadableFileError(Exception):
    """The file is empty, cut off, not in the format that its name claims, or holds values beyond reading."""


class CsvChunk(NamedTuple):
    """Whole lines of CSV, how many records end in them, and the most fields that one of those has."""

    data: bytes
    records: int
    most_fields: int
    ends_record: bool


class RowBlock(NamedTuple):
    """Consecutive data rows, by column. The header is row 1, and stray cells beyond it make further columns."""

    row_numbers: Sequence[int]
    columns: list[Cells]


class TabularData(NamedTuple):
    """A file's header and its blocks. Damage further on raises `UnreadableFile` only when its block is reached."""

    header: list[str]
    blocks: Iterable[RowBlock]


def decode(
    stream: BinaryIO, file_format: str, encoding: str | None = UTF_8
) -> TabularData:
    """Read a file. The `encoding` applies to CSV only."""
    _rewind(stream)
    with _wrap_parse_errors(file_format):
        if file_format == "csv":
            header, text = _open_csv(stream, encoding)
            blocks = _rows_to_blocks(
                enumerate(filter(None, csv.reader(text)), 2), len(header)
            )
        else:
            header, blocks = (
                _decode_xlsx(stream)
                if file_format == "xlsx"
                else _decode_parquet(stream)
            )
    return TabularData(header, _iter_wrapping_parse_errors(blocks, file_format))


def normalize_csv(
    stream: BinaryIO, encoding: str, chunk_size: int = 2**20
) -> tuple[list[str], Iterator[CsvChunk]]:
    """A CSV file's header, and the rest of it in UTF-8, with line feeds and well-formed quotes. No field is parsed."""
    _rewind(stream)
    with _wrap_parse_errors("csv"):
        header, text = _open_csv(stream, encoding)
    return header, _iter_wrapping_parse_errors(_csv_chunks(text, chunk_size), "csv")


def as_text(value: object) -> str | None:
    """A cell as text: times as YYYY-MM-DD HH:MM:SS, bytes in hexadecimal and nested values as JSON."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bytes):
        return value.hex()
    if isinstance(value, (list, dict)):
        return json.dumps(
            value, ensure_ascii=False, separators=(",", ":"), default=as_text
        )
    return "NaN" if isinstance(value, float) and math.isnan(value) else str(value)


def as_values(cells: Cells) -> Sequence:
    """A column as plain values, with bytes and nested values as their text."""
    if not isinstance(cells, pa.Array):
        return cells
    try:
        values = cells.to_pylist(maps_as_pydicts="strict")
        return [
            as_text(value) if isinstance(value, (bytes, list, dict)) else value
            for value in values
        ]
    except (ValueError, LookupError, OverflowError, TypeError) as error:
        raise UnreadableFileError(
            f"a {cells.type} value has no text form: {error}"
        ) from error


def text_column(cells: Cells) -> pa.Array:
    """`as_text` for a whole column. Only the types that Arrow would spell differently go cell by cell."""
    if not isinstance(cells, pa.Array):
        is_text = set(map(type, cells)) <= {str, type(None)}
        return pa.array(cells if is_text else list(map(as_text, cells)), pa.string())
    if pa.types.is_dictionary(cells.type):
        return text_column(cells.dictionary).take(cells.indices)
    if cells.type in (
        pa.string(),
        pa.large_string(),
        pa.date32(),
    ) or pa.types.is_integer(cells.type):
        return cells.cast(pa.string())
    if pa.types.is_timestamp(cells.type) and not cells.type.tz:
        return pc.replace_substring_regex(cells.cast(pa.string()), r"\.0+$", "")
    return text_column(as_values(cells))


def write_text(stream: BinaryIO, pieces: Iterable[str], encoding: str) -> None:
    for data in codecs.iterencode(pieces, encoding):
        stream.write(data)


def encode_csv(stream: BinaryIO, grid: TabularData, encoding: str = UTF_8) -> None:
    def lines(rows: Iterable[Sequence]) -> str:
        text = io.StringIO(newline="")
        csv.writer(text).writerows(rows)
        return text.getvalue()

    def rows_of(block: RowBlock) -> Iterable[Sequence]:
        return zip(
            *(
                text_column(cells).to_numpy(zero_copy_only=False)
                for cells in block.columns
            )
        )

    write_text(
        stream, map(lines, chain([[grid.header]], map(rows_of, grid.blocks))), encoding
    )


def encode_xlsx(stream: BinaryIO, grid: TabularData) -> Iterator[Sequence]:
    """Write one sheet, and return the rows that don't fit in it."""
    rows = (row for block in grid.blocks for row in zip(*map(as_values, block.columns)))
    xlsx.write_rows(stream, grid.header, rows)
    return rows


def encode_parquet(
    stream: BinaryIO,
    grid: TabularData,
    types: Sequence[pa.DataType],
    row_group_blocks: int = 32,
) -> int:
    """Write Arrow columns as `types`, and return the number of rows. Columns beyond the header get a blank name."""
    schema = pa.schema(zip_longest(grid.header, types, fillvalue=""))
    rows = 0

    def typed(block: RowBlock) -> pa.RecordBatch:
        columns = zip_longest(
            block.columns, types, fillvalue=pa.nulls(len(block.row_numbers))
        )
        return pa.record_batch(
            [cells.cast(dtype) for cells, dtype in columns], schema=schema
        )

    with pq.ParquetWriter(stream, schema) as writer:
        for batches in batched(map(typed, grid.blocks), row_group_blocks):
            writer.write_table(pa.Table.from_batches(batches))
            rows += sum(map(len, batches))
    return rows


@contextmanager
def _wrap_parse_errors(file_format: str) -> Iterator[None]:
    try:
        yield
    except _PARSE_ERRORS as error:
        raise UnreadableFileError(f"not valid {file_format}: {error}") from error


def _iter_wrapping_parse_errors[T](items: Iterable[T], file_format: str) -> Iterator[T]:
    with _wrap_parse_errors(file_format):
        yield from items


def _rewind(stream: BinaryIO) -> None:
    if not stream.seek(0, io.SEEK_END):
        raise UnreadableFileError("the file is empty")
    stream.seek(0)


def _open_csv(stream: BinaryIO, encoding: str) -> tuple[list[str], TextIO]:
    """The header, and the text after it."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    text = io.TextIOWrapper(stream, encoding, newline="")
    lines = chain(
        [text.readline().removeprefix("\N{BYTE ORDER MARK}")], iter(text.readline, "")
    )
    return next(filter(None, csv.reader(lines)), []), text


def _csv_chunks(text: TextIO, chunk_size: int) -> Iterator[CsvChunk]:
    unfinished = b""
    while data := (text.read(chunk_size) + text.readline()).encode():
        reopening = b'"' if unfinished else b""
        pieces = _QUOTED_FIELD.split(reopening + data)
        outside, closings, trailing = pieces[::4], pieces[2::4], pieces[3::4]
        if b"\r" in data or any(trailing):
            pieces[::4] = outside = [piece.replace(b"\r", b"\n") for piece in outside]
            pieces[2::4], pieces[3::4] = [
                piece.replace(b'"', b'""') for piece in trailing
            ], closings
            data = b"".join(pieces).removeprefix(reopening)
        records = (unfinished + b'"'.join(outside)).split(b"\n")
        unfinished = records.pop() if closings[-1:] == [b""] else b""
        most_commas = max(
            map(bytes.count, filter(None, records), repeat(b",")), default=-1
        )
        yield CsvChunk(
            data, len(records) - records.count(b""), most_commas + 1, not unfinished
        )
    if unfinished:
        raise csv.Error("a quoted field is never closed")


def _decode_xlsx(stream: BinaryIO) -> TabularData:
    rows = xlsx.read_rows(stream)
    row_no, cells = next(rows, (1, []))
    if row_no > 1:
        return TabularData([""], _rows_to_blocks(chain([(row_no, cells)], rows), 1))
    return TabularData(
        [as_text(cell) or "" for cell in cells], _rows_to_blocks(rows, len(cells))
    )


def _decode_parquet(stream: BinaryIO) -> TabularData:
    file = pq.ParquetFile(stream, buffer_size=2**20)

    def blocks() -> Iterator[RowBlock]:
        row_no = 2
        for batch in file.iter_batches(5 * BLOCK_ROWS, use_threads=False):
            batch.validate(full=True)
            yield RowBlock(range(row_no, row_no + len(batch)), batch.columns)
            row_no += len(batch)

    return TabularData(file.schema_arrow.names, blocks())


def _rows_to_blocks(
    rows: Iterable[tuple[int, Sequence]], width: int
) -> Iterator[RowBlock]:
    """Numbered rows as blocks of at least `width` columns. Short rows are padded with nulls."""
    for chunk in batched(rows, BLOCK_ROWS):
        row_numbers, records = zip(*chunk)
        columns = list(zip_longest(*records))
        yield RowBlock(
            row_numbers, columns + [(None,) * len(chunk)] * (width - len(columns))
        )
