"""Converting one file from or to a workbook, inside a task."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc

from ratemart.feeds import MISSING_MARKER
from ratemart.sources import formats, xlsx
from ratemart.sources.formats import RowBlock, TabularData, UnreadableFileError
from ratemart.sources.storage import Destination, open_folder
from ratemart.sources.tasks import open_file

_CELL_TYPES = {
    int: pa.int64(),
    float: pa.float64(),
    bool: pa.bool_(),
    date: pa.date32(),
    datetime: pa.timestamp("us"),
}

# Numbers that a spreadsheet shows exactly as they are spelled: no leading or trailing zeros, and short.
_PLAIN_NUMBER = re.compile(
    r"(?=.{1,15}\Z)(0|-?[1-9][0-9]*|-?(0|[1-9][0-9]*)\.[0-9]{0,3}[1-9])"
)


def convert_sheet(
    destination: Destination, encodings: Sequence[str], file: dict
) -> dict:
    """Write the file's `target_path` and measure it. A repeated task finds its earlier targets and leaves them."""
    try:
        with open_file(file) as source:
            encoding = (
                _detect_encoding(file, encodings)
                if file["file_format"] == "csv"
                else None
            )
            grid = formats.decode(source, file["file_format"], encoding)
            with destination.create(file["target_path"]) as target:
                sequels = _write_target(target, grid, file, destination)
    except UnreadableFileError as error:
        return {"error": str(error)}
    return {
        "encoding": encoding,
        **_compute_output_metrics([file["target_path"], *sequels], destination),
    }


def _detect_encoding(file: dict, encodings: Sequence[str]) -> str:
    try:
        with open_file(file) as stream:
            deque(formats.normalize_csv(stream, encodings[0])[1], maxlen=0)
        return encodings[0]
    except UnreadableFileError:
        if len(encodings) == 1:
            raise
        return _detect_encoding(file, encodings[1:])


def _write_target(
    target: BinaryIO, grid: TabularData, file: dict, destination: Destination
) -> list[str]:
    """Returns the names of any further workbooks. They are complete before the first one appears."""
    if destination.file_format == "csv":
        formats.encode_csv(target, grid, destination.encoding)
    elif destination.file_format == "parquet":
        formats.encode_parquet(target, *_infer_sheet_types(grid))
    else:
        blocks = (
            map(_parse_numeric_cells, grid.blocks)
            if file["file_format"] == "csv"
            else grid.blocks
        )
        remaining = formats.encode_xlsx(target, TabularData(grid.header, blocks))
        return list(
            _write_overflow_workbooks(grid.header, remaining, file, destination)
        )
    return []


def _write_overflow_workbooks(
    header: list[str], rows: Iterator[Sequence], file: dict, destination: Destination
) -> Iterator[str]:
    """A digest of the source in their names keeps them apart from every file that isn't this very sequel."""
    digest = None
    for number, first in enumerate(rows, 2):
        if digest is None:
            with open_file(file) as source:
                digest = hashlib.file_digest(source, "sha256").hexdigest()[:12]
        name = f"{file['stem']}~{digest}-{number:04d}.xlsx"
        with destination.create(name) as stream:
            xlsx.write_rows(stream, header, chain([first], rows))
        yield name


def _compute_output_metrics(names: list[str], destination: Destination) -> dict:
    rows = width = filled = 0
    unfilled = pa.array([None, "", MISSING_MARKER])
    for name in names:
        with open_folder(destination.folder).open(name) as stream:
            header, blocks = formats.decode(
                stream, destination.file_format, destination.encoding
            )
            width = max(width, len(header))
            for row_numbers, columns in blocks:
                cells = pa.chunked_array(map(formats.text_column, columns), pa.string())
                filled += (
                    len(cells) - pc.sum(pc.is_in(cells, unfilled), min_count=0).as_py()
                )
                rows, width = rows + len(row_numbers), max(width, len(columns))
    return {"row_count": rows, "column_count": width, "filled_cells": filled}


def _parse_numeric_cells(block: RowBlock) -> RowBlock:
    """Let spreadsheet users calculate with numbers, but keep codes such as `0000105` as text."""

    def cell(field: str | None) -> object:
        return Decimal(field) if field and _PLAIN_NUMBER.fullmatch(field) else field

    return RowBlock(
        block.row_numbers, [list(map(cell, fields)) for fields in block.columns]
    )


def _infer_sheet_types(sheet: TabularData) -> tuple[TabularData, list[pa.DataType]]:
    """A sheet's text, and for each column the type that holds all its cells exactly, which may again be text."""
    blocks = []
    kinds = defaultdict(set)
    largest = defaultdict(int)
    for row_numbers, columns in sheet.blocks:
        blocks.append(RowBlock(row_numbers, list(map(formats.text_column, columns))))
        for place, cells in enumerate(columns):
            kinds[place].update(map(type, cells))
            largest[place] = max(
                [
                    largest[place],
                    *(abs(cell) for cell in cells if isinstance(cell, int)),
                ]
            )
    places = range(max(len(sheet.header), len(kinds)))
    return TabularData(sheet.header, blocks), [
        _common_type(kinds[place] - {type(None)}, largest[place]) for place in places
    ]


def _common_type(kinds: set[type], largest_integer: int) -> pa.DataType:
    if kinds == {int, float} and largest_integer <= 2**53:
        return pa.float64()
    if len(kinds) == 1 and largest_integer < 2**63:
        return _CELL_TYPES.get(kinds.pop(), pa.string())
    return pa.string()
