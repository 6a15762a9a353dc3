"""Just enough of the xlsx format (ECMA-376) for tasks to read a first sheet and write a single one."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import cache
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape

MAX_SHEET_ROWS = 1_048_576

# A plain zip entry ends at 2 GiB; this leaves room for the row that crosses the line.
_MAX_SHEET_BYTES = 2**31 - 2**28

_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)
# The 1900 system counts a 29 February 1900 that never was, so only serials from this one on are regular.
_FIRST_REGULAR_SERIAL = 61
# Spreadsheet programs keep 15 digits of a number.
_EXACT_NUMBER_LIMIT = 10**15

# The built-in number formats that show a date only, and those that show a time of day.
_DATE_FORMATS = {*range(14, 18), *range(27, 32), 36, *range(50, 55), 57, 58}
_TIME_FORMATS = {*range(18, 23), *range(32, 36), *range(45, 48), 55, 56}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

_ESCAPE_SEQUENCE = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)


def read_rows(stream: BinaryIO) -> Iterator[tuple[int, list]]:
    """The non-blank rows of a workbook's first sheet: row number and values, without trailing blanks."""
    with zipfile.ZipFile(stream) as archive:
        yield from _Workbook(archive).first_sheet()


def write_rows(
    stream: BinaryIO,
    header: Sequence[str],
    rows: Iterator[Sequence],
    sheet_rows: int = MAX_SHEET_ROWS,
) -> int:
    """Write a workbook with one sheet and return its number of data rows.

    Rows that don't fit are left in the iterator for the next workbook.
    """
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _STATIC_PARTS.items():
            archive.writestr(name, _XML_DECLARATION + xml)
        with archive.open("xl/worksheets/sheet1.xml", "w") as part, io.BufferedWriter(
            part, 2**16
        ) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
            )
            row_no, size = 1, sheet.write(_row_xml(1, header))
            while (
                row_no < sheet_rows
                and size < _MAX_SHEET_BYTES
                and (row := next(rows, None)) is not None
            ):
                row_no += 1
                size += sheet.write(_row_xml(row_no, row))
            sheet.write(b"</sheetData></worksheet>")
    return row_no - 1


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        main_part = self._relationships("")["officeDocument"]
        parts = self._relationships(main_part)
        book = self._parse(main_part)
        namespace = book.tag.removesuffix("workbook")
        self._value, self._inline, self._run, self._text = (
            namespace + tag for tag in ("v", "is", "r", "t")
        )

        sheet = book.findall("{*}sheets/{*}sheet")[0]
        self._sheet_part = parts[
            {key.rpartition("}")[2]: value for key, value in sheet.items()}["id"]
        ]
        uses_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in book.findall("{*}workbookPr")
        )
        self._epoch = _EPOCH_1904 if uses_1904 else _EPOCH_1900
        shared = (
            self._children(parts["sharedStrings"], "{*}sst")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = list(map(self._rich_text, shared))
        self._calendar_styles = _calendar_styles(self._parse(parts.get("styles")))

    def first_sheet(self) -> Iterator[tuple[int, list]]:
        row_no = 0
        for row in self._children(self._sheet_part, "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            if values := self._row_values(row):
                yield row_no, values

    def _children(self, part: str, path: str) -> Iterator[ElementTree.Element]:
        """The children of the element at `path`, taken off the tree as it grows so that it stays small."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as xml:
            while chunk := xml.read(2**15):
                parser.feed(chunk)
                if (parent := document.find(path)) is not None:
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{path}/*")

    def _row_values(self, row: ElementTree.Element) -> list:
        found, column = {}, -1
        for cell in row:
            address = cell.get("r")
            column = (
                _column_index(address.rstrip("0123456789")) if address else column + 1
            )
            value = self._cell_value(cell)
            if value != "":
                found[column] = value
        return list(map(found.get, range(max(found, default=-1) + 1)))

    def _cell_value(self, cell: ElementTree.Element) -> object:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            item = cell.find(self._inline)
            return "" if item is None else self._rich_text(item)
        stored = cell.findtext(self._value, "")
        if not stored or kind in ("str", "e"):
            return _unescape(stored)
        if kind == "s":
            return self._strings[int(stored)]
        if kind == "b":
            return stored in ("1", "true")
        if kind == "d":
            return datetime.fromisoformat(stored).replace(tzinfo=None)
        number = int(stored) if stored.lstrip("-").isdigit() else float(stored)
        shown_as = self._calendar_styles.get(cell.get("s", "0"))
        return self._moment(number, shown_as) if shown_as else number

    def _moment(self, serial: float, shown_as: type) -> object:
        """The date or time of a serial number, or the number itself if it lies outside the calendar."""
        leap_error = (
            self._epoch == _EPOCH_1900 and 1 <= serial < _FIRST_REGULAR_SERIAL - 1
        )
        try:
            moment = self._epoch + timedelta(
                days=leap_error, seconds=math.floor(serial * 86_400 + 0.5)
            )
        except (OverflowError, ValueError):
            return serial
        return (
            moment.date() if shown_as is date and moment.time() == time.min else moment
        )

    def _rich_text(self, item: ElementTree.Element) -> str:
        text = item.findtext(self._text, "")
        for run in item.findall(self._run):
            text += run.findtext(self._text, "")
        return _unescape(text)

    def _parse(self, part: str | None) -> ElementTree.Element:
        return (
            ElementTree.fromstring(self._archive.read(part))
            if part
            else ElementTree.Element("absent")
        )

    def _relationships(self, part: str) -> dict[str, str]:
        """The parts that `part` points to, by relationship id and also by relationship type."""
        folder, name = posixpath.split(part)
        found = {}
        for link in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join("/", folder, link.attrib["Target"])
            ).lstrip("/")
            found[link.attrib["Id"]] = found[link.attrib["Type"].rpartition("/")[2]] = (
                target
            )
        return found


def _calendar_styles(styles: ElementTree.Element) -> dict[str, type]:
    """The cell styles that show a number as a `date` or as a `datetime`."""
    codes = {
        item.get("numFmtId"): item.get("formatCode", "")
        for item in styles.findall("{*}numFmts/{*}numFmt")
    }
    found = {}
    for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf")):
        format_id = style.get("numFmtId", "0")
        symbols = set(_FORMAT_LITERALS.sub("", codes.get(format_id, "")).lower())
        if int(format_id) in _TIME_FORMATS or symbols & set("hs"):
            found[str(index)] = datetime
        elif int(format_id) in _DATE_FORMATS or symbols & set("ymd"):
            found[str(index)] = date
    return found


def _unescape(text: str) -> str:
    return (
        _ESCAPE_SEQUENCE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


@cache
def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"{letters!r} is not a column")
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**place
            for place, letter in enumerate(reversed(letters))
        )
        - 1
    )


@cache
def _column_letters(index: int) -> str:
    higher, last = divmod(index, 26)
    return (_column_letters(higher - 1) if higher else "") + chr(ord("A") + last)


def _row_xml(row_no: int, values: Sequence) -> bytes:
    cells = [
        f'<c r="{_column_letters(column)}{row_no}"{_cell_xml(value)}</c>'
        for column, value in enumerate(values)
        if value not in (None, "")
        and not (isinstance(value, float) and math.isnan(value))
    ]
    return f'<row r="{row_no}">{"".join(cells)}</row>'.encode()


def _cell_xml(value: object) -> str:
    """A cell from its attributes on. Whatever a number or date cell can't hold exactly is written as text."""
    if isinstance(value, bool):
        return f' t="b"><v>{value:d}</v>'
    if isinstance(value, (int, float, Decimal)) and abs(value) < _EXACT_NUMBER_LIMIT:
        return f"><v>{value}</v>"
    if (
        isinstance(value, date)
        and value.toordinal() - _EPOCH_1900.toordinal() >= _FIRST_REGULAR_SERIAL
    ):
        if isinstance(value, datetime):
            return f' s="2"><v>{(value.replace(tzinfo=None) - _EPOCH_1900) / timedelta(days=1)}</v>'
        return f' s="1"><v>{(value - _EPOCH_1900.date()).days}</v>'
    text = _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", str(value))
    return (
        ' t="inlineStr"><is><t xml:space="preserve">'
        + escape(text).replace("\r", "&#13;")
        + "</t></is>"
    )


_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Everything in a one-sheet workbook but the sheet. Style 1 shows a date and style 2 a date and time.
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE}.styles+xml"/>'
        "</Types>"
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_OFFICE_RELS_NS}/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_OFFICE_RELS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets>'
        "</workbook>"
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_OFFICE_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_OFFICE_RELS_NS}/styles" Target="styles.xml"/>'
        "</Relationships>"
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NS}">'
        '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
        '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders>'
        '<cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>'
        '<xf numFmtId="164" applyNumberFormat="1"/></cellXfs>'
        "</styleSheet>"
    ),
}
