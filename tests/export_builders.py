"""Builders for test export files, independent of the library's writers. All content is synthetic."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from ratemart.sources import formats

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

DATE_STYLE = 1
TIME_STYLE = 2
CHINESE_DATE_STYLE = 3
UNIT_STYLE = 4


class DecodedFile(NamedTuple):
    header: list[str]
    rows: list[list]
    row_numbers: list[int]


def csv_bytes(*rows: Sequence, line_end: str = "\n") -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode()


def parquet_bytes(header: Sequence[str], *rows: Sequence) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(
        pa.table(
            [[row[index] for row in rows] for index in range(len(header))], list(header)
        ),
        buffer,
    )
    return buffer.getvalue()


def xlsx_bytes(*rows: Sequence) -> bytes:
    def render_cell(value: object) -> str:
        if isinstance(value, bool):
            return f'<c t="b"><v>{value:d}</v></c>'
        if isinstance(value, (int, float)):
            return f"<c><v>{value}</v></c>"
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(str(value))}</t></is></c>'
        )

    return build_workbook(
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
    )


def build_workbook(
    rows_xml: str,
    strings_xml: str = "",
    date1904: bool = False,
    namespace: str = SPREADSHEET_NS,
) -> bytes:
    """Build an XLSX workbook whose first sheet is stored as `sheet2.xml` and referenced by an absolute part name."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("worksheet", "worksheets/sheet1.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{namespace}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{date1904:d}"/><sheets>'
            '<sheet name="data" sheetId="2" r:id="r0"/><sheet name="notes" sheetId="1" r:id="r1"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{namespace}"><row><c><v>0</v></c></row></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{namespace}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{namespace}">{strings_xml}</sst>',
        "xl/styles.xml": (
            f'<styleSheet xmlns="{namespace}"><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
            '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="31"/><xf numFmtId="165"/></cellXfs></styleSheet>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


BUILDERS = {"csv": csv_bytes, "xlsx": xlsx_bytes, "parquet": parquet_bytes}


def drop(output_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def volume_record(
    biz_date: str = "2024-03-01", center: str = "A", unloaded: object = 1000
) -> list:
    return [biz_date, "East", "001", center, "X", unloaded]


def damage_record(biz_date: str = "2024-03-01", center: str = "A") -> list:
    return [
        biz_date,
        "East",
        "001",
        center,
        "X",
        "NaN",
        "否",
        "大件",
        "是",
        7,
        f"{biz_date} 08:00:00",
        1.5,
        None,
    ]


def decode(content: bytes, file_format: str) -> DecodedFile:
    """Decode a file with the library's reader and return its contents as plain lists."""
    header, blocks = formats.decode(io.BytesIO(content), file_format)
    decoded = DecodedFile(header, [], [])
    for row_numbers, columns in blocks:
        decoded.rows.extend(map(list, zip(*map(formats.as_values, columns))))
        decoded.row_numbers.extend(row_numbers)
    return decoded
