"""Staging of export files for Spark's native readers.

Exports vary in column order and types, some are corrupt, and Spark's file index skips names that start with `_` or
`.`. Tasks therefore inspect each file first and copy the readable ones, under safe names, into one shared folder per
schema (`layout`). Each folder is then read in one scan. Only workbooks, which Spark can't read, are decoded by the tasks.
"""

from __future__ import annotations

import hashlib
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from itertools import batched, chain, zip_longest
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.csv as pv
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ratemart.feeds import BIZ_DATE
from ratemart.functions.text import csv_field_count, quoted, format_value
from ratemart.session import (
    materialize,
    run_concurrently,
    scratch_path,
    session_settings,
)
from ratemart.sources import formats
from ratemart.sources.concatenation import concatenate_files
from ratemart.sources.formats import UTF_8, Cells, UnreadableFileError
from ratemart.sources.manifest import find_files
from ratemart.sources.postgres import postgres_type
from ratemart.sources.storage import open_folder, qualify_path
from ratemart.sources.tasks import map_files, open_file, repartition_by_size

HeaderRule = Callable[[str], str]
PartWriterFactory = Callable[[int], AbstractContextManager[pa.NativeFile]]

# Spark can't split multiline CSV, so a staged copy rolls over to a new part file after this many bytes.
TASK_BYTES_SETTING = "spark.ratemart.files.bytesPerTask"

_DEFAULT_TASK_BYTES = 16 * 2**20
_FIRST_DATA_ROW = 2
_SCANS_PER_JOB = 8
# Spark would otherwise spread each layout over all cores, however few files it has.
_FILE_PACKING_SETTINGS = {"spark.sql.files.minPartitionNum": "1"}
_INSPECTION_SCHEMA = (
    "file_key string, error string, encoding string, header array<string>, header_width int, names array<string>, "
    "database_types array<string>, row_count bigint, layout string, layout_folder string, places array<int>"
)
_STAGED_CSV_OPTIONS = {
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "columnNameOfCorruptRecord": "short_record",
}
_SUPPORTED_TYPES = {
    *(
        pa.bool_(),
        pa.int8(),
        pa.int16(),
        pa.int32(),
        pa.int64(),
        pa.float32(),
        pa.float64(),
    ),
    *(
        pa.string(),
        pa.large_string(),
        pa.date32(),
        pa.timestamp("ms"),
        pa.timestamp("us"),
    ),
}


class StoredColumn(NamedTuple):
    """A column in a scan. Only Parquet stores the source `name`; other formats take it from the file's header."""

    name: str
    dtype: str

    @property
    def value(self) -> Column:
        return F.col(quoted(self.name))


class Scan(NamedTuple):
    """The `rows` of all files that share a layout, with `file_key` and `sheet_row` (the header is row 1)."""

    file_format: str
    rows: DataFrame
    columns: list[StoredColumn]


@dataclass(frozen=True)
class StagedFiles:
    """Metadata for the staged `files` (see `inspect_files`) and the distinct `layouts` of their copies."""

    files: DataFrame
    layouts: list[Row]

    def scans(self, feed: str | None = None) -> Iterator[Scan]:
        """Yield one scan per layout, optionally filtered by feed. CSV rows are numbered only if `sheet_row` is used."""
        spark = self.files.sparkSession
        part_name = F.col("_metadata.file_name")
        for layout_feed, file_format, layout, folder in self.layouts:
            if feed not in (None, layout_feed):
                continue
            if file_format == "parquet":
                df = spark.read.schema(layout).parquet(folder)
                fields, df = df.schema, df.withColumn(
                    "sheet_row", F.col("_metadata.row_index") + _FIRST_DATA_ROW
                )
            else:
                ddl_prefix = "sheet_row bigint, " if file_format == "xlsx" else ""
                df = spark.read.options(**_STAGED_CSV_OPTIONS).csv(
                    folder, f"{ddl_prefix}{layout}, short_record string"
                )
                fields = [
                    field
                    for field in df.schema
                    if field.name not in ("sheet_row", "short_record")
                ]
            df = df.withColumns(
                {
                    "file_key": F.substring_index(part_name, "-", 1),
                    "file_part": part_name,
                }
            )
            if file_format == "csv":
                part_row_number = F.row_number().over(
                    Window.partitionBy("file_part").orderBy("read_order")
                )
                df = df.withColumn("read_order", F.monotonically_increasing_id())
                first_row = F.substring_index("file_part", "-", -1).cast("bigint")
                df = df.withColumn("sheet_row", first_row + part_row_number - 1)
            yield Scan(
                file_format,
                df,
                [
                    StoredColumn(field.name, field.dataType.simpleString())
                    for field in fields
                ],
            )

    def cells(self, feed: str | None = None) -> DataFrame:
        """Return each row's `file_path`, `sheet_row` and `cells` (strings in header order, null where empty)."""
        files = self.files.select("file_key", "file_path", "file_format", "places")

        def select_cells(scan: Scan) -> DataFrame:
            values = F.array(
                *(format_value(column.value, column.dtype) for column in scan.columns)
            )
            if scan.file_format == "csv":
                values = F.slice(
                    values,
                    1,
                    F.coalesce(
                        csv_field_count(F.col("short_record")), F.lit(len(scan.columns))
                    ),
                )
            return scan.rows.select("file_key", "sheet_row", values.alias("cells"))

        empty_df = files.limit(0).selectExpr(
            "file_key", "0L AS sheet_row", "array(file_key) AS cells"
        )
        df = _union_of_scans(
            list(map(select_cells, self.scans(feed))) or [empty_df]
        ).join(files, "file_key")
        reordered = F.transform("places", lambda index: F.col("cells")[index])
        cells = F.when(F.col("file_format") == "parquet", reordered).otherwise(
            F.col("cells")
        )
        return df.select("file_path", "sheet_row", cells.alias("cells"))


def inspect_files(files: DataFrame, header_rule: HeaderRule = str.strip) -> DataFrame:
    """Validate the full contents of each file from `table_files`, setting `error` for unreadable files.

    Readable files get their `header`, its `names` as normalized by `header_rule`, and their `row_count`. Extra cells
    beyond `header_width` get a blank column name so that no data is lost. Storage errors are not reported as bad
    files: they fail the task so that Spark retries it.
    """

    def inspect_file(file: dict) -> dict:
        return _inspect_file(
            file,
            lambda _: pa.MockOutputStream(),
            header_rule,
            [UTF_8],
            _DEFAULT_TASK_BYTES,
        )

    return map_files(repartition_by_size(files), inspect_file, _INSPECTION_SCHEMA)


def stage_files(
    files: DataFrame,
    header_rule: HeaderRule = str.strip,
    encodings: Sequence[str] = (UTF_8,),
) -> StagedFiles:
    """Inspect files and stage them for scanning. Each CSV file uses the first of `encodings` that decodes it fully."""
    spark = files.sparkSession
    uri = qualify_path(spark, scratch_path(spark, "staged"))
    part_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))

    def stage_file(temp_dir: str, file: dict) -> dict:
        folder, parts = open_folder(uri), {}

        def open_part(first_row: int) -> pa.NativeFile:
            if first_row == _FIRST_DATA_ROW:
                parts.clear()
            parts[first_row] = f"{temp_dir}/{uuid.uuid4().hex}"
            return folder.write(parts[first_row])

        metadata = _inspect_file(file, open_part, header_rule, encodings, part_bytes)
        if not metadata.get("row_count"):
            return metadata
        subfolder = _hash_values(file["feed"], file["file_format"], metadata["layout"])
        open_folder(f"{uri}/{subfolder}").make()
        for first_row, temp_path in parts.items():
            folder.rename(temp_path, f"{subfolder}/{metadata['file_key']}-{first_row}")
        return metadata | {"layout_folder": f"{uri}/{subfolder}"}

    with open_folder(uri).drafts() as temp_dir:
        inspected = materialize(
            map_files(
                repartition_by_size(files),
                partial(stage_file, temp_dir),
                _INSPECTION_SCHEMA,
            )
        )
    layouts = inspected.select("feed", "file_format", "layout", "layout_folder").dropna(
        subset="layout_folder"
    )
    return StagedFiles(inspected, layouts.distinct().collect())


def copy_to_visible_path(spark: SparkSession, path: str) -> str:
    """Copy a single CSV file unchanged to a path that Spark's file index won't skip, and return that path."""
    uri = qualify_path(spark, scratch_path(spark, "staged"))
    files = find_files(spark, path, "csv").files
    if not (count := files.count()):
        raise FileNotFoundError(path)
    if count > 1:
        raise ValueError(f"{path} holds {count} CSV files; name one of them")
    concatenate_files(files, uri, "copy.csv")
    return f"{uri}/copy.csv"


def _union_of_scans(scans: Sequence[DataFrame]) -> DataFrame:
    """Union all scans. If there are many, write them to Parquet in batches and read them back as one table.

    Every task of a union reports metrics for all branches to the driver, and every branch has its own tasks.
    Without batching, driver traffic would grow with the number of layouts times the number of files.
    """
    if len(scans) <= _SCANS_PER_JOB:
        return reduce(DataFrame.union, scans)
    spark = scans[0].sparkSession
    folder = scratch_path(spark, "cells")
    batch_dfs = (
        reduce(DataFrame.union, batch) for batch in batched(scans, _SCANS_PER_JOB)
    )
    with session_settings(spark, _FILE_PACKING_SETTINGS):
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{folder}/{i}")
                for i, df in enumerate(batch_dfs)
            ),
        )
    return spark.read.schema(scans[0].schema).parquet(folder, recursiveFileLookup=True)


def _inspect_file(
    file: dict,
    open_part: PartWriterFactory,
    header_rule: HeaderRule,
    encodings: Sequence[str],
    part_bytes: int,
) -> dict:
    copy_funcs = {
        "csv": [
            partial(_copy_csv, encoding=encoding, part_bytes=part_bytes)
            for encoding in encodings
        ],
        "parquet": [_copy_parquet],
        "xlsx": [_copy_sheet],
    }
    errors = []
    for copy_func in copy_funcs[file["file_format"]]:
        try:
            with open_file(file) as stream:
                metadata = copy_func(stream, open_part)
        except UnreadableFileError as error:
            errors.append(str(error))
            continue
        header = [
            heading
            for heading, _ in zip_longest(
                metadata["header"], metadata["places"], fillvalue=""
            )
        ]
        header_info = {
            "header": header,
            "header_width": len(metadata["header"]),
            "names": list(map(header_rule, header)),
        }
        return metadata | header_info | {"file_key": _hash_values(file["file_path"])}
    return {"error": "; ".join(dict.fromkeys(errors))}


def _copy_csv(
    stream: BinaryIO, open_part: PartWriterFactory, encoding: str, part_bytes: int
) -> dict:
    header, chunks = formats.normalize_csv(stream, encoding, min(part_bytes, 2**20))
    row_count, column_count = 0, len(header)
    for first_chunk in chunks:
        with open_part(_FIRST_DATA_ROW + row_count) as part:
            for chunk in chain([first_chunk], chunks):
                part.write(chunk.data)
                row_count, column_count = row_count + chunk.records, max(
                    column_count, chunk.most_fields
                )
                if chunk.ends_record and part.tell() >= part_bytes:
                    break
    return {
        "header": header,
        "row_count": row_count,
        "encoding": encoding,
        **_text_layout(column_count),
    }


def _copy_sheet(stream: BinaryIO, open_part: PartWriterFactory) -> dict:
    header, blocks = formats.decode(stream, "xlsx")
    row_count, column_count = 0, len(header)
    with open_part(_FIRST_DATA_ROW) as part:
        for row_numbers, columns in blocks:
            arrays = [
                pa.array(row_numbers),
                *map(_as_text, columns, chain(header, [""] * len(columns))),
            ]
            pv.write_csv(
                pa.table(arrays, [""] * len(arrays)),
                part,
                pv.WriteOptions(include_header=False),
            )
            row_count, column_count = row_count + len(row_numbers), max(
                column_count, len(columns)
            )
    return {"header": header, "row_count": row_count, **_text_layout(column_count)}


def _copy_parquet(stream: BinaryIO, open_part: PartWriterFactory) -> dict:
    """Copy a Parquet file, rewriting it only to replace names Spark rejects or cast unsupported types to string."""
    header, blocks = formats.decode(stream, "parquet")
    source_schema = pq.read_schema(stream)
    reserved_names = ["", "_metadata", "sheet_row", "file_key", "file_part"]
    has_valid_names = len({*map(str.lower, header), *reserved_names}) == len(
        header
    ) + len(reserved_names)
    staged_schema = pa.schema(
        (
            field.name if has_valid_names else f"c{i}",
            field.type if _is_supported_type(field.type) else pa.string(),
        )
        for i, field in enumerate(source_schema)
    )
    row_count = 0
    with open_part(_FIRST_DATA_ROW) as part:
        if has_valid_names and staged_schema.types == source_schema.types:
            row_count = sum(len(block.row_numbers) for block in blocks)
            stream.seek(0)
            shutil.copyfileobj(stream, part, 2**20)
        else:
            row_count = formats.encode_parquet(
                part,
                formats.TabularData(
                    staged_schema.names, _cast_unsupported_columns(header, blocks)
                ),
                staged_schema.types,
            )

    names = sorted(staged_schema.names)
    types = (
        from_arrow_type(
            staged_schema.field(name).type, prefer_timestamp_ntz=True
        ).simpleString()
        for name in names
    )
    return {
        "header": header,
        "row_count": row_count if header else 0,
        "database_types": list(map(postgres_type, source_schema.types)),
        "layout": ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in zip(names, types)
        ),
        "places": list(map(names.index, staged_schema.names)),
    }


def _cast_unsupported_columns(
    header: list[str], blocks: Iterator[formats.RowBlock]
) -> Iterator[formats.RowBlock]:
    for row_numbers, columns in blocks:
        converted = [
            cells if _is_supported_type(cells.type) else _as_text(cells, name)
            for cells, name in zip(columns, header)
        ]
        yield formats.RowBlock(row_numbers, converted)


def _is_supported_type(dtype: pa.DataType) -> bool:
    return dtype in _SUPPORTED_TYPES or pa.types.is_decimal128(dtype)


def _as_text(cells: Cells, heading: str) -> pa.Array:
    """Convert cells to strings, truncating timestamps in the business date column to dates."""
    if heading.strip() == BIZ_DATE.header:
        cells = [
            cell.date() if isinstance(cell, datetime) else cell
            for cell in formats.as_values(cells)
        ]
    return formats.text_column(cells)


def _text_layout(column_count: int) -> dict:
    return {
        "layout": ", ".join(f"c{i} string" for i in range(column_count)),
        "places": list(range(column_count)),
    }


def _hash_values(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]
