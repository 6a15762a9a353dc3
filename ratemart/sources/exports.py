"""Read export files into typed DataFrames, resolving columns by header name rather than by position."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.feeds import BIZ_DATE, Feed, Field
from ratemart.functions.text import convert_value
from ratemart.sources.manifest import list_files, table_files
from ratemart.sources.staging import (
    HeaderRule,
    Scan,
    StagedFiles,
    StoredColumn,
    stage_files,
)


def bind_rows_to_schema(
    staged: StagedFiles,
    fields: Sequence[Field],
    header_rule: HeaderRule = str.strip,
    feed: str | None = None,
) -> DataFrame:
    """Read the staged files that have exactly these fields.

    Returns `file_path`, `sheet_row` and one typed column per field. Empty cells become null.
    """
    headers = [header_rule(field.header) for field in fields]
    positions = {
        f"place_{i}": F.array_position("names", name).cast("int") - 1
        for i, name in enumerate(headers)
    }
    matching_files = staged.files.filter(
        F.sort_array("names") == F.sort_array(F.lit(headers))
    )
    files = matching_files.withColumns(positions).select(
        "file_key", "file_path", *positions
    )
    cast_column = cache(_cast_to_field)

    def select_by_name(scan: Scan) -> DataFrame:
        columns_by_name = {header_rule(column.name): column for column in scan.columns}
        values = (
            cast_column(columns_by_name[name], field)
            for name, field in zip(headers, fields)
        )
        return scan.rows.select("file_key", "sheet_row", *values)

    def select_by_position(scan: Scan) -> DataFrame:
        cells = F.array(*(column.value for column in scan.columns))
        return scan.rows.select("file_key", "sheet_row", cells.alias("cells"))

    scans = [scan for scan in staged.scans(feed) if len(scan.columns) == len(fields)]
    parquet_scans = [scan for scan in scans if scan.file_format == "parquet"]
    parquet_dfs = [
        select_by_name(scan)
        for scan in parquet_scans
        if {header_rule(column.name) for column in scan.columns} == set(headers)
    ]
    text_scans = [scan for scan in scans if scan.file_format != "parquet"]

    null_columns = (F.lit(None).cast(field.dtype).alias(field.name) for field in fields)
    dfs = [
        files.limit(0).select("file_path", F.lit(0).alias("sheet_row"), *null_columns)
    ]
    if parquet_dfs:
        dfs.append(
            reduce(DataFrame.union, parquet_dfs)
            .join(files, "file_key")
            .select(dfs[0].columns)
        )
    if text_scans:
        text_columns = {
            f"text_{i}": F.get("cells", f"place_{i}") for i in range(len(fields))
        }
        text_df = (
            reduce(DataFrame.union, map(select_by_position, text_scans))
            .join(files, "file_key")
            .withColumns(text_columns)
        )
        values = (
            cast_column(StoredColumn(column_name, "string"), field)
            for column_name, field in zip(text_columns, fields)
        )
        dfs.append(text_df.select("file_path", "sheet_row", *values))
    return reduce(DataFrame.union, dfs).withColumn(
        "sheet_row", F.col("sheet_row").cast("int")
    )


def scan_exports(
    spark: SparkSession, folder: str, feed: Feed, *formats: str
) -> DataFrame:
    """Read a feed directly from a landing directory, in the given formats (default: all), without ingesting it.

    Skips files that are unreadable or whose headers don't match the feed's, ignoring surrounding whitespace.
    """
    files = table_files(list_files(spark, folder), *formats).filter(
        F.col("feed") == feed.name
    )
    return bind_rows_to_schema(stage_files(files), feed.fields)


def _cast_to_field(column: StoredColumn, field: Field) -> Column:
    value, dtype = column.value, column.dtype
    if field.header == BIZ_DATE.header and dtype == "timestamp_ntz":
        value, dtype = value.cast("date"), "date"
    return convert_value(value, dtype, field.dtype).alias(field.name)
